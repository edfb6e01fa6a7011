"""Canonical client identity from the logged address.

Different spellings of one IPv6 address (zero compression, upper or lower case,
a dotted IPv4 tail) must count as one client, so every valid IPv6 address is
rewritten as eight groups of four lower-case hex digits.  A valid IPv4 address
(four decimal numbers 0-255 without leading zeros) is kept as written, so an
IPv4-mapped IPv6 address stays a different client from the plain IPv4 one.
An absent address is the single client ``0.0.0.0``; anything else is invalid
and gives a null key.

Everything is built from native column expressions, so it runs inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT_CLIENT = "0.0.0.0"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
IPV4_WHOLE = rf"\A{IPV4}\z"
_HEX = "[0-9a-f]{1,4}"
_FULL_V6 = rf"\A(?:{_HEX}:){{7}}{_HEX}\z"
_COMPRESSED_V6 = rf"\A(?:{_HEX}(?::{_HEX})*)?::(?:{_HEX}(?::{_HEX})*)?\z"
# A dotted IPv4 part may only end an IPv6 address, after a colon.
_V4_TAIL = rf"\A(.*:)({IPV4})\z"


def _hex_pair(hi: Column, lo: Column) -> Column:
    return F.lower(F.hex(hi.cast("int") * 256 + lo.cast("int")))


def client_key_stages(ip: str) -> list[dict[str, Column]]:
    """The client key as successive projections of small expressions.

    Each stage reads the previous stage's columns, so no intermediate value is
    repeated inside one large expression (which would bloat generated code).
    The last stage yields ``client_key``; the others yield ``_ck_*`` helpers.
    """
    col = F.col(ip)
    low = F.lower(col)
    octets = F.split(F.regexp_extract(low, _V4_TAIL, 2), r"\.")
    with_tail = F.concat(
        F.regexp_extract(low, _V4_TAIL, 1),
        _hex_pair(F.get(octets, 0), F.get(octets, 1)),
        F.lit(":"),
        _hex_pair(F.get(octets, 2), F.get(octets, 3)),
    )
    stage1 = {
        "_ck_kind": (F.when(col.isNull(), F.lit("absent")).when(col.rlike(IPV4_WHOLE), F.lit("v4"))
                     .when(col.contains(":"), F.lit("v6"))),
        "_ck_hex": F.when(col.contains(":"),
                          F.when(low.rlike(_V4_TAIL), with_tail).otherwise(low)),
    }
    hexform = F.col("_ck_hex")
    stage2 = {
        "_ck_head": F.substring_index(hexform, "::", 1),
        "_ck_tail": F.substring_index(hexform, "::", -1),
        "_ck_full": hexform.rlike(_FULL_V6),
        "_ck_comp": hexform.rlike(_COMPRESSED_V6),
    }
    head, tail = F.col("_ck_head"), F.col("_ck_tail")
    n_head = F.when(head == "", 0).otherwise(F.size(F.split(head, ":")))
    n_tail = F.when(tail == "", 0).otherwise(F.size(F.split(tail, ":")))
    stage3 = {"_ck_zeros": 8 - n_head - n_tail}
    zeros = F.col("_ck_zeros")
    zero_groups = F.substring(F.repeat(F.lit("0:"), F.greatest(zeros, F.lit(1))), 1,
                              F.greatest(zeros, F.lit(1)) * 2 - 1)
    expanded = F.concat_ws(":", F.nullif(head, F.lit("")), zero_groups, F.nullif(tail, F.lit("")))
    stage4 = {"_ck_eight": F.when(F.col("_ck_full"), hexform)
              .when(F.col("_ck_comp") & (zeros >= 1), expanded)}
    # Pad every group to four digits: prefix three zeros, keep the last four.
    padded = F.regexp_replace(F.col("_ck_eight"), r"(\A|:)", "$1000")
    v6_key = F.regexp_replace(padded, r"[0-9a-f]*([0-9a-f]{4})(?=:|\z)", "$1")
    kind = F.col("_ck_kind")
    stage5 = {"client_key": (F.when(kind == "absent", F.lit(ABSENT_CLIENT))
                             .when(kind == "v4", col).when(kind == "v6", v6_key))}
    return [stage1, stage2, stage3, stage4, stage5]
