"""Object keys of the log archive: percent-decoding and derived output keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_PREFIX = "fastly_json/"
LOG_SUFFIX = ".log.gz"
STATS_FOLDER_FROM = "fastly_json"
STATS_FOLDER_TO = "fastly_stats"

_TOKENS = r"%[0-9A-Fa-f]{2}|[^%]+|%"


def percent_decode_bytes(url_key: Column) -> Column:
    """The bytes a percent-encoded key stands for.

    ``%XX`` becomes one byte; ``+`` and malformed escapes stay as written.
    """
    tokens = F.regexp_extract_all(url_key, F.lit(_TOKENS), 0)
    as_bytes = F.transform(
        tokens,
        lambda t: F.when((F.length(t) == 3) & t.startswith("%"), F.unhex(F.substring(t, 2, 2)))
        .otherwise(F.encode(t, "UTF-8")))
    return F.aggregate(as_bytes, F.lit(b"").cast("binary"), lambda acc, b: F.concat(acc, b))


def percent_decode(url_key: Column) -> dict[str, Column]:
    """``key`` (decoded text) and ``key_utf8`` (whether the bytes are valid UTF-8)."""
    text = percent_decode_bytes(url_key).cast("string")
    return {"key": text, "key_utf8": F.is_valid_utf8(text)}


def stats_key(key: Column) -> Column:
    """Where an object's stats document goes: ``.json`` appended, folder renamed."""
    return F.replace(F.concat(key, F.lit(".json")), F.lit(STATS_FOLDER_FROM),
                     F.lit(STATS_FOLDER_TO))


def download_key(key: Column, lane: Column) -> Column:
    """Lane- and date-partitioned key of an object's download facts.

    Leading ``fastly_json/`` and trailing ``.log.gz`` are removed as often as they
    repeat.  ``Y/M/D/name`` keeps its folders; a bare name takes its date from
    its first ten characters; any other layout is kept as it is.
    """
    core = F.regexp_replace(F.regexp_replace(key, r"\A(?:fastly_json/)+", ""),
                            r"(?:\.log\.gz)+\z", "")
    parts = F.split(core, "/", -1)
    n = F.size(parts)
    name = F.element_at(parts, -1)
    dated = F.concat_ws("/", F.substring(name, 1, 4), F.substring(name, 6, 2),
                        F.substring(name, 9, 2), name)
    body = (F.when(n == 4, core).when(n == 1, dated).otherwise(core))
    return F.concat(lane, F.lit("/"), body, F.lit(".json.gz"))


def object_day(source_file: Column) -> Column:
    """The object's own date: first ten characters of the key's last segment."""
    return F.substring(F.element_at(F.split(source_file, "/", -1), -1), 1, 10)
