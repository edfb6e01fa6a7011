"""Normalise RubyGems platform text into ``(cpu, os, version)`` and a label.

The text is split on ``-`` (trailing empty parts dropped); with more than two
parts the last two are rejoined unless the last is a plain ``N`` or ``N.N``
number.  The first part is the CPU (``i<digit>86`` becomes ``x86``); the next is
the operating-system text, which a fixed, ordered list of rules maps to an OS
name and version.  A missing or empty CPU gives a null result.

The canonical label joins the non-null parts with ``-``, except that a null
CPU with a version gives the OS and version with no separator (``darwin0``).

All steps are column expressions, applied in three projections
(:func:`split_platform`, :func:`platform_parts`, then :func:`platform_struct`
and :func:`label_of`) so that each step is evaluated once per row and the next
reads its result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode digit and word classes, as in the original grammar.
_DOTTED = r"(?U)\A\d+(?:\.\d+)?\z"
_I86 = r"(?U)i\d86"

# OS rules, tried in order: (kind, pattern or text, os name).
#   "re"  - regex search; the version is group 1 when present
#   "has" - substring test, no version
#   "eq"  - equality test, no version
OS_RULES = [
    ("re", r"(?U)aix(\d+)?", "aix"),
    ("has", "cygwin", "cygwin"),
    ("re", r"(?U)darwin(\d+)?", "darwin"),
    ("eq", "macruby", "macruby"),
    ("re", r"(?U)freebsd(\d+)?", "freebsd"),
    ("re", r"\A(?:java|jruby)\z", "java"),
    ("re", r"(?U)\Ajava(\d+(?:\.\d+)*)?", "java"),
    ("re", r"(?U)\Adalvik(\d+)?\z", "dalvik"),
    ("eq", "dotnet", "dotnet"),
    ("re", r"(?U)\Adotnet(\d+(?:\.\d+)*)", "dotnet"),
    ("re", r"(?U)linux-?(\w+)?", "linux"),
    ("has", "mingw32", "mingw32"),
    ("re", r"(?U)mingw-?(\w+)?", "mingw"),
    ("mswin", r"(?U)(mswin\d+)(?:_(\d+))?", None),
    ("has", "netbsdelf", "netbsdelf"),
    ("re", r"(?U)openbsd(\d+\.\d+)?", "openbsd"),
    ("re", r"(?U)solaris(\d+\.\d+)?", "solaris"),
    ("has", "wasi", "wasi"),
]


def split_platform(text: Column) -> dict[str, Column]:
    """First projection: CPU text and OS text from the raw platform string."""
    parts = F.split(F.regexp_replace(text, r"-+\z", ""), "-", -1)
    n = F.size(parts)
    last = F.element_at(parts, -1)
    merged = F.when(
        (n > 2) & ~last.rlike(_DOTTED),
        F.concat(F.slice(parts, 1, n - 2),
                 F.array(F.concat_ws("-", F.element_at(parts, -2), last))),
    ).otherwise(parts)
    cpu_text = F.get(merged, 0)
    cpu = F.when(cpu_text.rlike(_I86), F.lit("x86")).otherwise(cpu_text)
    rest_n = F.size(merged) - 1
    second = F.get(merged, 1)
    third = F.get(merged, 2)
    plain = (rest_n == 2) & third.rlike(_DOTTED)
    return {
        "_pl_valid": text.isNotNull() & cpu_text.isNotNull() & (cpu_text != ""),
        "_pl_plain": plain,
        "_pl_cpu": F.when(rest_n >= 1, cpu),
        "_pl_os_text": F.when(rest_n >= 1, second).otherwise(cpu),
        "_pl_plain_version": F.when(plain, third),
    }


def platform_parts(valid: Column, plain: Column, cpu: Column, os_text: Column,
                   plain_version: Column) -> dict[str, Column]:
    """Second projection: apply the OS rules; ``cpu``, ``os`` and ``version`` columns."""
    os_name = None
    version = None
    earlier = F.lit(False)
    mswin_hit = F.lit(False)
    for kind, pattern, name in OS_RULES:
        if kind == "re" and "(\\d" not in pattern and "(\\w" not in pattern:
            cond, ver, val = os_text.rlike(pattern), F.lit(None), F.lit(name)
        elif kind == "re":
            cond = os_text.rlike(pattern)
            g1 = F.regexp_extract(os_text, pattern, 1)
            ver, val = F.when(g1 != "", g1), F.lit(name)
        elif kind == "has":
            cond, ver, val = os_text.contains(pattern), F.lit(None), F.lit(name)
        elif kind == "eq":
            cond, ver, val = os_text == pattern, F.lit(None), F.lit(name)
        else:
            cond = os_text.rlike(pattern)
            g2 = F.regexp_extract(os_text, pattern, 2)
            ver, val = F.when(g2 != "", g2), F.regexp_extract(os_text, pattern, 1)
            mswin_hit = ~earlier & cond
        os_name = F.when(cond, val) if os_name is None else os_name.when(cond, val)
        version = F.when(cond, ver) if version is None else version.when(cond, ver)
        earlier = earlier | cond
    os_name = os_name.otherwise(F.lit("unknown"))
    mswin_cpu = F.when(cpu.isNull() & mswin_hit & os_name.endswith("32"),
                       F.lit("x86")).otherwise(cpu)
    final_cpu = F.when(plain, cpu).otherwise(mswin_cpu)
    final_os = F.when(plain, os_text).otherwise(os_name)
    final_version = F.when(plain, plain_version).otherwise(version)
    return {"_pl_ok": valid, "_pl_cpu_out": final_cpu, "_pl_os_out": final_os,
            "_pl_version_out": final_version}


def platform_struct(ok: Column, cpu: Column, os_name: Column, version: Column) -> Column:
    """Third projection: ``struct(cpu, os, version)``, null when the platform is invalid."""
    return F.when(ok, F.struct(cpu.alias("cpu"), os_name.alias("os"), version.alias("version")))


def label_of(ok: Column, cpu: Column, os_name: Column, version: Column) -> Column:
    """Canonical text of a platform given as parts (null when invalid)."""
    return F.when(ok, F.when(cpu.isNull() & version.isNotNull(), F.concat(os_name, version))
                  .otherwise(F.concat_ws("-", cpu, os_name, version)))
