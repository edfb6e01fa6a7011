"""Enrichment jobs: add client attributes, client keys, platforms and time buckets.

Each function takes a DataFrame and returns it with more columns.  Expensive
regexes are evaluated in a projection of their own and read back by the next
one, so the optimizer never copies them into several places.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import platform as pl
from logtally.functions import user_agent as ua_fn
from logtally.functions.client_key import client_key_stages
from logtally.functions.timeparts import day_of, hour_of, text_slice, year_month_day

# Column expressions depend only on column names and options, so each one is
# built once per process and reused by every job and every stream batch
# (building them is many small calls into the JVM).
memoised = lru_cache(maxsize=None)


def fence(df: DataFrame) -> DataFrame:
    """Materialise a projection so that later filters cannot be pushed below it.

    The optimizer pushes a filter on a derived column below the projection
    that derives it, substituting the expression into the filter; with regex
    trees referenced several times that duplicates the work (or worse).  A
    one-row ``inline`` per row is a generator that filters on its output
    cannot cross.
    """
    return df.selectExpr("inline(array(struct(*)))")


@memoised
def _client_key_projections(ip_col: str) -> tuple:
    return tuple(tuple(c.alias(k) for k, c in stage.items())
                 for stage in client_key_stages(ip_col))


def with_client_key(df: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add ``client_key`` (canonical address, null when invalid) and ``valid``."""
    out = df
    for stage in _client_key_projections(ip_col):
        out = out.select("*", *stage)
    helpers = [c for c in out.columns if c.startswith("_ck_")]
    return out.drop(*helpers).selectExpr("*", "client_key IS NOT NULL AS valid")


@memoised
def _agent_projections(ua_col: str, fields: tuple, gemstash_fix: bool, prefix: str) -> tuple:
    ua = F.col(ua_col)
    bundler = ua_fn.match_groups(ua, ua_fn.BUNDLER_PATTERN, ua_fn._BUNDLER_ORDER).alias("_b")
    step2 = (
        F.when(F.col("_b").isNull(), ua_fn.match_groups(ua, ua_fn.RUBYGEMS_PATTERN,
                                                        ua_fn._RUBYGEMS_ORDER)).alias("_r"),
        F.regexp_extract(ua, ua_fn.GEMS_PATTERN, 1).alias("_gems"),
        ua.rlike(ua_fn.GEMS_PATTERN).alias("_gems_ok"),
        ua.rlike(ua_fn.GENERIC_PATTERN).alias("_gen_ok"),
    )
    exprs = ua_fn.agent_fields_from_parts(ua, F.col("_b"), F.col("_r"), F.col("_gems"),
                                          F.col("_gems_ok"), F.col("_gen_ok"),
                                          gemstash_fix=gemstash_fix)
    outputs = tuple(exprs[name].alias(prefix + name) for name in fields)
    return bundler, step2, outputs


def with_agent_fields(df: DataFrame, ua_col: str = "user_agent", fields=None,
                      gemstash_fix: bool = False, prefix: str = "") -> DataFrame:
    """Add the current grammar's client attributes as flat columns (and ``family``).

    ``fields`` selects which attributes to add (all twelve plus ``family`` by
    default).  ``gemstash_fix`` also reads the Gemstash version of Bundler agents.
    """
    wanted = tuple(fields) if fields is not None else tuple(["family"] + ua_fn.AGENT_FIELDS)
    bundler, step2, outputs = _agent_projections(ua_col, wanted, gemstash_fix, prefix)
    new_names = {prefix + name for name in wanted}
    keep = [c for c in df.columns if c not in new_names]
    return df.select("*", bundler).select("*", *step2).select(*keep, *outputs)


def with_user_agent_struct(df: DataFrame, ua_col: str = "user_agent",
                           out_col: str = "user_agent", gemstash_fix: bool = False) -> DataFrame:
    """Replace (or add) a struct column of the twelve attributes; null if no family matches.

    The struct's ``platform`` is the normalised ``(cpu, os, version)`` struct.
    """
    flat = with_agent_fields(df, ua_col, fields=["family"] + ua_fn.AGENT_FIELDS,
                             gemstash_fix=gemstash_fix, prefix="_ua_")
    with_pl = with_platform(flat, "_ua_platform", "_ua_platform_struct")
    members = ", ".join(
        f"'{n}', {'_ua_platform_struct' if n == 'platform' else '_ua_' + n}"
        for n in ua_fn.AGENT_FIELDS)
    cols = [f"`{c}`" for c in df.columns if c != out_col]
    return with_pl.selectExpr(
        *cols, f"CASE WHEN _ua_family IS NOT NULL THEN named_struct({members}) END AS {out_col}")


@memoised
def _rollup_projections(ua_col: str) -> tuple:
    parts = ua_fn.rollup_parts(F.col(ua_col))
    step = tuple(c.alias(k) for k, c in parts.items())
    exprs = ua_fn.rollup_fields_from_parts(F.col("_rb"), F.col("_rr"))
    return step, tuple(exprs[n].alias(n) for n in ua_fn.ROLLUP_FIELDS)


def with_rollup_fields(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Add the early rollup grammar's eleven fields (null unless captured non-empty)."""
    step, outputs = _rollup_projections(ua_col)
    return df.select("*", *step).select(*df.columns, *outputs)


@memoised
def _histogram_projections(ua_col: str) -> tuple:
    parts = ua_fn.histogram_parts(F.col(ua_col)).alias("_s")
    exprs = ua_fn.histogram_fields_from_parts(F.col("_s"))
    outputs = (F.col("_s").isNotNull().alias("_histogram_ok"),
               *[exprs[n].alias(n) for n in ua_fn.HISTOGRAM_AGENT_FIELDS])
    return parts, outputs


def with_histogram_fields(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Add the Bundler histogram grammar's fields; ``_histogram_ok`` tells whether it matched."""
    parts, outputs = _histogram_projections(ua_col)
    return df.select("*", parts).select(*df.columns, *outputs)


@memoised
def _platform_projections(text_col: str, out_col: str, label_col: str | None) -> tuple:
    split = pl.split_platform(F.col(text_col))
    step1 = tuple(c.alias(k) for k, c in split.items())
    parts = pl.platform_parts(*[F.col(k) for k in split])
    step2 = tuple(c.alias(k) for k, c in parts.items())
    args = [F.col(k) for k in parts]
    step3 = (pl.platform_struct(*args).alias(out_col),
             *([pl.label_of(*args).alias(label_col)] if label_col else []))
    return step1, step2, step3


def with_platform(df: DataFrame, text_col: str, out_col: str = "platform_struct",
                  label_col: str | None = None) -> DataFrame:
    """Add the normalised platform struct of ``text_col`` (and optionally its label)."""
    step1, step2, step3 = _platform_projections(text_col, out_col, label_col)
    return (df.select("*", *step1).select(*df.columns, *step2)
            .select(*df.columns, *step3))


def with_time_buckets(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add ``day``, ``hour``, ``year``, ``month`` and ``day_of_month`` cut from the text."""
    ts = F.col(ts_col)
    ymd = year_month_day(ts)
    return df.select("*", day_of(ts).alias("day"), hour_of(ts).alias("hour"),
                     ymd["year"].alias("year"), ymd["month"].alias("month"),
                     text_slice(ts, 9, 2).alias("day_of_month"))

