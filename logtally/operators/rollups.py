"""The early rollup jobs and the Bundler agent histograms.

* Daily rollup: requests per day for each agent version, platform, CI, host and
  TLS version (rollup grammar), plus a daily download line, optionally from a
  Bernoulli sample scaled back up.  All keys come from one scan and one
  aggregation (an unpivot), not one scan per key joined by a union.
* Histograms: over Bundler calls to the dependency API or the versions index,
  histograms of versions, platform parts, commands, engines, CI and trailing
  text, counts of each Bundler setting, and OS families.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.timeparts import year_month_day
from logtally.operators.enrich import fence, with_rollup_fields, with_histogram_fields
from logtally.operators.filters import (STORAGE_HOST, bundler_index_agents, is_storage_download,
                                        sample_requests)

ROLLUP_KEYS = ["bundler", "ci", "platform", "ruby", "rubygems", "request_host", "tls_version"]
DOWNLOADS_KEY = "downloads"
DOWNLOADS_VALUE = "all_gems"
ROLLUP_COLUMNS = ["year", "month", "day", "value", "count", "key"]


def daily_rollup(requests: DataFrame, one_in: int = 1, seed: int | None = None,
                 storage_host: str = STORAGE_HOST) -> DataFrame:
    """Rows ``(year, month, day, value, count, key)``; with ``one_in > 1`` an estimate.

    Each row is kept with probability ``1/one_in`` before any parsing, and
    counts are multiplied by ``one_in``.
    """
    base = requests.select("timestamp", "user_agent", "request_host", "tls_version",
                           "request_path")
    if one_in > 1:
        base = sample_requests(base, one_in, seed)
    fields = with_rollup_fields(base.select(
        "timestamp", "user_agent", "request_host", "tls_version",
        is_storage_download(F.col("request_host"), F.col("request_path"), storage_host)
        .alias("_dl")))
    ymd = year_month_day(F.col("timestamp"))
    keyed = fields.select(
        ymd["year"].alias("year"), ymd["month"].alias("month"), ymd["day"].alias("day"),
        *ROLLUP_KEYS,
        F.when(F.col("_dl"), F.lit(DOWNLOADS_VALUE)).alias(DOWNLOADS_KEY))
    long = keyed.unpivot(ids=["year", "month", "day"], values=ROLLUP_KEYS + [DOWNLOADS_KEY],
                         variableColumnName="key", valueColumnName="value")
    counted = (long.filter(F.col("value").isNotNull())
               .groupBy("year", "month", "day", "key", "value")
               .agg((F.count(F.lit(1)) * F.lit(one_in)).cast("bigint").alias("count")))
    return counted.select(*ROLLUP_COLUMNS)


def daily_download_counts(requests: DataFrame, storage_host: str = STORAGE_HOST) -> DataFrame:
    """Requests per day to the storage host for package files, any status."""
    ymd = year_month_day(F.col("timestamp"))
    hits = requests.filter(is_storage_download(F.col("request_host"), F.col("request_path"),
                                               storage_host))
    return (hits.groupBy(ymd["year"].alias("year"), ymd["month"].alias("month"),
                         ymd["day"].alias("day"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("year", "month", "day", F.lit(DOWNLOADS_VALUE).alias("value"), "count",
                    F.lit(DOWNLOADS_KEY).alias("key")))


HISTOGRAM_FIELDS = ["bundler", "rubygems", "ruby", "cpu", "vendor", "os", "command", "jruby",
                    "ci", "extra"]


def histogram_agents(requests: DataFrame) -> DataFrame:
    """Selected Bundler agents that match the histogram grammar, with their parts."""
    parsed = fence(with_histogram_fields(bundler_index_agents(requests)))
    return parsed.filter(F.col("_histogram_ok"))


def bundler_histograms(requests: DataFrame) -> DataFrame:
    """Counts of each value of each histogram field; parts that took no part add nothing."""
    parsed = histogram_agents(requests)
    long = parsed.unpivot(ids=[], values=HISTOGRAM_FIELDS, variableColumnName="field",
                          valueColumnName="value")
    return (long.filter(F.col("value").isNotNull()).groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("count")))


def bundler_option_counts(requests: DataFrame) -> DataFrame:
    """Counts of each comma-separated Bundler setting; trailing empty items dropped."""
    parsed = histogram_agents(requests).filter(F.col("options").isNotNull())
    stripped = F.regexp_replace(F.col("options"), r",+\z", "")
    items = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1))
    return (parsed.select(F.explode(items).alias("option")).groupBy("option")
            .agg(F.count(F.lit(1)).alias("count")))


# OS families, tried in order: family and the substrings that place an OS in it.
OS_FAMILIES = [("darwin", ["darwin"]), ("linux", ["linux"]), ("windows", ["mswin", "mingw"]),
               ("bsd", ["bsd"])]


def os_family_counts(histograms: DataFrame) -> DataFrame:
    """Roll the histogram's ``os`` counts up into families; other systems are dropped."""
    os_rows = histograms.filter(F.col("field") == "os")
    family = None
    for name, needles in OS_FAMILIES:
        cond = F.lit(False)
        for needle in needles:
            cond = cond | F.col("value").contains(needle)
        family = F.when(cond, name) if family is None else family.when(cond, name)
    return (os_rows.select(family.alias("family"), "count").filter(F.col("family").isNotNull())
            .groupBy("family").agg(F.sum("count").cast("bigint").alias("count")))
