"""The early rollup jobs and the Bundler agent histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.timeparts import year_month_day
from logtally.functions.user_agent import ROLLUP_FIELDS
from logtally.operators import enrich, filters, rollups
from logtally.plans import sql_fragments as sql
from logtally.session import read_table, run_dir, table_path
from logtally.sinks.writers import write_requests_parquet, write_rollup_parquet
from logtally.sources.footers import value_counts

ROLLUP_ONE_IN = 4000
PARQUET_ONE_IN = 1000


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def daily_rollup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and rollup key value, over every row."""
    return rollups.daily_rollup(_requests(spark, data_dir))


def sampled_daily_rollup(spark: SparkSession, data_dir: str, seed: int | None = None
                         ) -> DataFrame:
    """One-in-4,000 sampled daily rollup, written as a single Parquet file and read back."""
    path = run_dir(spark, "sampled-rollup")
    write_rollup_parquet(rollups.daily_rollup(_requests(spark, data_dir), ROLLUP_ONE_IN, seed),
                         path)
    return spark.read.parquet(path).select(*rollups.ROLLUP_COLUMNS)


def daily_download_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day to the storage host for package files."""
    return rollups.daily_download_counts(_requests(spark, data_dir))


def sampled_requests_parquet(spark: SparkSession, data_dir: str, seed: int | None = None
                             ) -> DataFrame:
    """One-in-1,000 sample with rollup agent fields, written partitioned by date and read back.

    Log columns that are null in every input row are left out, as decided over
    the whole input before sampling.
    """
    req = _requests(spark, data_dir)
    conformed = filters.conform_columns(req, value_counts(spark, table_path(data_dir, "requests")))
    keep = conformed.columns
    sample = filters.sample_requests(conformed, PARQUET_ONE_IN, seed)
    with_agent = enrich.with_rollup_fields(sample)
    ymd = year_month_day(F.col("timestamp"))
    out = with_agent.select("*", *[c.alias(k) for k, c in ymd.items()])
    path = run_dir(spark, "sampled-requests")
    write_requests_parquet(out, path)
    schema = out.schema
    return spark.read.schema(schema).parquet(path).select(*keep, *ROLLUP_FIELDS,
                                                          "year", "month", "day")


def bundler_agent_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per histogram field and value over the selected Bundler agents."""
    return rollups.bundler_histograms(_requests(spark, data_dir))


def bundler_option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each Bundler setting named in the selected agents' options."""
    return rollups.bundler_option_counts(_requests(spark, data_dir))


def os_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating systems of the Bundler agents rolled up into families."""
    return rollups.os_family_counts(rollups.bundler_histograms(_requests(spark, data_dir)))


# Cross-checks in DuckDB SQL over the same tables, used by the tests.
DAILY_DOWNLOAD_COUNTS_SQL = """SELECT substr(timestamp, 1, 4) AS year, substr(timestamp, 6, 2) AS month,
       substr(timestamp, 9, 2) AS day, 'all_gems' AS value, CAST(count(*) AS BIGINT) AS count,
       'downloads' AS key
FROM requests
WHERE request_host = 'blobs.registry.example' AND starts_with(request_path, '/gems/')
GROUP BY 1, 2, 3"""
DAILY_ROLLUP_EXACT_SQL = f"""WITH a AS (
  SELECT timestamp, request_host, tls_version, request_path, {sql.ROLLUP_FIELDS} FROM requests
), b AS (
  SELECT substr(timestamp, 1, 4) AS year, substr(timestamp, 6, 2) AS month,
         substr(timestamp, 9, 2) AS day, request_host, tls_version, {sql.ROLLUP_VALUES},
         CASE WHEN request_host = 'blobs.registry.example' AND starts_with(request_path, '/gems/')
              THEN 'all_gems' END AS downloads
  FROM a
), long AS (
  SELECT year, month, day, 'bundler' AS key, bundler AS value FROM b
  UNION ALL SELECT year, month, day, 'ci', ci FROM b
  UNION ALL SELECT year, month, day, 'platform', platform FROM b
  UNION ALL SELECT year, month, day, 'ruby', ruby FROM b
  UNION ALL SELECT year, month, day, 'rubygems', rubygems FROM b
  UNION ALL SELECT year, month, day, 'request_host', request_host FROM b
  UNION ALL SELECT year, month, day, 'tls_version', tls_version FROM b
  UNION ALL SELECT year, month, day, 'downloads', downloads FROM b
)
SELECT year, month, day, value, CAST(count(*) AS BIGINT) AS count, key
FROM long WHERE value IS NOT NULL GROUP BY year, month, day, key, value"""
BUNDLER_AGENT_HISTOGRAMS_SQL = f"""WITH a AS ({sql.HISTOGRAM_SOURCE}), long AS (
  SELECT 'bundler' AS field, s.bundler AS value FROM a
  UNION ALL SELECT 'rubygems', s.rubygems FROM a
  UNION ALL SELECT 'ruby', s.ruby FROM a
  UNION ALL SELECT 'cpu', s.cpu FROM a
  UNION ALL SELECT 'vendor', s.vendor FROM a
  UNION ALL SELECT 'os', s.os FROM a
  UNION ALL SELECT 'command', s.command FROM a
  UNION ALL SELECT 'jruby', CASE WHEN s.jo <> '' THEN s.jruby END FROM a
  UNION ALL SELECT 'ci', CASE WHEN s.co <> '' THEN s.ci END FROM a
  UNION ALL SELECT 'extra', CASE WHEN s.eo <> '' THEN s.extra END FROM a
)
SELECT field, value, CAST(count(*) AS BIGINT) AS count FROM long
WHERE value IS NOT NULL GROUP BY 1, 2"""
BUNDLER_OPTION_COUNTS_SQL = f"""WITH a AS ({sql.HISTOGRAM_SOURCE}), o AS (
  SELECT regexp_replace(s.options, ',+$', '') AS opts FROM a WHERE s.oo <> ''
), items AS (
  SELECT unnest(string_split(opts, ',')) AS option FROM o WHERE opts <> ''
)
SELECT option, CAST(count(*) AS BIGINT) AS count FROM items GROUP BY 1"""
OS_FAMILY_COUNTS_SQL = f"""WITH a AS ({sql.HISTOGRAM_SOURCE}), f AS (
  SELECT CASE WHEN contains(s.os, 'darwin') THEN 'darwin'
              WHEN contains(s.os, 'linux') THEN 'linux'
              WHEN contains(s.os, 'mswin') OR contains(s.os, 'mingw') THEN 'windows'
              WHEN contains(s.os, 'bsd') THEN 'bsd' END AS family
  FROM a
)
SELECT family, CAST(count(*) AS BIGINT) AS count FROM f WHERE family IS NOT NULL GROUP BY 1"""
