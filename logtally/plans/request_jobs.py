"""Row-level views of the typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.timeparts import event_time
from logtally.functions.user_agent import AGENT_FIELDS, ROLLUP_FIELDS
from logtally.operators import enrich, filters, objects, service
from logtally.plans import sql_fragments as sql
from logtally.session import read_table, run_dir, table_path
from logtally.sources.footers import value_counts

ACCESS_LOG_VIEW = "access_logs"
# Seed that fixes which clients the sample keeps.
SAMPLE_SEED = 1


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def command_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that stand for one user command (index fetches, bare dependency calls)."""
    return filters.command_requests(_requests(spark, data_dir))


def client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's canonical client key and whether its address is valid."""
    base = _requests(spark, data_dir).select("source_file", "client_ip")
    return enrich.with_client_key(base)


def user_agent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's client family attributes (current grammar)."""
    base = _requests(spark, data_dir).select("source_file", "user_agent")
    return enrich.with_agent_fields(base, fields=AGENT_FIELDS)


def user_agent_fields_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's agent fields under the early rollup grammar."""
    base = _requests(spark, data_dir).select("source_file", "user_agent")
    return enrich.with_rollup_fields(base).select("source_file", "user_agent", *ROLLUP_FIELDS)


def request_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, hour and zero-padded date parts cut from each timestamp."""
    base = _requests(spark, data_dir).select("source_file", "timestamp")
    return enrich.with_time_buckets(base)


def unknown_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose agent matches no client family."""
    return filters.unknown_user_agents(_requests(spark, data_dir))


def conformed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log columns with the all-null columns dropped."""
    return filters.conform_columns(_requests(spark, data_dir),
                                   value_counts(spark, table_path(data_dir, "requests")))


def access_log_view(spark: SparkSession, data_dir: str, view_name: str = ACCESS_LOG_VIEW
                    ) -> DataFrame:
    """The request logs as a named SQL table with ``event_time`` and ``status_code``."""
    req = _requests(spark, data_dir)
    view = req.select("*", event_time(F.col("timestamp")).alias("event_time"),
                      filters.status_code(F.col("response_status")).alias("status_code"))
    view.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def bundler_index_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents of Bundler calls to the dependency API or the versions index."""
    return filters.bundler_index_agents(_requests(spark, data_dir))


def platform_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised platform of every agent platform and platform header.

    One row per request and source (``agent`` or ``header``) with platform text:
    the raw text, ``cpu``, ``os``, ``version`` and the canonical ``label``.
    """
    req = _requests(spark, data_dir).select("source_file", "user_agent",
                                            F.col("platform").alias("_header"))
    agents = enrich.with_agent_fields(req, fields=["platform"])
    both = agents.select(
        "source_file",
        F.explode(F.array(
            F.struct(F.lit("agent").alias("source"), F.col("platform").alias("text")),
            F.struct(F.lit("header").alias("source"), F.nullif("_header", F.lit("")).alias("text"))
        )).alias("p")).select("source_file", "p.source", "p.text").filter(F.col("text").isNotNull())
    out = enrich.with_platform(both, "text", "_pl", label_col="label")
    return out.select("source_file", "source", F.col("text").alias("platform"),
                      F.col("_pl.cpu").alias("cpu"), F.col("_pl.os").alias("os"),
                      F.col("_pl.version").alias("version"), "label")


def late_rows_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object, rows dated before and after the object's own day."""
    return objects.late_rows_per_object(_requests(spark, data_dir))


def client_sample(spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = SAMPLE_SEED
                  ) -> DataFrame:
    """All requests of one client in ten; the same seed always keeps the same clients."""
    return filters.client_sample(_requests(spark, data_dir), one_in, seed)


def cdn_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and CDN datacenter, traffic, cache hits, server errors and response times."""
    path = run_dir(spark, "cdn-daily-service")
    service.service_counts(_requests(spark, data_dir)).write.parquet(path)
    return service.daily_service(spark.read.parquet(path))


# Cross-checks in DuckDB SQL over the same tables, used by the tests.
COMMAND_REQUESTS_SQL = f"SELECT * FROM requests WHERE {sql.COMMAND_PREDICATE}"
CLIENT_KEYS_SQL = f"""WITH r AS (SELECT source_file, client_ip FROM requests),
{sql.client_key_ctes("r", "k")}
SELECT source_file, client_ip, client_key, client_key IS NOT NULL AS valid FROM k"""
USER_AGENT_FIELDS_SQL = f"""WITH a AS (
  SELECT source_file, user_agent, {sql.agent_columns()} FROM requests
), b AS (SELECT source_file, user_agent, {sql.AGENT_FIELDS} FROM a)
SELECT source_file, user_agent, agent_name, agent_version, bundler, rubygems, ruby, platform,
       command, options, jruby, truffleruby, ci, gemstash FROM b"""
REQUEST_TIME_BUCKETS_SQL = """SELECT source_file, timestamp,
  CASE WHEN length(timestamp) >= 10 THEN substr(timestamp, 1, 10) END AS day,
  CASE WHEN length(timestamp) >= 13 THEN substr(timestamp, 1, 13) END AS hour,
  CASE WHEN length(timestamp) >= 4 THEN substr(timestamp, 1, 4) END AS year,
  CASE WHEN length(timestamp) >= 7 THEN substr(timestamp, 6, 2) END AS month,
  CASE WHEN length(timestamp) >= 10 THEN substr(timestamp, 9, 2) END AS day_of_month
FROM requests"""
UNKNOWN_USER_AGENTS_SQL = f"""SELECT source_file, user_agent FROM requests
WHERE NOT regexp_matches(user_agent, '{sql.GENERIC}')"""
BUNDLER_INDEX_AGENTS_SQL = """SELECT user_agent FROM requests
WHERE starts_with(user_agent, 'bundler')
  AND request_path IN ('/api/v1/dependencies', '/versions')"""
LATE_ROWS_PER_OBJECT_SQL = """WITH r AS (
  SELECT source_file, substr(timestamp, 1, 10) AS d,
         substr(string_split(source_file, '/')[-1], 1, 10) AS object_day
  FROM requests
)
SELECT source_file, object_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d < object_day) AS BIGINT) AS earlier_rows,
       CAST(count(*) FILTER (WHERE d > object_day) AS BIGINT) AS later_rows
FROM r GROUP BY 1, 2"""
CDN_DAILY_SERVICE_SQL = """SELECT substr(timestamp, 1, 10) AS day, server_datacenter,
  CAST(count(*) AS BIGINT) AS requests, CAST(sum(response_bytes) AS BIGINT) AS bytes,
  CAST(count(*) FILTER (WHERE starts_with(cache_state, 'HIT')) AS BIGINT) AS cache_hits,
  CAST(count(*) FILTER (WHERE regexp_full_match(response_status, '0*5[0-9][0-9]')) AS BIGINT)
    AS server_errors,
  quantile_disc(time_elapsed, 0.5) AS median_ms, quantile_disc(time_elapsed, 0.95) AS p95_ms
FROM requests WHERE length(timestamp) >= 10 GROUP BY 1, 2"""
