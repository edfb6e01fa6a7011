"""Daily ecosystem stats over the typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import stats as st
from logtally.plans import sql_fragments as sql
from logtally.session import dataset_dir, process_hash_key, read_table, run_dir
from logtally.streaming.stats_store import StatsStore


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def write_quarantine(spark: SparkSession, requests: DataFrame, name: str,
                     grain: str = "day") -> str:
    """Store the commands that the stats leave out, with their reason; returns the folder."""
    path = run_dir(spark, f"{name}-quarantine")
    bad = st.quarantined(st.stat_commands(requests, grain, extra_cols=("source_file",),
                                          agent_fields=[]))
    bad.select("source_file", "timestamp", "client_ip", "user_agent", "error").write.parquet(path)
    return path


def stats_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands that the daily stats leave out, with the reason, for upstream fixes.

    ``error`` is ``invalid_client`` (an address that is not a valid IPv4 or
    IPv6 address) or ``short_timestamp`` (no full day in the timestamp).
    """
    bad = st.quarantined(st.stat_commands(_requests(spark, data_dir),
                                          extra_cols=("source_file",), agent_fields=[]))
    return bad.select("source_file", "timestamp", "client_ip", "user_agent", "error")


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, commands and exact distinct clients for each client attribute value.

    Commands that cannot be counted are stored apart, as in the two variants below.
    """
    requests = _requests(spark, data_dir)
    write_quarantine(spark, requests, "daily-stats")
    return st.daily_stats(requests)


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily stats at hourly grain; commands that cannot be counted are stored apart."""
    requests = _requests(spark, data_dir)
    write_quarantine(spark, requests, "hourly-stats", "hour")
    return st.daily_stats(requests, grain="hour")


def daily_stats_gemstash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stats that also count the Gemstash version appended to Bundler agents."""
    requests = _requests(spark, data_dir)
    write_quarantine(spark, requests, "daily-stats-gemstash")
    return st.daily_stats(requests, gemstash_fix=True)


def daily_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stats with HyperLogLog++ distinct-client estimates (one aggregation level)."""
    requests = _requests(spark, data_dir)
    write_quarantine(spark, requests, "daily-stats-approx")
    return st.daily_stats_approx(requests)


def stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stats with totals and distinct clients scoped to each log object.

    Commands that cannot be counted are stored apart.
    """
    requests = _requests(spark, data_dir)
    write_quarantine(spark, requests, "stats-per-file")
    return st.daily_stats(requests, per_file=True)


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily stats nested as one JSON document per day."""
    return st.stats_report(st.daily_stats(_requests(spark, data_dir)))


def _store_partials(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Put the partials of all objects into the store at ``path``, and read them back.

    Objects that the store has already are replaced.  All objects returned were hashed in
    this run, so they share a key in any case.
    """
    store = StatsStore(spark, path)
    requests = _requests(spark, data_dir)
    objects = requests.select("source_file", F.lit("").alias("input_file"),
                              F.lit(None).cast("timestamp").alias("modified")).distinct()
    partials = (st.client_stats_partials(requests, process_hash_key(spark))
                .withColumn("input_file", F.lit("")).persist())
    store.apply(partials, objects, store.objects.next_batch())
    partials.unpersist()
    return store.partials.read().join(objects, "source_file", "left_semi")


def client_stats_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-object client partials, stored by day (replaced on reprocessing) and read back.

    The store has one place for each data set, so let one run end before the next begins.
    """
    path = dataset_dir(spark, "client-partials", data_dir)
    return _store_partials(spark, data_dir, path).select("source_file", "day", "field", "value",
                                                         "client_hash", "total")


def merged_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily stats merged from stored per-object partials; the merge is written too.

    Each run stores its partials in a place of its own, where no other run replaces them
    before they are merged.
    """
    merged_path = run_dir(spark, "merged-daily-stats")
    partials = _store_partials(spark, data_dir, run_dir(spark, "merged-partials"))
    st.merge_stats(partials).write.parquet(merged_path)
    return spark.read.parquet(merged_path)


def daily_command_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, accepted commands and the distinct clients issuing them."""
    return st.daily_command_clients(_requests(spark, data_dir))


def agent_family_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and client family, all requests and commands."""
    return st.agent_family_daily(_requests(spark, data_dir))


def generic_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per agent that only the generic family recognises."""
    return st.generic_agent_counts(_requests(spark, data_dir))


def platform_label_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, commands and distinct clients by canonical platform label."""
    return st.platform_label_daily(_requests(spark, data_dir))


# Cross-checks in DuckDB SQL over the same tables, used by the tests.
DAILY_STATS_SQL = sql.stats_sql()
HOURLY_STATS_SQL = sql.stats_sql(13, "hour")
STATS_PER_FILE_SQL = sql.stats_sql(per_file=True)
DAILY_STATS_GEMSTASH_SQL = sql.stats_sql(gemstash="gemstash_fixed")
DAILY_COMMAND_CLIENTS_SQL = f"""WITH cmd AS (
  SELECT timestamp, client_ip FROM requests WHERE {sql.COMMAND_PREDICATE}
), {sql.client_key_ctes("cmd", "keyed")}
SELECT substr(timestamp, 1, 10) AS day, CAST(count(*) AS BIGINT) AS commands,
       CAST(count(DISTINCT client_key) AS BIGINT) AS clients
FROM keyed WHERE client_key IS NOT NULL AND length(timestamp) >= 10
GROUP BY 1"""
AGENT_FAMILY_DAILY_SQL = f"""WITH a AS (
  SELECT substr(timestamp, 1, 10) AS day, {sql.COMMAND_PREDICATE} AS is_cmd,
         {sql.agent_columns()}
  FROM requests
), b AS (SELECT day, is_cmd, {sql.AGENT_FIELDS} FROM a)
SELECT day, coalesce(family, 'none') AS family, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE is_cmd) AS BIGINT) AS commands
FROM b GROUP BY 1, 2"""
GENERIC_AGENT_COUNTS_SQL = f"""WITH a AS (
  SELECT client_ip, {sql.agent_columns()} FROM requests
), b AS (SELECT client_ip, {sql.AGENT_FIELDS} FROM a), g AS (
  SELECT client_ip, agent_name, agent_version FROM b WHERE family = 'generic'
), {sql.client_key_ctes("g", "k")}
SELECT agent_name, agent_version, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT client_key) AS BIGINT) AS clients
FROM k GROUP BY 1, 2"""
STATS_QUARANTINE_SQL = f"""WITH cmd AS (
  SELECT source_file, timestamp, client_ip, user_agent FROM requests
  WHERE {sql.COMMAND_PREDICATE}
), {sql.client_key_ctes("cmd", "keyed")}
SELECT source_file, timestamp, client_ip, user_agent,
       CASE WHEN client_key IS NULL THEN 'invalid_client' ELSE 'short_timestamp' END AS error
FROM keyed WHERE client_key IS NULL OR length(timestamp) < 10"""
