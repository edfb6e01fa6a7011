"""Streaming runs over the archive's tables, driven to completion and read back.

Each job reads its table as a file stream (``availableNow`` trigger), writes
through the idempotent ``foreachBatch`` sinks of :mod:`logtally.streaming.jobs`
under a fresh folder of the shared folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.downloads import download_facts
from logtally.session import process_hash_key, read_table, run_dir
from logtally.sources.catalog import gem_name_catalog
from logtally.sources.line_store import read_line_store, write_line_store
from logtally.sources.lines import decode_download_lines
from logtally.streaming import jobs as sj


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _line_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines laid out by object, so that a batch reads only what it was notified of."""
    path = run_dir(spark, "line-store")
    write_line_store(read_table(spark, data_dir, "log_lines"), path)
    return read_line_store(spark, path)


def live_daily_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stats kept exact while request rows stream in."""
    out, ckpt = run_dir(spark, "live-stats"), run_dir(spark, "live-stats-checkpoint")
    stream = sj.read_stream(spark, f"{data_dir}/requests.parquet",
                            read_table(spark, data_dir, "requests").schema)
    _run(sj.live_daily_stats_stream(spark, stream, out, ckpt, process_hash_key(spark)))
    return sj.merged_stats(spark, out)


def stream_merged_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact merged daily stats over raw log objects as they arrive."""
    out, ckpt = run_dir(spark, "merged-stream"), run_dir(spark, "merged-stream-checkpoint")
    stream = sj.read_stream(spark, f"{data_dir}/log_lines.parquet", sj.LINES_SCHEMA)
    _run(sj.stream_merged_daily_stats(spark, stream, out, ckpt, process_hash_key(spark)))
    return sj.merged_stats(spark, out)


def object_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving object's own daily stats, stored under its stats key."""
    out, ckpt = run_dir(spark, "object-stats"), run_dir(spark, "object-stats-checkpoint")
    stream = sj.read_stream(spark, f"{data_dir}/log_lines.parquet", sj.LINES_SCHEMA)
    _run(sj.object_stats_stream(spark, stream, out, ckpt, process_hash_key(spark)))
    return sj.stored_object_stats(spark, out)


def event_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage records routed as notifications are delivered."""
    out, ckpt = run_dir(spark, "routing"), run_dir(spark, "routing-checkpoint")
    stream = sj.read_stream(spark, f"{data_dir}/notifications.parquet", sj.NOTIFICATIONS_SCHEMA)
    _run(sj.event_routing_stream(spark, stream, out, ckpt))
    return spark.read.parquet(f"{out}/routed").select(
        "message_id", "event_name", "event_time", "bucket", "url_key", "object_size", "key",
        "lane")


def object_downloads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download facts of each notified object, written as gzip NDJSON by lane and date."""
    out, ckpt = run_dir(spark, "object-downloads"), run_dir(spark, "object-downloads-checkpoint")
    stream = sj.read_stream(spark, f"{data_dir}/notifications.parquet", sj.NOTIFICATIONS_SCHEMA)
    lines = _line_store(spark, data_dir)
    catalog = gem_name_catalog(read_table(spark, data_dir, "gem_names"))
    # The facts' columns do not depend on the data, and there may be none at all.
    empty = decode_download_lines(lines.limit(0)).accepted.withColumn(
        "response_status", F.col("response_status").cast("string"))
    facts = download_facts(empty, catalog).select("*", *[
        F.lit("").alias(c) for c in ("lane", "year", "month", "day", "object")])
    facts.limit(0).write.json(f"{out}/facts")
    _run(sj.object_downloads_stream(spark, stream, lines, catalog, out, ckpt))
    return spark.read.schema(facts.schema).json(f"{out}/facts").where("request_path IS NOT NULL")


def notified_object_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-object daily stats of every object announced by a storage notification."""
    out, ckpt = run_dir(spark, "notified-stats"), run_dir(spark, "notified-stats-checkpoint")
    stream = sj.read_stream(spark, f"{data_dir}/notifications.parquet", sj.NOTIFICATIONS_SCHEMA)
    lines = _line_store(spark, data_dir)
    schema = ("source_file string, day string, field string, value string, total bigint, "
              "unique bigint, stats_key string")
    spark.createDataFrame([], schema).write.parquet(f"{out}/stats")
    _run(sj.notified_object_stats_stream(spark, stream, lines, out, ckpt))
    return sj.stored_object_stats(spark, out)
