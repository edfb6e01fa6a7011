"""Jobs over the archive listing and the storage notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import objects
from logtally.session import read_table, run_dir
from logtally.sources.events import delivery_records
from logtally.sources.events import storage_event_records as flatten_records

# Sample spread of the archive: first archived day, last day, number of picks.
SAMPLE_START = "2017-06-04"
SAMPLE_END = "2025-04-09"
SAMPLE_COUNT = 100
SAMPLE_SEED = 20170604


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived objects and bytes per year and month, with a grand total."""
    return objects.archive_inventory(read_table(spark, data_dir, "log_objects"))


def log_file_sample(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """One random archived object on every step-th day between the sample dates."""
    return objects.log_file_sample(read_table(spark, data_dir, "log_objects"), SAMPLE_START,
                                   SAMPLE_END, SAMPLE_COUNT, seed)


def storage_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per storage record per delivered notification."""
    return flatten_records(read_table(spark, data_dir, "notifications"))


def _routed(spark: SparkSession, data_dir: str, name: str, allow_backfill: bool) -> DataFrame:
    """Route all records and store those with lane ``error`` apart, with their message id."""
    routed = objects.route_object_events(storage_event_records(spark, data_dir), allow_backfill)
    routed.where("lane = 'error'").write.parquet(run_dir(spark, f"{name}-quarantine"))
    return routed


def event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane and decoded key of each storage record (backfill off)."""
    return _routed(spark, data_dir, "event-routing", allow_backfill=False)


def backfill_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event routing with backfill on: restored archive objects go to the backfill lane."""
    return _routed(spark, data_dir, "backfill-routing", allow_backfill=True)


def object_output_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats key and lane/date download key of each routed record."""
    return objects.with_output_keys(event_routing(spark, data_dir))


def delivery_outcomes(spark: SparkSession, data_dir: str, on_error: str = "report") -> DataFrame:
    """Per delivered notification, how far strict routing gets and what must come again."""
    return objects.delivery_outcomes(delivery_records(read_table(spark, data_dir, "notifications")),
                                     on_error=on_error)


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the archived objects handled so far and those still to be restored.

    The pending objects' keys and sizes are stored as the list of restores to request.
    """
    path = run_dir(spark, "backfill-progress")
    routed = objects.route_object_events(storage_event_records(spark, data_dir), allow_backfill=True)
    (objects.with_progress(read_table(spark, data_dir, "log_objects"), routed)
     .write.partitionBy("handled").parquet(f"{path}/objects"))
    progress = spark.read.schema("key string, size long, year string, month string, handled boolean") \
        .parquet(f"{path}/objects")
    progress.where("NOT handled").select("key", "size").write.parquet(f"{path}/restores")
    return objects.backfill_progress(progress)


# Cross-checks in DuckDB SQL over the same tables, used by the tests.
ARCHIVE_INVENTORY_SQL = """WITH m AS (
  SELECT regexp_extract(key, 'fastly_json/(\\d{4}).(\\d{2})', 1) AS year,
         regexp_extract(key, 'fastly_json/(\\d{4}).(\\d{2})', 2) AS month, size
  FROM log_objects WHERE regexp_matches(key, 'fastly_json/(\\d{4}).(\\d{2})')
)
SELECT year, month, CAST(count(*) AS BIGINT) AS objects, CAST(sum(size) AS BIGINT) AS bytes
FROM m GROUP BY GROUPING SETS ((year, month), ())"""
STORAGE_EVENT_RECORDS_SQL = """WITH items AS (
  SELECT message_id, unnest(CAST(json_extract(payload, '$.Records') AS JSON[])) AS item
  FROM notifications
  WHERE json_valid(payload) AND json_type(payload, '$.Records') = 'ARRAY'
), envelope AS (
  SELECT message_id, json_extract_string(item, '$.Sns.Message') AS msg FROM items
  WHERE json_type(item, '$.Sns') IS NOT NULL AND json_type(item, '$.Sns') <> 'NULL'
), envelope_records AS (
  SELECT message_id, unnest(CAST(json_extract(msg, '$.Records') AS JSON[])) AS r FROM envelope
  WHERE json_valid(msg) AND json_type(msg, '$.Records') = 'ARRAY'
), bare_records AS (
  SELECT message_id, item AS r FROM items
  WHERE json_type(item, '$.Sns') IS NULL OR json_type(item, '$.Sns') = 'NULL'
), records AS (
  SELECT * FROM envelope_records UNION ALL SELECT * FROM bare_records
)
SELECT message_id, json_extract_string(r, '$.eventName') AS event_name,
       json_extract_string(r, '$.eventTime') AS event_time,
       json_extract_string(r, '$.s3.bucket.name') AS bucket,
       json_extract_string(r, '$.s3.object.key') AS url_key,
       CAST(json_extract(r, '$.s3.object.size') AS BIGINT) AS object_size
FROM records"""
_ROUTED_SQL = f"""routed AS (
  SELECT message_id, event_name, CASE
    WHEN event_name IS NULL THEN 'skipped'
    WHEN event_name = 'ObjectRestore:Completed' THEN 'backfill'
    WHEN event_name NOT IN ('ObjectCreated:Put', 'ObjectCreated:Post', 'ObjectCreated:Copy',
                            'ObjectCreated:CompleteMultipartUpload') THEN 'error'
    ELSE 'incremental' END AS lane, bucket, url_key
  FROM ({STORAGE_EVENT_RECORDS_SQL})
)"""
BACKFILL_PROGRESS_SQL = f"""WITH {_ROUTED_SQL}, announced AS (
  SELECT DISTINCT replace(replace(url_key, '%3A', ':'), '%20', ' ') AS key FROM routed
  WHERE lane IN ('incremental', 'backfill') AND bucket IS NOT NULL AND url_key IS NOT NULL
), m AS (
  SELECT regexp_extract(key, 'fastly_json/(\\d{{4}}).(\\d{{2}})', 1) AS year,
         regexp_extract(key, 'fastly_json/(\\d{{4}}).(\\d{{2}})', 2) AS month, size,
         key IN (SELECT key FROM announced) AS handled
  FROM log_objects WHERE regexp_matches(key, 'fastly_json/(\\d{{4}}).(\\d{{2}})')
)
SELECT year, month, CAST(count(*) AS BIGINT) AS objects, CAST(sum(size) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE handled) AS BIGINT) AS handled,
       CAST(count(*) FILTER (WHERE NOT handled) AS BIGINT) AS pending,
       CAST(coalesce(sum(size) FILTER (WHERE NOT handled), 0) AS BIGINT) AS pending_bytes
FROM m GROUP BY GROUPING SETS ((year, month), ())"""
