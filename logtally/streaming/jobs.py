"""Incremental runs: the batch jobs applied to new log objects and notifications.

Every stream uses ``foreachBatch`` with idempotent writes, so a micro-batch
replayed after a failure (Spark replays the same offsets from the checkpoint)
overwrites exactly what its first attempt wrote:

* per-object outputs are partitions keyed by the object, replaced on
  reprocessing (dynamic partition overwrite);
* per-batch outputs are partitions keyed by the batch id;
* stored client partials are kept by day (see :mod:`logtally.streaming.day_table`).

Exact distinct clients across objects cannot be kept by Spark's streaming
aggregation (no ``count(DISTINCT)``, and a watermark would drop rows that are
days late), so the streams store mergeable client partials (keyed hashes, not
addresses) and merge anew only the days that a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.objectkeys import object_day, stats_key
from logtally.operators.downloads import (MAX_BROADCAST_ROWS, catalog_fits_broadcast,
                                         coordinate_errors, fact_coordinates, facts_of,
                                         gem_coordinates)
from logtally.operators.objects import route_object_events, with_output_keys
from logtally.operators.stats import (client_stats_partials, daily_stats, merge_client_partials,
                                      merge_stats, quarantined, stat_commands)
from logtally.sinks.writers import write_download_facts, write_object_stats
from logtally.sources.events import storage_event_records
from logtally.sources.line_store import lines_of
from logtally.sources.lines import decode_download_lines, decode_stats_lines
from logtally.streaming.day_table import DayTable, overwrite_partitions, values_of
from logtally.streaming.stats_store import StatsStore

LINES_SCHEMA = "source_file string, line binary"
NOTIFICATIONS_SCHEMA = "message_id string, received_at timestamp, payload string"


def _overwrite(df: DataFrame, path: str, *partitions: str, per_object: bool = False) -> None:
    """Replace the written partitions of ``path`` with ``df``'s.

    Outputs keyed by log object (``per_object``) are clustered first, so each
    object's partition is one file; an object's output is bounded by the
    object's size.  Outputs keyed by day are not, since one day may hold most
    of a batch.
    """
    out = df.repartition(*partitions) if per_object else df
    overwrite_partitions(out, path, *partitions)


def read_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the table ``path``, one Parquet file or a folder of part files.

    Adds ``input_file``, the file that each row came from, and ``modified``, its time.
    """
    # A file stream takes a folder or a pattern; this pattern matches the path alone.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(pattern).select("*", F.col("_metadata.file_path").alias("input_file"),
                                     F.col("_metadata.file_modification_time").alias("modified")))


def _start(stream: DataFrame, fn, checkpoint: str, name: str,
           available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_merged(stats: DataFrame, days: list[str], path: str) -> None:
    """Replace the merged stats of some days.

    A day that has none left is written with one row without a field, which readers
    leave out, so that its former stats do not stay.
    """
    if days:
        listed = stats.sparkSession.createDataFrame([(d,) for d in days], "day string")
        _overwrite(listed.join(stats, "day", "left").hint("rebalance", "day"), path, "day")


def merged_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged daily stats that a stream keeps under ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/merged").where("field IS NOT NULL").select(
        F.col("day").cast("string"), "field", "value", "total", "unique")


def _uncounted(requests: DataFrame) -> DataFrame:
    """Commands that the stats leave out, with the reason."""
    bad = quarantined(stat_commands(requests, extra_cols=("source_file",), agent_fields=[]))
    return bad.select("source_file", "timestamp", "client_ip", "error")


def _apply_lines(df: DataFrame, batch_id: int, out_dir: str, hash_key: str | None
                 ) -> tuple[DataFrame, DataFrame, list[str]]:
    """Decode a batch of lines and store its client partials and rejected lines.

    An object can arrive in several files, in one batch or in many, and can be delivered
    again (see :class:`~logtally.streaming.stats_store.StatsStore`).  Returns the partials
    that count on the days that changed, the batch's objects and those days.
    """
    given = {"input_file": F.col("source_file"), "modified": F.lit(None).cast("timestamp")}
    df = df.withColumns({c: v for c, v in given.items() if c not in df.columns})
    # The decoder groups by object; here each of the object's files is on its own.
    lines = df.select(F.concat_ws("\0", "source_file", "input_file").alias("source_file"), "line")
    names = F.split("source_file", "\0")
    named = {"source_file": F.get(names, F.lit(0)), "input_file": F.get(names, F.lit(1))}
    decoded = decode_stats_lines(lines)
    decoded.all_lines = decoded.all_lines.persist()
    placed = {**named, "batch": F.lit(batch_id)}
    _overwrite(decoded.rejected.withColumns(placed), f"{out_dir}/quarantine", "batch")
    _overwrite(_uncounted(decoded.accepted).withColumns(placed), f"{out_dir}/uncounted", "batch")
    partials = client_stats_partials(decoded.accepted, hash_key).withColumns(named).persist()
    inputs = df.groupBy("source_file", "input_file").agg(F.max("modified").alias("modified"))
    store = StatsStore(df.sparkSession, out_dir)
    days = store.apply(partials, inputs, batch_id)
    partials.unpersist()
    decoded.all_lines.unpersist()
    return store.partials.read(days), inputs, days


def _object_stats(partials: DataFrame, inputs: DataFrame) -> DataFrame:
    """Each object's own stats, from all of its files; ``inputs`` says which objects."""
    objects = inputs.select("source_file").distinct()
    return (partials.join(objects, "source_file", "left_semi")
            .groupBy("source_file", "day", "field", "value", "client_hash")
            .agg(F.sum("total").alias("total")).groupBy("source_file", "day", "field", "value")
            .agg(F.sum("total").cast("bigint").alias("total"), F.count(F.lit(1)).alias("unique"))
            .join(objects, "source_file", "right")
            .withColumn("stats_key", stats_key(F.col("source_file"))))


def object_stats_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                        hash_key: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Each object's own daily stats, stored per object and as a document at its stats key.

    Outputs under ``out_dir``: ``stats`` (by object; see :func:`stored_object_stats`),
    ``documents`` (bare JSON per stats key), ``partials`` and ``objects`` (what counts, by
    day), and by batch ``quarantine`` (rejected lines) and ``uncounted`` (commands with an
    invalid address or short timestamp).
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        partials, inputs, _ = _apply_lines(df, batch_id, out_dir, hash_key)
        per_file = _object_stats(partials, inputs).persist()
        _overwrite(per_file, f"{out_dir}/stats", "source_file", per_object=True)
        write_object_stats(per_file, f"{out_dir}/documents")
        per_file.unpersist()
        df.unpersist()

    return _start(lines, batch, checkpoint, "object_stats", available_now)


def stored_object_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-object stats that a stream keeps under ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/stats").where("field IS NOT NULL").select(
        F.col("source_file").cast("string"), "stats_key", "day", "field", "value", "total",
        "unique")


def stream_merged_daily_stats(spark: SparkSession, lines: DataFrame, out_dir: str,
                              checkpoint: str, hash_key: str | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Per-object partials and documents, and exact merged daily stats over all objects.

    Outputs under ``out_dir``: ``merged`` (by day, see :func:`merged_stats`; a batch
    rewrites the days that its objects have or had), ``documents``, ``partials``,
    ``objects``, ``quarantine`` and ``uncounted``, as in :func:`object_stats_stream`.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        partials, inputs, days = _apply_lines(df, batch_id, out_dir, hash_key)
        write_object_stats(_object_stats(partials, inputs), f"{out_dir}/documents")
        _write_merged(merge_stats(partials), days, f"{out_dir}/merged")
        df.unpersist()

    return _start(lines, batch, checkpoint, "merged_daily_stats", available_now)


def live_daily_stats_stream(spark: SparkSession, requests: DataFrame, out_dir: str,
                            checkpoint: str, hash_key: str | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """A daily stats table kept exact as request rows stream in, late rows included.

    Each batch adds its commands per client to those of the days it touches; outputs
    under ``out_dir``: ``clients`` and ``merged`` (both by day) and ``quarantine``
    (commands with an invalid address or short timestamp).
    """
    clients = DayTable(spark, f"{out_dir}/clients",
                       "field string, value string, client_hash string, total long")
    key = ["day", "field", "value"]

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _overwrite(_uncounted(df).withColumn("batch", F.lit(batch_id)), f"{out_dir}/quarantine", "batch")
        added = client_stats_partials(df, hash_key).drop("source_file").persist()
        days = values_of(added, "day")
        if days:
            both = clients.read(days, before=batch_id).unionByName(added)
            clients.replace(both.groupBy(*key, "client_hash").agg(F.sum("total").alias("total")),
                            days, batch_id)
            _write_merged(merge_client_partials(clients.read(days), key), days, f"{out_dir}/merged")
        added.unpersist()
        df.unpersist()

    return _start(requests, batch, checkpoint, "live_daily_stats", available_now)


def event_routing_stream(spark: SparkSession, notifications: DataFrame, out_dir: str,
                         checkpoint: str, allow_backfill: bool = False,
                         available_now: bool = True) -> StreamingQuery:
    """Route every delivered storage record once per delivery.

    Outputs under ``out_dir``: ``routed`` (all records with their lane) and
    ``quarantine`` (lane ``error``), both partitioned by batch.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        routed = route_object_events(storage_event_records(df), allow_backfill)
        routed = routed.withColumn("batch", F.lit(batch_id)).persist()
        _overwrite(routed, f"{out_dir}/routed", "batch")
        _overwrite(routed.filter(F.col("lane") == "error"), f"{out_dir}/quarantine", "batch")
        routed.unpersist()

    return _start(notifications, batch, checkpoint, "event_routing", available_now)


def _announced(notifications: DataFrame, batch_id: int, out_dir: str, allow_backfill: bool
               ) -> DataFrame:
    """The objects that a batch of notifications announces, with lane and output keys.

    Faulty records are stored by batch.
    """
    routed = route_object_events(storage_event_records(notifications), allow_backfill).persist()
    _overwrite(routed.filter(F.col("lane") == "error").withColumn("batch", F.lit(batch_id)),
               f"{out_dir}/routing_errors", "batch")
    return with_output_keys(routed).withColumnRenamed("key", "source_file")


def _written_objects(keys: DataFrame, found: DataFrame, written: DayTable, batch_id: int
                     ) -> DataFrame:
    """Those of a batch's objects that need an output: with lines, or with an earlier output.

    Many announced objects have no lines in the archive, and each output is a folder of its
    own.  ``found`` names the objects with lines; ``written`` keeps, by month of the object,
    what was ever written, so that an object that lost its lines is still replaced.
    """
    day = object_day(F.col("source_file"))
    month = F.when(day.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.substring(day, 1, 7)).otherwise("undated")
    placed = keys.withColumn("day", month)
    months = values_of(placed, "day")
    if not months:
        return keys
    added = placed.join(found, "source_file", "left_semi")
    written.replace(written.read(months, before=batch_id).unionByName(added).distinct(), months, batch_id)
    return keys.join(written.read(months), keys.columns, "left_semi")


def object_downloads_stream(spark: SparkSession, notifications: DataFrame, lines: DataFrame,
                            catalog: DataFrame, out_dir: str, checkpoint: str,
                            allow_backfill: bool = True,
                            max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                            available_now: bool = True) -> StreamingQuery:
    """Download facts of every new or restored object, as gzip NDJSON under lane and date.

    ``lines`` is the archive's ``(source_file, line)`` table; from a line store (see
    :mod:`logtally.sources.line_store`) each batch reads only the objects that it was
    notified about.  Outputs under ``out_dir``: ``facts`` (one partition per object that has
    or had lines, replaced on redelivery; an object without downloads is one row of nulls),
    ``objects`` (the objects in ``facts``, by month), and by batch
    ``quarantine`` (undecodable lines), ``failed`` (downloads whose coordinates are errors)
    and ``routing_errors`` (records in the ``error`` lane).
    """
    # The catalog is one dimension for the whole stream: size it once.
    broadcast = catalog_fits_broadcast(catalog, max_broadcast_rows)
    written = DayTable(spark, f"{out_dir}/objects",
                       "source_file string, lane string, download_key string")

    def batch(df: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id)
        keys = _announced(df, batch_id, out_dir, allow_backfill).select(
            "source_file", "lane", "download_key").distinct().persist()
        decoded = decode_download_lines(lines_of(lines, keys))
        decoded.all_lines = decoded.all_lines.persist()
        _overwrite(decoded.rejected.withColumn("batch", number), f"{out_dir}/quarantine", "batch")
        rows = decoded.accepted.withColumn("response_status",
                                           F.col("response_status").cast("string"))
        downloads = fact_coordinates(rows, catalog, max_broadcast_rows, ("source_file",), broadcast)
        _overwrite(coordinate_errors(downloads).select(
            "source_file", "timestamp", "full_name", "status", "gem", "version", "platform", "reason")
            .withColumn("batch", number), f"{out_dir}/failed", "batch")
        facts = facts_of(gem_coordinates(downloads), ("source_file",))
        found = decoded.all_lines.select("source_file").distinct()
        objects = _written_objects(keys, found, written, batch_id)
        write_download_facts(objects.join(facts, "source_file", "left"), f"{out_dir}/facts")
        decoded.all_lines.unpersist()
        keys.unpersist()

    return _start(notifications, batch, checkpoint, "object_downloads", available_now)


def notified_object_stats_stream(spark: SparkSession, notifications: DataFrame,
                                 lines: DataFrame, out_dir: str, checkpoint: str,
                                 allow_backfill: bool = False,
                                 available_now: bool = True) -> StreamingQuery:
    """Each notified object's own daily stats, written at its stats key.

    Notifications are routed (:func:`route_object_events`); every object in
    the ``incremental`` lane (and ``backfill`` when allowed) has its lines read
    from ``lines`` and its stats stored per object, replacing earlier output
    for that object; from a line store only the announced objects are read.  Outputs under
    ``out_dir``: ``stats`` (see :func:`stored_object_stats`), ``documents``, and by batch
    ``quarantine`` (undecodable lines) and ``routing_errors`` (records in the ``error`` lane).
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        keys = _announced(df, batch_id, out_dir, allow_backfill).select("source_file").distinct().persist()
        decoded = decode_stats_lines(lines_of(lines, keys))
        _overwrite(decoded.rejected.withColumn("batch", F.lit(batch_id)), f"{out_dir}/quarantine", "batch")
        # An object without commands gets one row without a field, in place of older stats.
        per_file = keys.join(daily_stats(decoded.accepted, per_file=True), "source_file", "left") \
            .withColumn("stats_key", stats_key(F.col("source_file"))).persist()
        _overwrite(per_file, f"{out_dir}/stats", "source_file", per_object=True)
        write_object_stats(per_file, f"{out_dir}/documents")
        per_file.unpersist()
        keys.unpersist()

    return _start(notifications, batch, checkpoint, "notified_object_stats", available_now)
