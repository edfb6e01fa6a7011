"""Sinks of the log jobs.

Spark writes folders of part files, so an output "key" is a partition value:
each log object's output is one partition, overwritten in place when the
object is processed again (dynamic partition overwrite), never appended to.
Outputs written whole (reports, rollups, sampled tables) refuse to replace
an existing path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.stats import REPORT_FIELDS

_COUNTER = "struct<total:bigint,unique:bigint>"


def sorted_map(entries: F.Column) -> F.Column:
    """A map from an array of (key, value) structs, with keys in byte order.

    Values may be maps, which cannot be sorted, so the keys are sorted alone.
    """
    unsorted = F.map_from_entries(entries)
    keys = F.array_sort(F.map_keys(unsorted))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: unsorted[k]))


def _day_documents(stats: DataFrame, day_col: str = "day") -> DataFrame:
    """One row per day: the day and its eight fields, each value -> ``{total, unique}``."""
    per_field = stats.groupBy(day_col, "field").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            F.col("value"), F.struct("total", "unique"))))).alias("values"))
    per_day = per_field.groupBy(day_col).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "values"))).alias("fields"))
    empty = F.create_map().cast(f"map<string,{_COUNTER}>")
    doc = F.struct(*[F.coalesce(F.col("fields")[f], empty).alias(f) for f in REPORT_FIELDS])
    return per_day.select(F.col(day_col).alias("day"), doc.alias("doc"))


def stats_document(stats: DataFrame, day_col: str = "day") -> DataFrame:
    """One row holding the nested stats: day -> field -> value -> ``{total, unique}``.

    The document is bounded by days x values, not by the number of requests.
    """
    return _day_documents(stats, day_col).agg(
        sorted_map(F.collect_list(F.struct("day", "doc"))).alias("stats"))


def write_stats_json(stats: DataFrame, path: str, files: DataFrame | None = None,
                     envelope: bool = True) -> None:
    """Write the stats as one JSON document.

    With ``envelope`` the document is ``{ran_at, stats, files}``, ``files``
    listing the objects read (one column ``source_file``); without it, the bare
    stats map, as stored for a single object.
    """
    if envelope:
        # Days and object keys meet in one aggregate over their union.
        days = _day_documents(stats).select("day", "doc", F.lit(None).cast("string")
                                            .alias("source_file"))
        listed = (files.select("source_file").distinct() if files is not None
                  else days.select("source_file").limit(0))
        both = days.unionByName(listed, allowMissingColumns=True)
        body = both.agg(
            sorted_map(F.collect_list(F.when(F.col("day").isNotNull(),
                                             F.struct("day", "doc")))).alias("stats"),
            F.array_sort(F.collect_list("source_file")).alias("files"))
        out = body.select(F.to_json(F.struct(
            F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("ran_at"),
            "stats", "files")).alias("value"))
    else:
        out = stats_document(stats).select(F.to_json("stats").alias("value"))
    out.coalesce(1).write.text(path)


def write_object_stats(per_file_stats: DataFrame, path: str) -> None:
    """Write each object's own bare stats document under its stats key.

    ``per_file_stats`` has ``stats_key, day, field, value, total, unique``; one
    partition per stats key is replaced when the object is processed again.  An object
    without commands has one row with no day, and an empty document.
    """
    per_field = per_file_stats.groupBy("stats_key", "day", "field").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct(
            F.col("value"), F.struct("total", "unique")))))).alias("values"))
    per_day = per_field.groupBy("stats_key", "day").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("field").isNotNull(), F.struct(
            "field", "values")))).alias("fields"))
    empty = F.create_map().cast(f"map<string,{_COUNTER}>")
    doc = F.struct(*[F.coalesce(F.col("fields")[f], empty).alias(f) for f in REPORT_FIELDS])
    docs = per_day.groupBy("stats_key").agg(F.to_json(sorted_map(F.collect_list(
        F.when(F.col("day").isNotNull(), F.struct(F.col("day"), doc))))).alias("value"))
    (docs.repartition("stats_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("stats_key").text(path))


def write_download_facts(facts: DataFrame, path: str) -> None:
    """Gzip NDJSON facts under ``lane/year/month/day/object``; nulls are written out.

    ``object`` is the whole download key, so objects with one name in two folders stay
    apart.

    ``facts`` needs ``lane`` and ``download_key`` columns (see ``with_output_keys``).
    """
    parts = F.split(F.col("download_key"), "/")
    keyed = facts.select(
        "*", F.get(parts, 1).alias("year"), F.get(parts, 2).alias("month"),
        F.get(parts, 3).alias("day"), F.col("download_key").alias("object"))
    (keyed.drop("download_key").repartition("lane", "object").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
     .option("ignoreNullFields", "false")
     .partitionBy("lane", "year", "month", "day", "object").json(path))


def write_requests_parquet(requests: DataFrame, path: str) -> None:
    """Parquet partitioned by ``year``, ``month`` and ``day`` strings."""
    requests.write.partitionBy("year", "month", "day").parquet(path)


def write_rollup_parquet(rollup: DataFrame, path: str) -> None:
    """The rollup as a single Parquet file; the aggregate is small (days x keys x values)."""
    rollup.coalesce(1).write.parquet(path)
