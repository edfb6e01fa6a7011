"""Stored client partials of log objects, of which each object's last delivery counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.objectkeys import object_day
from logtally.streaming.day_table import DayTable, values_of

#: Part files of one write share an identifier in their names.
_WRITE = r"part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"


def delivery_of(input_file: Column) -> Column:
    """The write that a file belongs to; files without such a mark belong together."""
    return F.regexp_extract(input_file, _WRITE, 1)


class StatsStore:
    """Mergeable stats of log objects under one folder, by day.

    ``partials`` has commands per object, file, day, field, value and hashed client.
    ``objects`` lists the files of each object's last delivery with the days that they
    have rows for, so that a batch finds what it replaces without a search.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.partials = DayTable(spark, f"{path}/partials", (
            "source_file string, delivery string, input_file string, field string, value string, "
            "client_hash string, total long"))
        self.objects = DayTable(spark, f"{path}/objects", (
            "source_file string, delivery string, input_file string, days array<string>"))

    @staticmethod
    def _staying(old: DataFrame, new: DataFrame) -> DataFrame:
        """Rows that the files in ``new`` leave alone: other objects, other files of the same write."""
        return (old.join(new.withColumnRenamed("delivery", "_delivery"), "source_file", "left")
                .where("_delivery IS NULL OR delivery = _delivery AND NOT array_contains(_files, input_file)")
                .drop("_delivery", "_files"))

    def apply(self, partials: DataFrame, inputs: DataFrame, batch: int) -> list[str]:
        """Store a batch's partials and return the days that changed.

        ``inputs`` names each file read, ``source_file, input_file, modified``, also those
        without commands; ``partials`` has ``source_file, input_file`` and the partials'
        columns.  A file that comes again replaces its former content.  A new write of an
        object replaces all of its files; of several in one batch the last written counts.
        """
        files = inputs.withColumn("delivery", delivery_of(F.col("input_file")))
        last = files.groupBy("source_file").agg(
            F.max_by("delivery", F.struct("modified", "delivery")).alias("delivery"))
        files = files.join(last, ["source_file", "delivery"])
        new = files.groupBy("source_file", "delivery").agg(
            F.collect_set("input_file").alias("_files")).persist()
        counted = partials.withColumn("delivery", delivery_of(F.col("input_file"))).join(
            new.drop("_files"), ["source_file", "delivery"], "left_semi")
        named = object_day(F.col("source_file"))
        object_days = values_of(new.select(named.alias("day")), "day")
        listed = self.objects.read(object_days, before=batch)
        before = listed.join(new, "source_file", "left_semi").select(F.explode("days").alias("day"))
        days = values_of(counted.select("day").union(before), "day")
        if days:
            left = self._staying(self.partials.read(days, before=batch), new)
            self.partials.replace(left.unionByName(counted), days, batch)
        key = ["source_file", "delivery", "input_file"]
        entries = files.select(*key).distinct().join(
            counted.groupBy(*key).agg(F.collect_set("day").alias("days")), key, "left")
        entries = entries.withColumn("days", F.coalesce("days", F.array())).withColumn("day", named)
        self.objects.replace(self._staying(listed, new).unionByName(entries), object_days, batch)
        new.unpersist()
        return days
