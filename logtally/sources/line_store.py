"""Raw log lines laid out by object, so that the lines of a few objects are found quickly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.objectkeys import object_day

SCHEMA = "source_file string, line binary, object_day string"
#: Up to so many days, each day's range of object names is looked up on its own.
MOST_RANGES = 200


def _day(source_file: Column) -> Column:
    day = object_day(source_file)
    return F.when(day.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), day).otherwise("undated")


def write_line_store(lines: DataFrame, path: str) -> None:
    """Store ``(source_file, line)`` rows by the day of their object, in ranges of objects.

    Every file holds neighbouring objects in order, so its statistics tell which objects it
    can have.  A day of any size is spread over files.
    """
    (lines.select("source_file", "line", _day(F.col("source_file")).alias("object_day"))
     .repartitionByRange("object_day", "source_file").sortWithinPartitions("object_day", "source_file")
     .write.partitionBy("object_day").parquet(path))


def read_line_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def lines_of(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """The lines of the objects named in the column ``source_file`` of ``objects``.

    From a line store only the folders of the objects' days are read, and there only the
    files and row groups whose range of names meets the objects'.  Other tables of lines
    are read whole.
    """
    wanted = objects.select("source_file").where("source_file IS NOT NULL").distinct()
    if "object_day" in lines.columns:
        ranges = (wanted.groupBy(_day(F.col("source_file")).alias("day"))
                  .agg(F.min("source_file"), F.max("source_file")).collect())
        near = F.col("object_day").isin([day for day, _, _ in ranges])
        if len(ranges) <= MOST_RANGES:
            within = F.lit(False)
            for day, first, last in ranges:
                within = within | ((F.col("object_day") == day)
                                   & F.col("source_file").between(first, last))
            near = near & within
        lines = lines.where(near)
    return lines.join(wanted, "source_file", "left_semi").select("source_file", "line")
