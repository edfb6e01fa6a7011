"""Tables by day whose days are replaced by batches, at a cost that does not grow with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace those partitions of a Parquet table that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def values_of(df: DataFrame, column: str) -> list[str]:
    """The distinct values of a column that has few, such as days."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


class DayTable:
    """A table partitioned by ``day`` of which every day is kept in two versions.

    A batch reads a day's newest version from before it and writes the day whole into the
    other one.  If it is repeated after a failure, it finds the same rows and writes to the
    same place.  So a batch costs what the days that it touches hold, in few files each,
    however many batches came before.  Days are few (a calendar's), so their names may be
    collected and become partition filters.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.columns = spark, path, columns
        self.schema = f"{columns}, _empty boolean, written_by long, day string, version int"

    def _stored(self) -> DataFrame:
        # Writing no row makes sure that there is a folder to read.
        overwrite_partitions(self.spark.createDataFrame([], self.schema), self.path, "day", "version")
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _newest(self, stored: DataFrame, days: list[str] | None, before: int | None
                ) -> dict[str, tuple[int, int]]:
        """Each day's newest version and the batch that wrote it."""
        if days is not None:
            stored = stored.where(F.col("day").isin(days))
        if before is not None:
            stored = stored.where(F.col("written_by") < before)
        rows = stored.groupBy("day", "version").agg(F.max("written_by").alias("batch")).collect()
        return {r["day"]: (r["version"], r["batch"]) for r in sorted(rows, key=lambda r: r["batch"])}

    @staticmethod
    def _chosen(versions: dict[str, int]) -> Column:
        chosen = F.lit(False)
        for version in (0, 1):
            days = [day for day, v in versions.items() if v == version]
            if days:
                chosen = chosen | ((F.col("version") == version) & F.col("day").isin(days))
        return chosen

    def read(self, days: list[str] | None = None, before: int | None = None) -> DataFrame:
        """The newest rows of all or some days, or those from before a batch."""
        stored = self._stored()
        newest = self._newest(stored, days, before)
        versions = {day: version for day, (version, _) in newest.items()}
        return (stored.where(self._chosen(versions)).where("NOT coalesce(_empty, false)")
                .drop("version", "written_by", "_empty"))

    def next_batch(self) -> int:
        """A number above those of all batches so far, for runs that are not numbered."""
        return (self._stored().agg(F.max("written_by")).first()[0] or 0) + 1

    def replace(self, rows: DataFrame, days: list[str], batch: int) -> None:
        """Make ``rows`` the content of ``days``; a day without rows becomes empty."""
        newest = self._newest(self._stored(), days, batch)
        target = self.spark.createDataFrame(
            [(day, 1 - newest[day][0] if day in newest else 0) for day in days],
            "day string, version int")
        marks = target.withColumn("_empty", F.lit(True))
        placed = rows.join(F.broadcast(target), "day").unionByName(marks, allowMissingColumns=True)
        # Small days become one file; one that holds most rows is split.
        overwrite_partitions(placed.withColumn("written_by", F.lit(batch).cast("long"))
                             .hint("rebalance", "day"), self.path, "day", "version")
