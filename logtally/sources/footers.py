"""What Parquet files say about their columns, without reading the rows."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def value_counts(spark: SparkSession, path: str) -> dict[str, int]:
    """The number of non-null values of each flat column of a Parquet table.

    Spark answers such counts from the files' footers if its newer Parquet source is used
    with aggregate push-down.  Both are switched on in a session of their own, so other
    reads keep their settings.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    table = session.read.parquet(path)
    flat = [f.name for f in table.schema if f.dataType.typeName() not in ("struct", "array", "map")]
    return table.agg(*[F.count(c).alias(c) for c in flat]).first().asDict() if flat else {}
