"""Tables that the training-data jobs read and the intermediate ones they write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.session import run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive the executors that wrote them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that the table does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hex_sha256(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)
