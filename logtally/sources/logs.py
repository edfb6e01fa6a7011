"""Raw log objects: newline-delimited JSON files, plain or gzip, keyed by object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.objectkeys import percent_decode


# Archive object names contain colons, which the checksumming local file
# system rejects; the raw local file system reads them.  Other file systems
# ignore these settings.
LOCAL_FS_OPTIONS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                    "fs.file.impl.disable.cache": "true"}


def read_log_objects(spark: SparkSession, path: str, key_prefix: str = "",
                     glob: str | None = None) -> DataFrame:
    """Lines of every log object under ``path`` as ``(source_file, line binary)``.

    Files ending in ``.gz`` are decompressed by Spark's codec support; lines are
    kept as raw bytes so that the decoders can reject invalid UTF-8.  The object
    key is the file's path relative to ``path`` with ``key_prefix`` in front.
    Lines are split on ``\\n`` only, so a trailing ``\\r`` stays in the line.
    """
    reader = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .options(**LOCAL_FS_OPTIONS))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    base = path.rstrip("/") + "/"
    # The file path is a URI: decode %XX escapes but keep '+' as written.
    file_path = percent_decode(F.col("_metadata.file_path"))["key"]
    rel = F.regexp_replace(file_path, r"\A(?:file:)?/*", "/")
    base_norm = F.regexp_replace(F.lit(base), r"\A(?:file:)?/*", "/")
    key = F.concat(F.lit(key_prefix), F.substring(rel, F.length(base_norm) + 1, 1 << 30))
    return df.select(key.alias("source_file"), F.col("value").cast("binary").alias("line"))


def read_log_object_stream(spark: SparkSession, path: str, key_prefix: str = "",
                           glob: str | None = None, max_files_per_trigger: int = 64) -> DataFrame:
    """New log objects under ``path`` as a stream of ``(source_file, line binary)``.

    Each object is one file and so lands whole in one micro-batch, which is
    what the per-object stream jobs rely on.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true")
              .options(**LOCAL_FS_OPTIONS))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    base = path.rstrip("/") + "/"
    file_path = percent_decode(F.col("_metadata.file_path"))["key"]
    rel = F.regexp_replace(file_path, r"\A(?:file:)?/*", "/")
    base_norm = F.regexp_replace(F.lit(base), r"\A(?:file:)?/*", "/")
    key = F.concat(F.lit(key_prefix), F.substring(rel, F.length(base_norm) + 1, 1 << 30))
    return df.select(key.alias("source_file"), F.col("value").cast("binary").alias("line"))
