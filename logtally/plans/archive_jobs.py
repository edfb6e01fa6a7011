"""Jobs over an archive folder of raw NDJSON log objects (plain or gzip).

These run the log jobs where the logs are stored: every object under a folder
is read with its key, decoded under the stats or download contract, and the
rejected lines are stored apart with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import stats as st
from logtally.operators.downloads import MAX_BROADCAST_ROWS, download_facts
from logtally.sinks.writers import write_stats_json
from logtally.sources.lines import decode_download_lines, decode_stats_lines
from logtally.sources.logs import read_log_objects


def stats_from_objects(spark: SparkSession, objects_path: str, out_dir: str,
                       key_prefix: str = "fastly_json/", glob: str | None = None) -> DataFrame:
    """Daily stats of every object under ``objects_path``.

    ``out_dir`` must not exist yet.  Writes under it: ``quarantine`` (rejected
    lines with object key,
    raw line and reason), ``stats`` (the flat stats table) and ``report`` (one
    ``{ran_at, stats, files}`` JSON document).  Returns the stats table.
    """
    lines = read_log_objects(spark, objects_path, key_prefix, glob)
    decoded = decode_stats_lines(lines)
    decoded.rejected.write.parquet(f"{out_dir}/quarantine")
    st.daily_stats(decoded.accepted).write.parquet(f"{out_dir}/stats")
    stats = spark.read.parquet(f"{out_dir}/stats")
    write_stats_json(stats, f"{out_dir}/report", files=lines.select("source_file"))
    return stats


def facts_from_objects(spark: SparkSession, objects_path: str, catalog: DataFrame,
                       out_dir: str, key_prefix: str = "fastly_json/", glob: str | None = None,
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Download facts of every object under ``objects_path``, written as gzip NDJSON.

    Writes under ``out_dir``: ``quarantine`` (undecodable lines) and ``facts``
    (partitioned by object).  Returns the facts read back.
    """
    lines = read_log_objects(spark, objects_path, key_prefix, glob)
    decoded = decode_download_lines(lines)
    decoded.rejected.write.parquet(f"{out_dir}/quarantine")
    rows = decoded.accepted.withColumn("response_status",
                                       F.col("response_status").cast("string"))
    facts = download_facts(rows, catalog, max_broadcast_rows)
    (facts.repartition("source_file").write.option("compression", "gzip")
     .option("ignoreNullFields", "false").partitionBy("source_file").json(f"{out_dir}/facts"))
    return spark.read.schema(facts.schema).json(f"{out_dir}/facts")
