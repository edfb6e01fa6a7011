"""Spark session settings and shared output folders for the log jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for event times, adaptive execution for
# runtime coalescing and skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
}

_local_dir: str | None = None
_process_key: str | None = None


def build_session(master: str | None = None, app_name: str = "logtally",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only when that is unset, as in a
    single-machine run, a private temporary folder is created once per process; on
    a cluster, whose machines do not share such a folder, this is an error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    global _local_dir
    if _local_dir is None:
        _local_dir = tempfile.mkdtemp(prefix="logtally-")
        spark.sparkContext.setCheckpointDir(_local_dir + "/rdd")
    return _local_dir


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def dataset_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder under the shared folder where all runs on one data set keep their state."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def process_hash_key(spark: SparkSession) -> str:
    """The secret key of client hashes that only this process merges with each other.

    It is the setting ``spark.logtally.clientHashKey``; unset, a random key for as long as
    the process lives.  The key travels with the query, so a cluster needs no setting either.
    """
    global _process_key
    key = spark.conf.get("spark.logtally.clientHashKey", None)
    if not key:
        _process_key = _process_key or uuid.uuid4().hex
        key = _process_key
    return key


def client_hash_key(spark: SparkSession) -> str:
    """The secret key of client hashes that later processes may add to, such as a stream's.

    Addresses are few enough to try them all, so hashes hide them only while the key is
    secret.  Stored hashes can be merged only if they share a key.  So on a cluster it is an
    error not to set ``spark.logtally.clientHashKey``; a single machine does with
    :func:`process_hash_key`.
    """
    if (not spark.conf.get("spark.logtally.clientHashKey", None)
            and not spark.sparkContext.master.startswith("local")):
        raise ValueError("set spark.logtally.clientHashKey to a secret of your own")
    return process_hash_key(spark)


def table_path(data_dir: str, name: str) -> str:
    """Where a folder of tables holds one of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one of the Parquet tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
