import tempfile

import pytest
from pyspark.sql import SparkSession

from logtally.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logtally-tests-")
    builder = (SparkSession.builder.master("local[*]").appName("logtally-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", scratch))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return spark.sparkContext.getConf().get("spark.checkpoint.dir")


@pytest.fixture
def on_cluster(spark, monkeypatch):
    """The session as jobs see it on a cluster without a setting for client hashes."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")
