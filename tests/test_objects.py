import json

import pytest
from pyspark.sql import functions as F

from logtally.functions.objectkeys import download_key
from logtally.sources.events import storage_event_records

N = "2025-04-01T04:00:00.000-madeUpObjectName0001"


def test_download_keys(spark):
    cases = [(f"fastly_json/2025/04/01/{N}.log.gz", f"incremental/2025/04/01/{N}.json.gz"),
             (f"fastly_json/{N}.log.gz", f"incremental/2025/04/01/{N}.json.gz"),
             (f"fastly_json/2025/{N}.log.gz", f"incremental/2025/{N}.json.gz"),
             (f"fastly_json/fastly_json/{N}.log.gz.log.gz", f"incremental/2025/04/01/{N}.json.gz")]
    df = spark.createDataFrame(cases, "key string, expected string")
    out = df.select("expected", download_key(F.col("key"), F.lit("incremental")).alias("k"))
    for r in out.collect():
        assert r["k"] == r["expected"]


def _record(name, key, bucket="registry-logs.example"):
    rec = {"eventTime": "2025-04-01T05:00:00.000Z", "s3": {"object": {"size": 10}}}
    if name is not None:
        rec["eventName"] = name
    if bucket is not None:
        rec["s3"]["bucket"] = {"name": bucket}
    if key is not None:
        rec["s3"]["object"]["key"] = key
    return rec


def _envelope(records):
    return json.dumps({"Records": [{"Sns": {"Message": json.dumps({"Records": records})}}]})
