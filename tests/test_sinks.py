import glob
import gzip
import json
import uuid

from pyspark.sql import functions as F

from request_rows import make_requests
from logtally.operators import stats as st
from logtally.sinks.writers import write_download_facts, write_rollup_parquet, write_stats_json

ID = "0123456789abcdef"


def _out(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def test_stats_report_envelope(spark, scratch):
    rows = [{"user_agent": f"bundler/2.5.3 rubygems/3.5.3 ruby/3.3.0 (x86_64-linux) command/install {ID}",
             "source_file": f"obj{i}", "timestamp": f"2025-03-0{1 + i % 2} 10:00:00"}
            for i in range(4)]
    req = make_requests(spark, rows)
    path = _out(scratch, "report")
    write_stats_json(st.daily_stats(req), path, files=req.select("source_file"))
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 1
    doc = json.loads(open(parts[0]).read())
    assert list(doc) == ["ran_at", "stats", "files"]
    assert doc["files"] == ["obj0", "obj1", "obj2", "obj3"]
    assert list(doc["stats"]) == ["2025-03-01", "2025-03-02"]
    day = doc["stats"]["2025-03-01"]
    assert list(day) == st.REPORT_FIELDS and day["gemstash"] == {}
    assert day["bundler"]["2.5.3"] == {"total": 2, "unique": 1}
    bare = _out(scratch, "bare")
    write_stats_json(st.daily_stats(req), bare, envelope=False)
    assert list(json.loads(open(glob.glob(f"{bare}/part-*")[0]).read())) == [
        "2025-03-01", "2025-03-02"]


def test_download_facts_layout(spark, scratch):
    facts = spark.createDataFrame(
        [("incremental", "incremental/2025/04/01/N.json.gz", "a", None),
         ("backfill", "backfill/2017/06/05/M.json.gz", "b", "x")],
        "lane string, download_key string, gem string, platform string")
    path = _out(scratch, "facts")
    write_download_facts(facts, path)
    files = glob.glob(f"{path}/lane=incremental/year=2025/month=04/day=01/object=*N.json.gz/*.gz")
    assert len(files) == 1
    with gzip.open(files[0], "rt") as fh:
        row = json.loads(fh.readline())
    assert row == {"gem": "a", "platform": None}
    # Writing one object again replaces only its partition.
    write_download_facts(facts.filter(F.col("gem") == "a"), path)
    assert len(glob.glob(f"{path}/lane=*/year=*/month=*/day=*/object=*/*.json.gz")) == 2


def test_rollup_single_file(spark, scratch):
    df = spark.range(100).select(F.lit("2025").alias("year"), F.col("id").cast("string").alias("value"))
    path = _out(scratch, "rollup")
    write_rollup_parquet(df.repartition(4), path)
    assert len(glob.glob(f"{path}/*.parquet")) == 1


def test_read_log_objects_keys_and_bytes(spark, scratch):
    import os
    from logtally.sources.logs import read_log_objects
    root = _out(scratch, "objects")
    os.makedirs(f"{root}/2025/03/01")
    # Made-up log lines, one of them not valid UTF-8.
    with gzip.open(f"{root}/2025/03/01/a+b c.log.gz", "wb") as fh:
        fh.write(b'{"x":1}\n\xff\xfe\n{"y":2}\r\n')
    with open(f"{root}/plain.log", "wb") as fh:
        fh.write(b'{"z":3}\n')
    with gzip.open(f"{root}/2025/03/01/2025-03-01T04:00:00.000-abc.log.gz", "wb") as fh:
        fh.write(b'{"c":4}\n')
    rows = read_log_objects(spark, root, key_prefix="fastly_json/").collect()
    got = sorted((r["source_file"], bytes(r["line"])) for r in rows)
    assert got == sorted([("fastly_json/2025/03/01/a+b c.log.gz", b'\xff\xfe'),
                          ("fastly_json/2025/03/01/a+b c.log.gz", b'{"x":1}'),
                          ("fastly_json/2025/03/01/a+b c.log.gz", b'{"y":2}\r'),
                          ("fastly_json/2025/03/01/2025-03-01T04:00:00.000-abc.log.gz",
                           b'{"c":4}'),
                          ("fastly_json/plain.log", b'{"z":3}')])
