"""Streams equal their batch jobs, across restarts and redelivered objects."""

import json
import uuid

from pyspark.sql import functions as F

from request_rows import data_dir, make_requests
from logtally.operators import stats as st
from logtally.plans import stream_jobs
from logtally.session import read_table
from logtally.streaming import jobs as sj


def _folder(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def _stats_set(df):
    return {(r["day"], r["field"], r["value"], r["total"], r["unique"]) for r in df.collect()}


def _split_by_object(df, out, objects):
    for i, obj in enumerate(objects):
        df.filter(F.col("source_file") == obj).coalesce(1).write.parquet(f"{out}/part{i:03d}")


def test_live_stream_equals_batch(spark, scratch):
    requests = read_table(spark, data_dir("sf0.001"), "requests")
    src, out, ckpt = (_folder(scratch, n) for n in ("req", "live", "live-ckpt"))
    requests.repartition(3).write.parquet(src)
    stream = (spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1)
              .parquet(src))
    q = sj.live_daily_stats_stream(spark, stream, out, ckpt)
    q.awaitTermination()
    assert q.exception() is None
    merged = spark.read.parquet(f"{out}/merged").withColumn("day", F.col("day").cast("string"))
    assert _stats_set(merged) == _stats_set(st.daily_stats(requests))
    # Three batches touched the days; each day is kept in two versions at most.
    versions = spark.read.parquet(f"{out}/clients").groupBy("day").agg(
        F.count_distinct("version").alias("n"), F.max("written_by").alias("last"))
    assert versions.agg(F.max("n"), F.max("last")).first() == (2, 2)


def test_object_stats_stream_over_raw_files(spark, scratch):
    import gzip
    import os
    from logtally.sources.logs import read_log_object_stream
    root = _folder(scratch, "raw")
    os.makedirs(f"{root}/in/2025/04/01")
    # A made-up log line in an object named like an archive object.
    with gzip.open(f"{root}/in/2025/04/01/2025-04-01T04:00:00.000-abc.log.gz", "wb") as fh:
        fh.write(b'{"timestamp":"2025-04-01 04:00:00","request_path":"/versions",'
                 b'"request_query":"","user_agent":"curl/8","tls_cipher":"X",'
                 b'"client_ip":"192.0.2.1"}\n\xff\n')
    stream = read_log_object_stream(spark, f"{root}/in", key_prefix="fastly_json/")
    q = sj.object_stats_stream(spark, stream, f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    assert q.exception() is None
    rows = spark.read.parquet(f"{root}/out/stats").collect()
    assert [(r["stats_key"], r["field"], r["value"], r["total"]) for r in rows] == [
        ("fastly_stats/2025/04/01/2025-04-01T04:00:00.000-abc.log.gz.json", "tls_cipher", "X", 1)]
    assert spark.read.parquet(f"{root}/out/quarantine").count() == 1


STREAM_JOBS = ["live_daily_stats_stream", "stream_merged_daily_stats", "object_stats_stream",
               "event_routing_stream", "object_downloads_stream", "notified_object_stats"]


def _rows(df):
    return sorted((json.dumps(r.asDict(recursive=True), default=str, sort_keys=True)
                   for r in df.collect()))


def test_streams_read_tables_of_several_files(spark, scratch):
    whole, parts = data_dir("sf0.001"), _folder(scratch, "parts")
    for name in ("requests", "log_lines", "notifications", "gem_names"):
        read_table(spark, whole, name).repartition(3).write.parquet(f"{parts}/{name}.parquet")
    for name in STREAM_JOBS:
        job = getattr(stream_jobs, name)
        one = _rows(job(spark, whole))
        assert one and one == _rows(job(spark, parts)), name


def test_object_in_several_batches_and_replaced_object(spark, scratch):
    src, out, ckpt = (_folder(scratch, n) for n in ("split", "split-out", "split-ckpt"))
    # Made-up log lines of one object, whose parts arrive in three batches.
    line = ('{"timestamp":"2025-04-01 04:00:00","request_path":"%s","request_query":"",'
            '"user_agent":"curl/8","tls_cipher":"X","client_ip":"192.0.2.%d"}')
    rows = spark.range(3).select(F.lit("a/o.log.gz").alias("source_file"), F.format_string(
        line.replace("%s", "/versions"), F.col("id")).cast("binary").alias("line"))

    def deliver(df, file):
        df = df.withColumn("input_file", F.lit(file))
        df.coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
        query = sj.stream_merged_daily_stats(spark, stream, out, ckpt)
        query.awaitTermination()
        assert query.exception() is None
        return [(r["total"], r["unique"]) for r in sj.merged_stats(spark, out).collect()]

    for i in range(3):
        assert deliver(rows.limit(i + 1).subtract(rows.limit(i)), f"part{i}") == [(i + 1, i + 1)]
    other = rows.limit(1).withColumn("line", F.lit(line % ("/other", 1)).cast("binary"))
    for i in range(3):
        left = deliver(other, f"part{i}")
    assert left == []


def _raw_lines(requests):
    fields = F.struct(*[c for c in requests.columns if c != "source_file"])
    line = F.encode(F.to_json(fields, {"ignoreNullFields": "false"}), "UTF-8").alias("line")
    return requests.select("source_file", line)


def _two_objects(spark, folder):
    """Requests made up for the test, typed and as raw lines: one client in two objects, and another."""
    requests = make_requests(spark, [
        {"source_file": "a"}, {"source_file": "a", "client_ip": "192.0.2.2"}, {"source_file": "b"}])
    requests.write.parquet(f"{folder}/requests.parquet")
    _raw_lines(requests).write.parquet(f"{folder}/log_lines.parquet")


def test_live_stats_on_a_cluster(spark, scratch, on_cluster):
    folder = _folder(scratch, "tables")
    _two_objects(spark, folder)
    stats = stream_jobs.live_daily_stats_stream(spark, folder).where("field = 'tls_cipher'")
    assert [(r["total"], r["unique"]) for r in stats.collect()] == [(3, 2)]


def test_object_stats_on_a_cluster(spark, scratch, on_cluster):
    folder = _folder(scratch, "tables")
    _two_objects(spark, folder)
    stats = stream_jobs.object_stats_stream(spark, folder).where("field = 'tls_cipher'")
    assert sorted((r["source_file"], r["total"], r["unique"]) for r in stats.collect()) == [
        ("a", 2, 2), ("b", 1, 1)]


def test_merged_stream_on_a_cluster(spark, scratch, on_cluster):
    folder = _folder(scratch, "tables")
    _two_objects(spark, folder)
    stats = stream_jobs.stream_merged_daily_stats(spark, folder).where("field = 'tls_cipher'")
    assert [(r["total"], r["unique"]) for r in stats.collect()] == [(3, 2)]


def test_only_objects_with_lines_get_download_outputs(spark, scratch):
    src, out, ckpt = (_folder(scratch, n) for n in ("told", "told-out", "told-ckpt"))
    names = ["2025-04-01T04-a", "2025-04-01T05-b", "odd"]
    # Notifications and requests are made up for the test.
    notes = ['{"Records":[{"eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b"},'
             f'"object":{{"key":"fastly_json/{name}.log.gz"}}}}}}]}}' for name in names]
    catalog = spark.createDataFrame([], "full_name string, name_length int, version_length int")

    def deliver(*with_lines):
        """Downloads of each object that has an output, after all objects were announced."""
        rows = [{"source_file": f"fastly_json/{name}.log.gz", "request_path": "/gems/some-1.0.gem"}
                for name in with_lines]
        spark.createDataFrame([("m", None, n) for n in notes], sj.NOTIFICATIONS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(src)
        q = sj.object_downloads_stream(spark, sj.read_stream(spark, src, sj.NOTIFICATIONS_SCHEMA),
                                       _raw_lines(make_requests(spark, rows)), catalog, out, ckpt)
        q.awaitTermination()
        facts = spark.read.schema("gem string, object string").json(f"{out}/facts")
        return {r["object"].split("/")[-1].removesuffix(".json.gz"): r["n"] for r in
                facts.groupBy("object").agg(F.count("gem").alias("n")).collect()}

    assert deliver(names[0]) == {names[0]: 1}
    assert deliver("odd", "odd") == {names[0]: 0, "odd": 2}
    assert deliver(names[0]) == {names[0]: 1, "odd": 0}
