"""Stored stream state: replaced objects, replayed batches, and files that stay unread."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from request_rows import data_dir, make_requests

from logtally.plans import stats_jobs
from logtally.session import dataset_dir, read_table
from logtally.sources.line_store import lines_of, read_line_store, write_line_store
from logtally.streaming import jobs as sj
from logtally.streaming.day_table import DayTable


def _folder(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def _spoil(folder):
    """Put a broken file, made for the test, where nothing should be read."""
    with open(f"{folder}/part-broken.parquet", "wb") as file:
        file.write(b"no parquet")


def test_day_table(spark, scratch):
    path = _folder(scratch, "days")
    table = DayTable(spark, path, "n long")

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "day string, n long")

    def read(*args, **kwargs):
        return sorted(tuple(r) for r in table.read(*args, **kwargs).select("day", "n").collect())

    assert read() == []
    table.replace(rows(("a", 1), ("b", 2)), ["a", "b"], 0)
    for batch in range(1, 5):
        for _ in range(2):  # the second time is a replay and finds the same rows
            old = table.read(["a"], before=batch)
            table.replace(old.withColumn("n", F.col("n") + 1), ["a"], batch)
            assert read() == [("a", batch + 1), ("b", 2)]
    assert len(os.listdir(f"{path}/day=a")) == 2 and table.next_batch() == 5
    table.replace(rows(), ["b"], 5)
    assert read() == [("a", 5)] and read(["b"], before=5) == [("b", 2)]
    _spoil(f"{path}/day=b/version=0")
    assert read(["a"]) == [("a", 5)]
    with pytest.raises(Exception):
        read()


def test_line_store_reads_announced_objects_only(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "log_lines")
    path = _folder(scratch, "lines")
    write_line_store(lines.union(spark.createDataFrame([("x/stray", b"s")], lines.schema)), path)
    store = read_line_store(spark, path)
    assert store.count() == lines.count() + 1
    objects = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    keys = spark.createDataFrame([(objects[0],), (objects[0],), ("x/stray",), (None,)], "source_file string")
    day = objects[0].split("/")[-1][:10]
    for folder in os.listdir(path):
        if folder.startswith("object_day=") and folder[11:] not in (day, "undated"):
            _spoil(f"{path}/{folder}")
    got = lines_of(store, keys)
    assert got.count() == lines.where(F.col("source_file") == objects[0]).count() + 1
    assert "GreaterThanOrEqual(source_file" in got._jdf.queryExecution().executedPlan().toString()
    assert lines_of(lines, keys).count() == got.count() - 1
    assert lines_of(store, keys.limit(0)).count() == 0


# Log lines made up for the test: two commands, and a download without coordinates.
LINE = ('{"timestamp":"2025-04-0%d 04:00:00","request_path":"%s","request_query":"",'
        '"user_agent":"curl/8","tls_cipher":"X","client_ip":"192.0.2.%d"}')


def _lines(spark, *rows):
    return spark.createDataFrame([("a/2025-04-01T04.log.gz", (LINE % r).encode()) for r in rows],
                                 sj.LINES_SCHEMA)


def test_object_delivered_again_counts_once(spark, scratch):
    """An object written again, in files with other names, replaces what it gave before."""
    src, out, ckpt = (_folder(scratch, n) for n in ("again", "again-out", "again-ckpt"))

    def deliver(df, parts=1):
        df.repartition(parts).write.mode("append").parquet(src)
        _finish(sj.stream_merged_daily_stats(spark, sj.read_stream(spark, src, sj.LINES_SCHEMA), out, ckpt))
        return sorted((r["day"], r["total"], r["unique"]) for r in sj.merged_stats(spark, out).collect())

    both = _lines(spark, (1, "/versions", 1), (2, "/versions", 2))
    want = [("2025-04-01", 1, 1), ("2025-04-02", 1, 1)]
    assert deliver(both, 2) == want
    assert deliver(both) == want
    assert deliver(_lines(spark, (2, "/versions", 2), (3, "/versions", 2), (3, "/versions", 999))) == [
        ("2025-04-02", 1, 1), ("2025-04-03", 1, 1)]
    assert [r["error"] for r in spark.read.parquet(f"{out}/uncounted").collect()] == ["invalid_client"]


def test_emptied_object_loses_its_stats(spark, scratch):
    src, out, ckpt = (_folder(scratch, n) for n in ("empty", "empty-out", "empty-ckpt"))
    note = ('{"Records":[{"eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b"},'
            '"object":{"key":"a/2025-04-01T04.log.gz"}}}]}')  # made up for the test

    def notify(lines):
        spark.createDataFrame([("m", None, note)], sj.NOTIFICATIONS_SCHEMA).write.mode("append").parquet(src)
        _finish(sj.notified_object_stats_stream(
            spark, sj.read_stream(spark, src, sj.NOTIFICATIONS_SCHEMA), lines, out, ckpt))
        return [r["total"] for r in sj.stored_object_stats(spark, out).collect()]

    assert notify(_lines(spark, (1, "/versions", 1), (1, "/versions", 2))) == [2]
    assert notify(_lines(spark, (1, "/other", 1))) == []


def test_partials_are_replaced_when_processed_again(spark):
    folder = data_dir("sf0.001")
    first = stats_jobs.client_stats_partials(spark, folder)
    rows, total = first.count(), first.agg(F.sum("total")).first()[0]
    again = stats_jobs.client_stats_partials(spark, folder)
    assert (again.count(), again.agg(F.sum("total")).first()[0]) == (rows, total)
    assert os.path.isdir(dataset_dir(spark, "client-partials", folder).removeprefix("file:"))


def _two_objects(spark, folder):
    """Requests made up for the test: one client in two objects, and another one."""
    make_requests(spark, [
        {"source_file": "a"}, {"source_file": "a", "client_ip": "192.0.2.2"}, {"source_file": "b"},
    ]).write.parquet(f"{folder}/requests.parquet")


def test_partials_on_a_cluster(spark, scratch, on_cluster):
    folder = _folder(scratch, "tables")
    _two_objects(spark, folder)
    rows = stats_jobs.client_stats_partials(spark, folder).where("field = 'tls_cipher'").collect()
    assert sorted((r["source_file"], r["total"]) for r in rows) == [("a", 1), ("a", 1), ("b", 1)]
    assert len({r["client_hash"] for r in rows}) == 2


def test_merged_stats_on_a_cluster(spark, scratch, on_cluster):
    folder = _folder(scratch, "tables")
    _two_objects(spark, folder)
    merged = stats_jobs.merged_daily_stats(spark, folder).where("field = 'tls_cipher'")
    assert [(r["total"], r["unique"]) for r in merged.collect()] == [(3, 2)]


def test_merge_beside_other_runs(spark, scratch, monkeypatch):
    """Runs that store the same objects again meanwhile take no partials from a merge."""
    folder = _folder(scratch, "tables")
    _two_objects(spark, folder)
    merge = stats_jobs.st.merge_stats

    def merge_late(partials):
        for _ in range(2):
            stats_jobs.client_stats_partials(spark, folder)
        return merge(partials)

    monkeypatch.setattr(stats_jobs.st, "merge_stats", merge_late)
    merged = stats_jobs.merged_daily_stats(spark, folder).where("field = 'tls_cipher'")
    assert [(r["total"], r["unique"]) for r in merged.collect()] == [(3, 2)]
