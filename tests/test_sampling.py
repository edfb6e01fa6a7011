"""Sampled jobs checked against their exact counterparts (held-out comparison)."""

import math

from pyspark.sql import functions as F

from request_rows import data_dir
from logtally.operators import filters, rollups
from logtally.operators.enrich import with_client_key
from logtally.plans import rollup_jobs
from logtally.session import read_table


def test_sampled_rollup_within_bound(spark):
    requests = read_table(spark, data_dir("sf0.1"), "requests")
    one_in = 10
    exact = {(r["year"], r["month"], r["day"], r["key"], r["value"]): r["count"]
             for r in rollups.daily_rollup(requests).collect()}
    sampled = {(r["year"], r["month"], r["day"], r["key"], r["value"]): r["count"]
               for r in rollups.daily_rollup(requests, one_in=one_in, seed=7).collect()}
    assert set(sampled) <= set(exact)
    # The normal bound holds for large groups; small ones may be missing or off.
    large = {k: n for k, n in exact.items() if n >= 40 * one_in}
    assert len(large) > 50
    for key, n in large.items():
        assert abs(sampled.get(key, 0) - n) <= 4 * math.sqrt(one_in * n), (key, n)
    assert all(c % one_in == 0 for c in sampled.values())


def test_sampled_requests_parquet(spark):
    folder = data_dir("sf0.1")
    n = read_table(spark, folder, "requests").count()
    out = rollup_jobs.sampled_requests_parquet(spark, folder, seed=11)
    kept = out.count()
    assert abs(kept - n / 1000) <= 4 * math.sqrt(n / 1000)
    assert out.columns[-3:] == ["year", "month", "day"]
    assert "source_file" not in out.columns and "gem" not in out.columns
    # Every output row comes from an input row with the same log fields.
    cols = ["timestamp", "client_ip", "request_path", "user_agent"]
    missing = out.select(*cols).exceptAll(read_table(spark, folder, "requests").select(*cols))
    assert missing.count() == 0
    assert out.filter(F.col("day") != F.substring("timestamp", 9, 2)).count() == 0


def test_client_sample(spark):
    """A day's sample is that day's part of the whole sample, with all rows of its clients."""
    requests = read_table(spark, data_dir("sf0.01"), "requests")
    keyed = with_client_key(requests).where("client_key IS NOT NULL")
    clients = keyed.select("client_key").distinct().count()
    whole = filters.client_sample(requests, 10, seed=3)
    assert whole.columns == requests.columns
    chosen = with_client_key(whole).select("client_key").distinct()
    assert abs(chosen.count() - clients / 10) <= 4 * math.sqrt(clients / 10)
    assert keyed.join(chosen, "client_key").count() == whole.count()
    day = F.col("timestamp").startswith("2025-03-10")
    part = filters.client_sample(requests.where(day).repartition(3), 10, seed=3)
    assert part.exceptAll(whole.where(day)).count() == 0 and part.count() == whole.where(day).count()
    assert whole.exceptAll(filters.client_sample(requests, 10, seed=4)).count() > 0
