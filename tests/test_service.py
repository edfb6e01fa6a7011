"""CDN service figures and exact percentiles on made-up requests."""

import random

from request_rows import make_requests

from logtally.operators.service import daily_service, exact_percentiles, service_counts


def test_percentiles_across_ranges(spark):
    rng = random.Random(1)
    values = {g: [rng.choice([rng.randint(0, 9), rng.randint(0, 1 << 32)]) for _ in range(n)]
              for g, n in enumerate([1, 2, 19, 20, 21, 400])}
    rows = [(g, v, 1) for g, vs in values.items() for v in vs]
    counts = spark.createDataFrame(rows, "g int, v long, n long").groupBy("g", "v").sum("n") \
        .withColumnRenamed("sum(n)", "n")
    got = {r["g"]: (r["p50"], r["p95"]) for r in exact_percentiles(
        counts, ["g"], "v", "n", {"p50": 50, "p95": 95}).collect()}
    assert got == {g: tuple(min(v for v in vs if 100 * sum(x <= v for x in vs) >= p * len(vs))
                            for p in (50, 95)) for g, vs in values.items()}


def test_daily_service(spark):
    rows = [{"time_elapsed": t, "response_bytes": 10, "server_datacenter": "AAA",
             "response_status": status, "cache_state": state}
            for t, status, state in [(5, "200", "HIT-X"), (7, "503", "hit"), (90, "5000", "MISS")]]
    once = daily_service(service_counts(make_requests(
        spark, rows + [{"timestamp": "2025"}]))).collect()
    assert [tuple(r) for r in once] == [("2025-03-01", "AAA", 3, 30, 1, 1, 7, 90)]
    twice = daily_service(service_counts(make_requests(spark, rows * 2))).collect()
    assert [tuple(r) for r in twice] == [("2025-03-01", "AAA", 6, 60, 2, 2, 7, 90)]
