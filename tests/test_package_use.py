"""Outdated releases and demand for source packages, on made-up downloads."""
from logtally.operators.package_use import outdated_downloads


def test_outdated_downloads(spark):
    rows = [("d1", "a", "1.9", 3), ("d1", "a", "1.10.0", 1), ("d1", "a", "2.0.pre", 9),
            ("d2", "a", "1.9", 2), ("d3", "a", "1.10", 1), ("d3", "a", "01.010.0.1", 1),
            ("d4", "a", "1.10", 5), ("d2", "A", "0", 1), ("d2", "A", "0.0", 1), (None, "a", "9", 1),
            ("d1", "b", "x", 1), ("d1", "b", "_", 1), ("d1", "c", "1" * 50, 1), ("d1", "c", "2", 1)]
    daily = spark.createDataFrame([(*r[:3], p, r[3]) for r in rows for p in ("ruby", "java")],
                                  "day string, gem string, version string, platform string, downloads long")
    got = {(r["day"], r["gem"]): tuple(r)[2:] for r in outdated_downloads(daily).collect()}
    assert got == {
        ("d1", "a"): ("1.10.0", 8, 6, 0.75), ("d2", "a"): ("1.10.0", 4, 4, 1.0),
        ("d3", "a"): ("01.010.0.1", 4, 2, 0.5), ("d4", "a"): ("01.010.0.1", 10, 10, 1.0),
        ("d2", "A"): ("0", 4, 0, 0.0), ("d1", "c"): ("1" * 50, 4, 2, 0.5)}
    assert outdated_downloads(daily.limit(0)).count() == 0


def _download(name, platform, client="192.0.2.1", agent="x86_64-linux"):
    return {"request_path": f"/gems/{name}-1.0.gem", "gem": name, "version": "1.0", "platform": platform,
            "client_ip": client, "user_agent": f"bundler/2.5.1 rubygems/3.5.1 ruby/3.4.1 ({agent}) "
                                               "command/install 0123456789abcdef"}
