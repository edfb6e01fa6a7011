"""How well the CDN serves the registry: traffic, cache hits, errors and response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.timeparts import day_of
from logtally.operators.filters import status_code

#: Values that share all but this many low bits are counted together first.
LOW_BITS = 16


def exact_percentiles(counts: DataFrame, keys: list[str], value: str, count: str,
                      percents: dict[str, int]) -> DataFrame:
    """Per group, the smallest value that at least so many percent of its rows do not exceed.

    ``counts`` has one row per group and value.  Running sums over ranges of values find
    the range that holds a percentile, and running sums within that range find the value.
    So no task sees all values of a group, however many rows or values it has.
    """
    ranged = counts.where(F.col(value).isNotNull()).withColumn(
        "_range", F.shiftright(value, LOW_BITS))
    group = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum(count).alias("_in"))
    ranges = ranges.select(*keys, "_range", F.sum("_in").over(group).alias("_all"),
                           (F.sum("_in").over(group.orderBy("_range")) - F.col("_in")).alias("_before"),
                           "_in")
    wanted = ranges.select("*", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent"))
        for name, p in percents.items()])).alias("_p"))
    need = F.expr("(_all * _p.percent + 99) div 100")
    wanted = wanted.withColumn("_need", need - F.col("_before")).where(
        "_need > 0 AND _need <= _in").select(*keys, "_range", "_p.name", "_need")
    within = Window.partitionBy(*keys, "_range", "name").orderBy(value)
    found = (wanted.join(ranged, [*keys, "_range"])
             .withColumn("_up_to", F.sum(count).over(within)).where("_up_to >= _need"))
    return found.groupBy(*keys).agg(*[
        F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])


def service_counts(requests: DataFrame) -> DataFrame:
    """Requests, bytes, cache hits and server errors per day, datacenter and response time.

    Rows without a full day are left out.
    """
    hit = F.col("cache_state").startswith("HIT")
    failed = status_code(F.col("response_status")).between(500, 599)
    return (requests.select(day_of(F.col("timestamp")).alias("day"), "server_datacenter",
                            "time_elapsed", "response_bytes", hit.alias("hit"),
                            failed.alias("failed"))
            .where("day IS NOT NULL").groupBy("day", "server_datacenter", "time_elapsed")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("response_bytes").alias("bytes"),
                 F.count_if("hit").alias("cache_hits"), F.count_if("failed").alias("server_errors")))


def daily_service(counts: DataFrame) -> DataFrame:
    """Per day and datacenter: the sums of :func:`service_counts`, and exact response times.

    ``counts`` is read three times, so store it first.  ``median_ms`` and ``p95_ms`` are
    logged values, without interpolation.
    """
    keys, sums = ["day", "server_datacenter"], ["requests", "bytes", "cache_hits", "server_errors"]
    totals = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    times = exact_percentiles(counts, keys, "time_elapsed", "requests", {"median_ms": 50, "p95_ms": 95})
    return totals.join(times, keys, "left").select(*keys, *sums, "median_ms", "p95_ms")
