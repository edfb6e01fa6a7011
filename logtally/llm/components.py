"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node next to it.

    ``larger_only``: handles neighbours above the node, seen from both ends;
    otherwise the neighbours below it, and the node itself.
    """
    seen = links.union(links.select("v", "u")) if larger_only else links
    least = seen.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    met = seen.join(least, "u")
    if larger_only:
        out = met.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        out = met.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v")))
    return out.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has two integer columns; nulls and links from a node to itself are
    ignored.  Returns ``node, component`` for every node other than its own
    smallest.  Alternates two local steps (large star and small star) that keep
    components intact and end in one star for each; only a count and a checksum
    come to the driver.
    """
    a, b = links.columns
    now = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(seen) == state or seen[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = tuple(seen)
        now = stored(_towards_smallest(_towards_smallest(now, True), False), "links")
