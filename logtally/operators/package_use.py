"""Which releases and builds of packages clients still download."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.adoption import version_order
from logtally.operators.downloads import name_parts
from logtally.operators.enrich import fence, with_agent_fields, with_client_key, with_platform


def release_order(version: Column) -> Column:
    """A version as a value that sorts by its runs of digits; a missing run counts as 0."""
    numbers = F.array_join(F.regexp_extract_all(version, F.lit("[0-9]+"), 0), ".")
    return version_order(F.regexp_replace(numbers, r"(\.0+)+\z", ""))


def outdated_downloads(daily: DataFrame) -> DataFrame:
    """Per day and gem, the downloads of releases below the newest one seen so far.

    ``daily`` has the downloads per day, gem, version and platform.  Prereleases
    (versions with a letter) and versions without a digit are left out, and so are
    downloads without a day.  ``newest`` is the highest version downloaded on the day or
    before, on any platform; of equal ones (1.0 and 1.0.0) the first in byte order.
    """
    releases = daily.where(F.col("day").isNotNull() & F.col("version").rlike("[0-9]")
                           & ~F.col("version").rlike("[A-Za-z]"))
    # One row per day and release: few for each gem, however often it is downloaded.
    versions = releases.groupBy("day", "gem", "version").agg(F.sum("downloads").alias("downloads"))
    rows = (fence(versions.withColumn("release", release_order(F.col("version"))))
            .groupBy("day", "gem", "release")
            .agg(F.min("version").alias("text"), F.sum("downloads").alias("downloads"))
            .repartition("gem"))
    text = F.min("text").over(Window.partitionBy("gem", "release").orderBy("day"))
    so_far = Window.partitionBy("gem").orderBy("day")
    newest = F.max(F.struct("release", "day", "text")).over(so_far)
    judged = rows.withColumn("text", text).withColumn("newest", newest)
    old = F.when(F.col("release") < F.col("newest.release"), F.col("downloads")).otherwise(0)
    return (judged.groupBy("day", "gem")
            .agg(F.max("newest.text").alias("newest"), F.sum("downloads").alias("downloads"),
                 F.sum(old).alias("outdated"))
            .withColumn("share", F.col("outdated") / F.col("downloads")))


def source_package_demand(coords: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per gem with precompiled builds and client platform, who downloads the source.

    ``coords`` are resolved downloads with ``user_agent`` and ``client_ip``.  A gem has
    builds if a download or a name in the catalog is for a platform other than ``ruby``.
    Downloads by agents without a valid platform only tell that a gem has builds.
    ``source_clients`` leaves out invalid addresses.
    """
    agents = with_agent_fields(coords.select(
        "gem", (F.col("platform") == "ruby").alias("source"), "user_agent", "client_ip"),
        fields=["platform"])
    labelled = fence(with_platform(with_client_key(agents), "platform", "_pl",
                                   label_col="client_platform"))
    keys = ["gem", "client_platform"]
    per_client = labelled.groupBy(*keys, F.when(F.col("source"), F.col("client_key")).alias("client")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("source").alias("of_source"))
    used = per_client.groupBy(*keys).agg(
        F.sum("n").alias("downloads"), F.sum("of_source").alias("source_downloads"),
        F.count("client").alias("source_clients"))
    n, v = F.col("name_length"), F.col("version_length")
    gem, _, platform = name_parts(F.col("full_name"), n, v)
    built = (catalog.where((n != 0) | (v != 0)).select(gem.alias("gem"), platform.alias("platform"))
             .where("platform <> 'ruby'").select("gem", F.lit(True).alias("listed")).distinct())
    seen = F.max(F.col("downloads") > F.col("source_downloads")).over(Window.partitionBy("gem"))
    return (used.withColumn("seen", seen).join(built, "gem", "left")
            .where((F.col("seen") | F.col("listed")) & F.col("client_platform").isNotNull())
            .select(*keys, "downloads", "source_downloads", "source_clients"))
