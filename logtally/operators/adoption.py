"""Which release series clients use: shares over seven days, and who older ones would lose.

A series is the beginning of a version of the form digits, dot, digits: 3.4 for 3.4.1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.enrich import fence
from logtally.operators.stats import stat_commands

SERIES = r"\A([0-9]+\.[0-9]+)"
SERIES_FIELDS = ["bundler", "rubygems", "ruby"]
WINDOW_DAYS = 7


def _series(version: str) -> Column:
    return F.nullif(F.regexp_extract(version, SERIES, 1), F.lit("")).alias(version)


def dated_commands(requests: DataFrame) -> DataFrame:
    """Commands as the daily stats count them, with ``date`` and each field's series.

    ``error`` also names commands whose day is no calendar date.
    """
    commands = stat_commands(requests, extra_cols=("source_file",), agent_fields=SERIES_FIELDS)
    date = F.when(F.col("bucket").rlike(r"\A\d{4}-\d{2}-\d{2}\z"),
                  F.try_to_date("bucket", "yyyy-MM-dd"))
    dated = fence(commands.withColumn("date", date))
    return dated.select(
        "source_file", "timestamp", "client_ip", "user_agent", "client_key", "date",
        *[_series(f) for f in SERIES_FIELDS],
        F.coalesce("error", F.when(F.col("date").isNull(), "invalid_date")).alias("error"))


def client_days(commands: DataFrame) -> DataFrame:
    """Accepted commands per client, day and combination of series, with days as numbers."""
    return (commands.filter(F.col("error").isNull())
            .groupBy(F.unix_date("date").alias("day"), "client_key", *SERIES_FIELDS)
            .agg(F.count(F.lit(1)).alias("commands")))


def version_adoption(days: DataFrame, window: int = WINDOW_DAYS) -> DataFrame:
    """Per day, field and series, commands and exact distinct clients of the last ``window`` days.

    ``days`` is the output of :func:`client_days` over all days.  No row is copied into
    each window that it belongs to.  A client counts from a day of use until its next one,
    or until the window has passed, so the number of clients on a day is the sum of starts
    and ends up to it.  The same sums without series give the clients that ``share``
    refers to.
    """
    last = days.agg(F.max("day")).first()[0] or 0
    used = days.unpivot(["day", "client_key", "commands"], SERIES_FIELDS, "field", "series") \
        .where("series IS NOT NULL")
    keys = ["field", "series", "client_key", "day"]
    active = used.groupingSets([keys, ["field", "client_key", "day"]], *keys).agg(
        F.sum("commands").alias("commands"))
    following = F.lead("day").over(Window.partitionBy(*keys[:3]).orderBy("day"))
    ends = F.least(following, F.col("day") + window)  # the next use, if there is one, or the end
    def step(at: Column, clients: int, commands: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(clients).alias("clients"), commands.alias("commands"))

    day, commands = F.col("day"), F.col("commands")
    steps = active.select("field", "series", "day", "commands", ends.alias("ends")).select(
        "field", "series", F.inline(F.array(
            step(day, 1, commands), step(F.col("ends"), -1, F.lit(0).cast("long")),
            step(day + window, 0, -commands))))
    changes = steps.groupBy("field", "series", "at").agg(
        F.sum("clients").alias("clients"), F.sum("commands").alias("commands"))
    so_far = Window.partitionBy("field", "series").orderBy("at")
    levels = changes.select(
        "field", "series", "at", F.lead("at", 1, last + 1).over(so_far).alias("until"),
        F.sum("clients").over(so_far).alias("clients"),
        F.sum("commands").over(so_far).alias("commands")).where(
        (F.col("commands") > 0) & (F.col("at") <= last))
    daily = levels.withColumn("day", F.explode(F.sequence(
        "at", F.least("until", F.lit(last + 1)) - 1)))
    total = daily.where("series IS NULL").select("field", "day", F.col("clients").alias("all"))
    return (daily.where("series IS NOT NULL").join(total, ["field", "day"])
            .select(F.date_from_unix_date("day").cast("string").alias("day"), "field", "series",
                    "commands", "clients", (F.col("clients") / F.col("all")).alias("share")))


def version_order(version: Column) -> Column:
    """A dotted version as a value that sorts like its whole numbers, of any length."""
    parts = F.transform(F.split(version, r"\."), lambda n: F.regexp_replace(n, r"\A0+(?=[0-9])", ""))
    return F.transform(parts, lambda n: F.struct(F.length(n).alias("digits"), n.alias("number")))


def series_cutoff(requests: DataFrame, field: str = "ruby") -> DataFrame:
    """Per month and series, the clients lost if it and all older ones went unsupported.

    A client belongs to the highest series that it used in the month.  ``clients`` counts
    those of the series, ``cut_off`` those of it and all lower ones, ``share`` puts that
    against all clients of the month that have a series.
    """
    commands = stat_commands(requests, agent_fields=[field]).where("error IS NULL")
    used = (commands.select(F.substring("timestamp", 1, 7).alias("month"), "client_key", _series(field))
            .where(F.col(field).isNotNull())
            .select("month", "client_key", version_order(F.col(field)).alias("series")))
    # A client has one row per series here, so a window over them stays small.
    highest = F.max("series").over(Window.partitionBy("month", "client_key"))
    listed = (used.distinct().withColumn("own", F.col("series") == highest)
              .groupBy("month", "series").agg(F.count_if("own").alias("clients")))
    month = Window.partitionBy("month")
    return (listed.select("month", F.array_join(F.transform("series", lambda n: n["number"]), ".")
                    .alias("name"), "clients",
                    F.sum("clients").over(month.orderBy("series")).alias("cut_off"),
                    F.sum("clients").over(month).alias("all"))
            .select("month", F.col("name").alias("series"), "clients", "cut_off",
                    (F.col("cut_off") / F.col("all")).alias("share")))
