"""Daily ecosystem stats: commands and exact distinct clients per client attribute.

A command (see :func:`~logtally.operators.filters.is_command`) counts under
``tls_cipher`` with its cipher (the empty string included) and under
``rubygems``, ``bundler``, ``ruby``, ``platform``, ``ci`` and ``gemstash`` with
the non-null values of its agent.  ``total`` counts commands, ``unique`` their
distinct canonical client keys.  Commands with an invalid client address or a
timestamp too short for the bucket are quarantined and count nowhere.

Exact distinct counts are computed in two aggregation levels: first at the
grain of one client (``total`` per client), then per value (``sum`` and
``count``).  Both levels aggregate partially before their shuffle, so a client
that sends a third of all requests, or a value that most clients share,
collapses map-side instead of landing in one task; and the first level is
exactly the mergeable per-object partial that incremental runs store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.timeparts import bucket_of
from logtally.operators.enrich import fence, memoised, with_agent_fields, with_client_key
from logtally.operators.filters import command_requests
from logtally.session import client_hash_key

COUNTED_FIELDS = ["tls_cipher", "rubygems", "bundler", "ruby", "platform", "ci", "gemstash"]
REPORT_FIELDS = ["tls_cipher", "server_region", "rubygems", "bundler", "ruby", "platform",
                 "ci", "gemstash"]
AGENT_STAT_FIELDS = ["rubygems", "bundler", "ruby", "platform", "ci", "gemstash"]


def stat_commands(requests: DataFrame, grain: str = "day", gemstash_fix: bool = False,
                  extra_cols: tuple[str, ...] = (),
                  agent_fields: list[str] | None = None) -> DataFrame:
    """Commands with bucket, client key, counted attributes and a quarantine ``error``.

    ``error`` is ``invalid_client`` or ``short_timestamp`` for quarantined commands
    and null otherwise.  ``agent_fields`` limits the agent attributes parsed
    (all counted ones by default; an empty list parses none).
    """
    fields = AGENT_STAT_FIELDS if agent_fields is None else agent_fields
    base = command_requests(requests).select(
        *extra_cols, "timestamp", "client_ip", "user_agent", "tls_cipher")
    agents = (with_agent_fields(base, fields=fields, gemstash_fix=gemstash_fix)
              if fields else base)
    bucket, error = _bucket_and_error(grain)
    keyed = with_client_key(agents).select("*", bucket)
    return fence(keyed.select("*", error))


@memoised
def _bucket_and_error(grain: str) -> tuple:
    bucket = bucket_of(F.col("timestamp"), grain).alias("bucket")
    error = (F.when(F.col("client_key").isNull(), F.lit("invalid_client"))
             .when(F.col("bucket").isNull(), F.lit("short_timestamp"))).alias("error")
    return bucket, error


@memoised
def _masked_values() -> tuple:
    return tuple(F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in COUNTED_FIELDS)


def quarantined(commands: DataFrame) -> DataFrame:
    """The commands that count nowhere, with their reason."""
    return commands.filter(F.col("error").isNotNull())


def stat_values(commands: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted command and counted attribute: ``(bucket, field, value, client_key)``."""
    # Quarantined commands are masked rather than filtered here: a filter on
    # ``error`` would be pushed below the projection that computes the client
    # key and evaluate it twice; a filter on the unpivoted value cannot move.
    masked = commands.select(*extra_cols, "bucket", "client_key", *_masked_values())
    long = masked.unpivot(ids=[*extra_cols, "bucket", "client_key"], values=COUNTED_FIELDS,
                          variableColumnName="field", valueColumnName="value")
    return long.filter(F.col("value").isNotNull())


def client_partials(values: DataFrame, keys: list[str], client_col: str = "client_key") -> DataFrame:
    """First level: commands per key and client."""
    return values.groupBy(*keys, client_col).agg(F.count(F.lit(1)).alias("total"))


def merge_client_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Second level: add totals and count distinct clients per key."""
    return partials.groupBy(*keys).agg(F.sum("total").cast("bigint").alias("total"),
                                       F.count(F.lit(1)).alias("unique"))


def daily_stats(requests: DataFrame, grain: str = "day", gemstash_fix: bool = False,
                per_file: bool = False) -> DataFrame:
    """Stats rows ``(day|hour, field, value, total, unique)``; per object with ``per_file``."""
    extra = ("source_file",) if per_file else ()
    values = stat_values(stat_commands(requests, grain, gemstash_fix, extra), extra)
    keys = [*extra, "bucket", "field", "value"]
    merged = merge_client_partials(client_partials(values, keys), keys)
    return merged.withColumnRenamed("bucket", grain).select(
        *extra, grain, "field", "value", "total", "unique")


def daily_stats_approx(requests: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Daily stats with HyperLogLog++ estimates of ``unique`` in one aggregation level.

    ``unique`` is clamped to ``1..total``, which the exact value always satisfies.
    """
    values = stat_values(stat_commands(requests))
    agg = values.groupBy("bucket", "field", "value").agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct("client_key", relative_error).alias("_est"))
    unique = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("total")).cast("bigint")
    return agg.select(F.col("bucket").alias("day"), "field", "value", "total",
                      unique.alias("unique"))


def client_hash(key: F.Column, hash_key: str) -> F.Column:
    """A keyed one-way hash of a client key (SHA-256 of secret and key)."""
    return F.sha2(F.concat(F.lit(hash_key), F.lit("\u0000"), key), 256)


def client_stats_partials(requests: DataFrame, hash_key: str | None = None) -> DataFrame:
    """Mergeable per-object partials: one row per object, day, field, value and client.

    The client address is replaced by a keyed hash, so stored partials hold no
    addresses.  The key is a setting unless given (see
    :func:`~logtally.session.client_hash_key`).
    """
    hash_key = hash_key or client_hash_key(requests.sparkSession)
    extra = ("source_file",)
    values = stat_values(stat_commands(requests, extra_cols=extra), extra).withColumn(
        "client_hash", client_hash(F.col("client_key"), hash_key))
    keys = ["source_file", "bucket", "field", "value"]
    return (client_partials(values, keys, "client_hash").withColumnRenamed("bucket", "day")
            .select("source_file", "day", "field", "value", "client_hash", "total"))


def merge_stats(partials: DataFrame) -> DataFrame:
    """Exact daily stats from stored partials of any set of objects.

    Totals add; client sets are united by counting distinct hashes, so merging
    an object twice, or in any grouping, changes nothing about ``unique``.
    Partials of one object must be stored once (replaced on reprocessing) for
    ``total`` to stay exact.
    """
    keys = ["day", "field", "value"]
    per_client = partials.groupBy(*keys, "client_hash").agg(F.sum("total").alias("total"))
    return merge_client_partials(per_client, keys).select(*keys, "total", "unique")


def stats_report(stats: DataFrame, day_col: str = "day") -> DataFrame:
    """One JSON document per day: field -> value -> ``{total, unique}``.

    Every document has all eight fields; a field without values is ``{}``.
    Values are in byte order.
    """
    per_field = stats.groupBy(day_col, "field").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            F.col("value"), F.struct(F.col("total"), F.col("unique"))))))
        .alias("values"))
    per_day = per_field.groupBy(day_col).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "values"))).alias("fields"))
    empty = F.create_map().cast("map<string,struct<total:bigint,unique:bigint>>")
    doc = F.struct(*[F.coalesce(F.col("fields")[f], empty).alias(f) for f in REPORT_FIELDS])
    return per_day.select(day_col, F.to_json(doc).alias("stats"))


def agent_family_daily(requests: DataFrame) -> DataFrame:
    """Per day and client family: all requests and command requests."""
    from logtally.operators.filters import is_command
    base = requests.select(
        F.substring("timestamp", 1, 10).alias("day"), "user_agent",
        is_command(F.col("request_path"), F.col("request_query")).alias("_cmd"))
    fam = with_agent_fields(base, fields=["family"])
    return fam.groupBy("day", F.coalesce("family", F.lit("none")).alias("family")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_cmd"), 1)).alias("commands"))


def daily_command_clients(requests: DataFrame) -> DataFrame:
    """Per day: accepted commands and their distinct clients, over all families."""
    good = stat_commands(requests, agent_fields=[]).filter(F.col("error").isNull())
    per_client = client_partials(good, ["bucket"])
    return (merge_client_partials(per_client, ["bucket"])
            .select(F.col("bucket").alias("day"), F.col("total").alias("commands"),
                    F.col("unique").alias("clients")))


def generic_agent_counts(requests: DataFrame) -> DataFrame:
    """Requests and distinct clients per agent that only the generic family recognises."""
    base = requests.select("user_agent", "client_ip")
    fam = fence(with_agent_fields(base, fields=["family", "agent_name", "agent_version"]))
    generic = with_client_key(fam.filter(F.col("family") == "generic"))
    keys = ["agent_name", "agent_version"]
    per_client = generic.groupBy(*keys, "client_key").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("requests"),
                                         F.count("client_key").alias("clients"))


def platform_label_daily(requests: DataFrame) -> DataFrame:
    """Per day and canonical platform label: accepted commands and distinct clients.

    Unlike the daily stats' raw ``platform`` text, spellings of one platform
    (``i386``/``i686``, ``mswin32_80``/``mswin32-80``) fall together here.
    """
    from logtally.operators.enrich import with_platform
    good = (stat_commands(requests, agent_fields=["platform"])
            .filter(F.col("error").isNull() & F.col("platform").isNotNull()))
    labelled = fence(with_platform(good.select("bucket", "client_key", "platform"), "platform",
                                   "_pl", label_col="label")).filter(F.col("label").isNotNull())
    per_client = client_partials(labelled, ["bucket", "label"])
    return (merge_client_partials(per_client, ["bucket", "label"])
            .select(F.col("bucket").alias("day"), "label", "total", "unique"))
