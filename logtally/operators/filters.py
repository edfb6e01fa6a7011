"""Row filters and projections over the typed request table."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.user_agent import matches_no_family
from logtally.operators.enrich import fence, with_client_key

# Index files: each fetch stands for one user command, whatever the query.
INDEX_PATHS = ["/latest_specs.4.8.gz", "/prerelease_specs.4.8.gz", "/specs.4.8.gz", "/versions"]
# Dependency API: only the call with an empty query starts a command.
DEPENDENCY_PATH = "/api/v1/dependencies"
DOWNLOAD_PATH = r"(?d)\A/gems/(.+)\.gem\z"
# Host that serves package files, as the early rollup counted it.
STORAGE_HOST = "blobs.registry.example"

LOG_COLUMNS = [
    "timestamp", "time_elapsed", "client_ip", "client_continent", "client_country",
    "client_region", "client_city", "client_latitude", "client_longitude", "client_timezone",
    "client_connection", "request", "request_host", "request_path", "request_query",
    "request_bytes", "user_agent", "http2", "tls", "tls_version", "tls_cipher",
    "response_status", "response_text", "response_bytes", "response_cache", "cache_state",
    "cache_lastuse", "cache_hits", "server_region", "server_datacenter",
]
LOG_TYPES = {"time_elapsed": "bigint", "request_bytes": "bigint", "response_bytes": "bigint",
             "cache_hits": "bigint", "http2": "boolean", "tls": "boolean",
             "cache_lastuse": "double"}


def is_command(path: Column, query: Column) -> Column:
    """A request that stands for one user command."""
    return path.isin(INDEX_PATHS) | ((path == DEPENDENCY_PATH) & (query == ""))


@lru_cache(maxsize=None)
def _command_predicate() -> Column:
    return is_command(F.col("request_path"), F.col("request_query"))


def command_requests(requests: DataFrame) -> DataFrame:
    """Keep command requests; repeated rows stay repeated."""
    return requests.filter(_command_predicate())


def status_code(status: Column) -> Column:
    """``response_status`` text as an integer, null unless a whole number 0..65535."""
    as_int = status.try_cast("int")
    return F.when(status.rlike(r"\A[0-9]+\z") & as_int.between(0, 65535), as_int)


def is_download(status: Column, path: Column) -> Column:
    return status.isin(200, 304) & path.rlike(DOWNLOAD_PATH)


def gem_download_requests(requests: DataFrame) -> DataFrame:
    """Successful package-file downloads with their ``full_name`` and normalised headers."""
    status = status_code(F.col("response_status"))
    kept = requests.filter(is_download(status, F.col("request_path")))
    return kept.select(
        "source_file", "timestamp", "request_path", status.alias("status"),
        F.regexp_extract("request_path", DOWNLOAD_PATH, 1).alias("full_name"),
        F.nullif("gem", F.lit("")).alias("gem"),
        F.nullif("version", F.lit("")).alias("version"),
        F.nullif("platform", F.lit("")).alias("platform"),
    )


def bundler_index_agents(requests: DataFrame) -> DataFrame:
    """Agents of Bundler requests to the dependency API or the versions index."""
    return requests.filter(
        F.col("user_agent").startswith("bundler")
        & F.col("request_path").isin(DEPENDENCY_PATH, "/versions")).select("user_agent")


def unknown_user_agents(requests: DataFrame, include_generic: bool = False) -> DataFrame:
    """Rows whose agent no family recognises, for parser maintenance.

    The generic family accepts almost any agent, so ``include_generic`` also
    lists agents that only it recognises (not Bundler, RubyGems or ``gems``).
    """
    ua = F.col("user_agent")
    cond = matches_no_family(ua)
    if include_generic:
        from logtally.functions.user_agent import (BUNDLER_PATTERN, GEMS_PATTERN,
                                                   RUBYGEMS_PATTERN)
        cond = cond | ~(ua.rlike(BUNDLER_PATTERN) | ua.rlike(RUBYGEMS_PATTERN)
                        | ua.rlike(GEMS_PATTERN))
    return requests.filter(cond).select("source_file", "user_agent")


def is_storage_download(host: Column, path: Column, storage_host: str = STORAGE_HOST) -> Column:
    return (host == storage_host) & path.startswith("/gems/")


def in_sample(key: Column, one_in: int, seed: int) -> Column:
    """Whether a key belongs to the seeded sample of one key in ``one_in``; null stays out."""
    return key.isNotNull() & (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(one_in)) == 0)


def sample_requests(requests: DataFrame, one_in: int, seed: int | None = None,
                    key: str | None = None) -> DataFrame:
    """Keep one in ``one_in`` rows at random, or all rows of one in ``one_in`` keys.

    Without ``key`` each row is drawn on its own (Bernoulli sample).  With it, the choice
    depends on the seed and the value of that column alone, so it is the same in every
    run, order and subset of the rows; rows without a value are left out.
    """
    if key is not None:
        return requests.filter(in_sample(F.col(key), one_in, seed or 0))
    return requests.sample(withReplacement=False, fraction=1.0 / one_in, seed=seed)


def client_sample(requests: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """All requests of one client in ``one_in``, unchanged.

    Clients are canonical addresses, so all spellings of one address go together; rows
    with an invalid address are left out.  The sample of some of the requests is their
    part of the whole sample.
    """
    keyed = fence(with_client_key(requests))
    return sample_requests(keyed, one_in, seed, "client_key").select(*requests.columns)


def typed_log_columns(requests: DataFrame) -> DataFrame:
    """The 30 logged columns with their declared types."""
    return requests.select(*[F.col(c).cast(LOG_TYPES.get(c, "string")).alias(c)
                             for c in LOG_COLUMNS])


def non_null_columns(df: DataFrame, columns: list[str], stored: dict[str, int] | None = None
                     ) -> list[str]:
    """The listed columns that hold at least one non-null value.

    ``stored`` may give the number of values of some columns as known from the files
    (see :func:`~logtally.sources.footers.value_counts`).  The others are settled together
    by one aggregate, in one pass.
    """
    known = stored or {}
    unknown = [c for c in columns if c not in known]
    counted = df.agg(*[F.count(c).alias(c) for c in unknown]).first().asDict() if unknown else {}
    return [c for c in columns if {**counted, **known}[c]]


def conform_columns(requests: DataFrame, stored: dict[str, int] | None = None) -> DataFrame:
    """Typed log columns, then every column that is null throughout dropped.

    ``stored`` has the number of values of the stored columns, where the files tell it.
    It holds for a column unless the declared type changes its values.
    """
    typed = typed_log_columns(requests)
    same = {c: n for c, n in (stored or {}).items()
            if n == 0 or c in typed.columns and typed.schema[c].dataType == requests.schema[c].dataType}
    return typed.select(*non_null_columns(typed, LOG_COLUMNS, same))
