"""How clients move to new release series, and who would lose support for old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import adoption
from logtally.plans import sql_fragments as sql
from logtally.session import read_table, run_dir


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, clients on each release series as a share of those active in seven days.

    Commands with an invalid address or date are stored apart.
    """
    path = run_dir(spark, "version-adoption")
    commands = adoption.dated_commands(read_table(spark, data_dir, "requests"))
    commands.where("error IS NOT NULL").select(
        "source_file", "timestamp", "client_ip", "user_agent", "error").write.parquet(
        f"{path}/quarantine")
    # A small table next to the requests, which is read several times.
    adoption.client_days(commands).write.parquet(f"{path}/client-days")
    return adoption.version_adoption(spark.read.parquet(f"{path}/client-days"))


def ruby_cutoff_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and Ruby series, the clients lost if it and all older ones were cut off."""
    return adoption.series_cutoff(read_table(spark, data_dir, "requests"))


# Cross-checks in DuckDB SQL over the same tables, used by the tests.
_GOOD_SQL = f"""cmd AS (
  SELECT timestamp, client_ip, {sql.agent_columns()} FROM requests WHERE {sql.COMMAND_PREDICATE}
), agents AS (SELECT timestamp, client_ip, {sql.AGENT_FIELDS} FROM cmd),
{sql.client_key_ctes("agents", "keyed")}"""
VERSION_ADOPTION_SQL = f"""WITH {_GOOD_SQL}, good AS (
  SELECT *, TRY_CAST(substr(timestamp, 1, 10) AS DATE) AS d FROM keyed
  WHERE client_key IS NOT NULL AND length(timestamp) >= 10
    AND TRY_CAST(substr(timestamp, 1, 10) AS DATE) IS NOT NULL
), long AS (
  SELECT d, client_key, 'bundler' AS field, regexp_extract(bundler, '^[0-9]+\\.[0-9]+') AS series FROM good
  UNION ALL SELECT d, client_key, 'rubygems', regexp_extract(rubygems, '^[0-9]+\\.[0-9]+') FROM good
  UNION ALL SELECT d, client_key, 'ruby', regexp_extract(ruby, '^[0-9]+\\.[0-9]+') FROM good
), used AS (SELECT * FROM long WHERE series <> ''), days AS (
  SELECT unnest(generate_series((SELECT min(d) FROM good), (SELECT max(d) FROM good),
                                INTERVAL 1 DAY)) AS day
), per_field AS (
  SELECT day, field, count(DISTINCT client_key) AS n FROM days JOIN used
    ON d BETWEEN day - INTERVAL 6 DAY AND day GROUP BY 1, 2
)
SELECT strftime(day, '%Y-%m-%d') AS day, field, series, CAST(count(*) AS BIGINT) AS commands,
       CAST(count(DISTINCT client_key) AS BIGINT) AS clients,
       count(DISTINCT client_key) / any_value(n) AS share
FROM days JOIN used ON d BETWEEN day - INTERVAL 6 DAY AND day JOIN per_field USING (day, field)
GROUP BY 1, 2, 3"""
RUBY_CUTOFF_IMPACT_SQL = f"""WITH {_GOOD_SQL}, used AS (
  SELECT substr(timestamp, 1, 7) AS month, client_key,
         [CAST(x AS HUGEINT) FOR x IN string_split(regexp_extract(ruby, '^[0-9]+\\.[0-9]+'), '.')] AS s
  FROM keyed WHERE client_key IS NOT NULL AND length(timestamp) >= 10
    AND regexp_matches(ruby, '^[0-9]+\\.[0-9]+')
), own AS (SELECT month, client_key, max(s) AS s FROM used GROUP BY 1, 2
), series AS (SELECT DISTINCT month, s FROM used)
SELECT month, s[1] || '.' || s[2] AS series,
       (SELECT CAST(count(*) AS BIGINT) FROM own WHERE own.month = series.month AND own.s = series.s)
         AS clients,
       (SELECT CAST(count(*) AS BIGINT) FROM own WHERE own.month = series.month AND own.s <= series.s)
         AS cut_off,
       (SELECT count(*) FROM own WHERE own.month = series.month AND own.s <= series.s)
         / (SELECT count(*) FROM own WHERE own.month = series.month) AS share
FROM series"""
