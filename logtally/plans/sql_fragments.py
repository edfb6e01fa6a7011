"""Pieces of DuckDB SQL shared by the cross-check queries of the jobs.

The cross-checks restate what a job returns in plain SQL over the same tables
(registered as views under their table names), written independently of the
DataFrame code: client keys with list functions, agents with named-group
regex extraction.  They are used by the tests only.
"""

from __future__ import annotations

from logtally.functions.client_key import IPV4
from logtally.functions.user_agent import GENERIC_PATTERN, V, v


# DuckDB fills a struct of named groups by position, so every list of names
# below names all groups of its pattern, in order.


def _re2(pattern: str) -> str:
    """A Java pattern for RE2: drop the ``(?d)`` flag (RE2's ``.`` already stops at \\n)."""
    return pattern.replace("(?d)", "").replace("'", "''")


COMMAND_PREDICATE = """(request_path IN ('/latest_specs.4.8.gz', '/prerelease_specs.4.8.gz',
                      '/specs.4.8.gz', '/versions')
     OR (request_path = '/api/v1/dependencies' AND request_query = ''))"""

NAMED_BUNDLER = _re2(
    rf"\Abundler/(?P<b>{V}) rubygems/(?P<rg>{V}) ruby/(?P<r>{V}) \((?P<p>[^)]*)\) "
    rf"command/(?P<c>.*?)(?P<jo> jruby/(?P<j>{V}))?(?P<to> truffleruby/(?P<t>{V}))?"
    rf"(?P<oo> options/(?P<o>.*?))?(?P<co> ci/(?P<ci>.*?))? [a-f0-9]{{16}}"
    rf"(?P<go> Gemstash/(?P<g>{V}))?\z")
NAMED_RUBYGEMS = _re2(
    rf"\A(?:Ruby, )?RubyGems/(?P<rg>{v}) (?P<p>.*) Ruby/(?P<r>{v}) \(.*?\)"
    rf"(?: jruby| truffleruby| rbx)?(?: Gemstash/(?P<g>{v}))?\z")
GEMS = _re2(rf"\ARuby, Gems ({v})\z")
GENERIC = _re2(GENERIC_PATTERN)

BUNDLER_GROUPS = "['b','rg','r','p','c','jo','j','to','t','oo','o','co','ci','go','g']"


def agent_columns(ua: str = "user_agent") -> str:
    """Select-list items: match flags and the raw group structs of an agent column."""
    return f"""regexp_matches({ua}, '{NAMED_BUNDLER}') AS is_b,
       regexp_matches({ua}, '{NAMED_RUBYGEMS}') AS is_r0,
       regexp_matches({ua}, '{GEMS}') AS is_gems0,
       regexp_matches({ua}, '{GENERIC}') AS is_gen0,
       regexp_extract({ua}, '{NAMED_BUNDLER}', {BUNDLER_GROUPS}) AS bg,
       regexp_extract({ua}, '{NAMED_RUBYGEMS}', ['rg','p','r','g']) AS rgg,
       regexp_extract({ua}, '{GEMS}', 1) AS gems_v,
       regexp_extract({ua}, '{GENERIC}', 1) AS gen_name,
       regexp_extract({ua}, '{GENERIC}', 2) AS gen_version"""


AGENT_FIELDS = """CASE WHEN is_b THEN 'bundler' WHEN is_r0 THEN 'rubygems' WHEN is_gems0 THEN 'gems'
            WHEN is_gen0 THEN 'generic' END AS family,
       CASE WHEN is_b THEN 'bundler' WHEN is_r0 THEN 'rubygems' WHEN is_gems0 THEN 'gems'
            WHEN is_gen0 THEN gen_name END AS agent_name,
       CASE WHEN is_b THEN bg.b WHEN is_r0 THEN rgg.rg WHEN is_gems0 THEN gems_v
            WHEN is_gen0 THEN nullif(gen_version, '') END AS agent_version,
       CASE WHEN is_b THEN bg.b END AS bundler,
       CASE WHEN is_b THEN bg.rg WHEN is_r0 THEN rgg.rg END AS rubygems,
       CASE WHEN is_b THEN bg.r WHEN is_r0 THEN rgg.r END AS ruby,
       CASE WHEN is_b THEN bg.p WHEN is_r0 THEN rgg.p END AS platform,
       CASE WHEN is_b THEN bg.c END AS command,
       CASE WHEN is_b AND bg.oo <> '' THEN bg.o END AS options,
       CASE WHEN is_b AND bg.jo <> '' THEN bg.j END AS jruby,
       CASE WHEN is_b AND bg.to <> '' THEN bg.t END AS truffleruby,
       CASE WHEN is_b AND bg.co <> '' THEN bg.ci END AS ci,
       CASE WHEN is_b THEN NULL WHEN is_r0 THEN nullif(rgg.g, '') END AS gemstash,
       CASE WHEN is_b AND bg.go <> '' THEN bg.g WHEN NOT is_b AND is_r0 THEN nullif(rgg.g, '')
            END AS gemstash_fixed"""

_V4 = IPV4.replace("'", "''")
_HEX = "[0-9a-f]{1,4}"


def client_key_ctes(source: str, out: str) -> str:
    """CTEs ``{out}_a.. {out}`` adding ``client_key`` to every row of ``source``."""
    return f"""{out}_a AS (
  SELECT *, lower(client_ip) AS _low FROM {source}
), {out}_b AS (
  SELECT *,
    CASE WHEN regexp_full_match(_low, '(.*:)({_V4})')
         THEN regexp_extract(_low, '^(.*:)', 1)
              || printf('%x:%x',
                   CAST(string_split(regexp_extract(_low, '({_V4})$', 1), '.')[1] AS INTEGER) * 256
                   + CAST(string_split(regexp_extract(_low, '({_V4})$', 1), '.')[2] AS INTEGER),
                   CAST(string_split(regexp_extract(_low, '({_V4})$', 1), '.')[3] AS INTEGER) * 256
                   + CAST(string_split(regexp_extract(_low, '({_V4})$', 1), '.')[4] AS INTEGER))
         ELSE _low END AS _hex
  FROM {out}_a
), {out}_c AS (
  SELECT *,
    CASE WHEN string_split(_hex, '::')[1] = '' THEN []::VARCHAR[]
         ELSE string_split(string_split(_hex, '::')[1], ':') END AS _hl,
    CASE WHEN NOT contains(_hex, '::') OR string_split(_hex, '::')[2] = '' THEN []::VARCHAR[]
         ELSE string_split(string_split(_hex, '::')[2], ':') END AS _tl
  FROM {out}_b
), {out} AS (
  SELECT * EXCLUDE (_low, _hex, _hl, _tl),
    CASE WHEN client_ip IS NULL THEN '0.0.0.0'
         WHEN regexp_full_match(client_ip, '{_V4}') THEN client_ip
         WHEN regexp_full_match(_hex, '({_HEX}:){{7}}{_HEX}')
           THEN array_to_string(list_transform(string_split(_hex, ':'),
                                                lambda g: lpad(g, 4, '0')), ':')
         WHEN regexp_full_match(_hex, '({_HEX}(:{_HEX})*)?::({_HEX}(:{_HEX})*)?')
              AND 8 - len(_hl) - len(_tl) >= 1
           THEN array_to_string(list_transform(
                  list_concat(_hl, list_transform(range(8 - len(_hl) - len(_tl)),
                                                  lambda x: '0'), _tl),
                  lambda g: lpad(g, 4, '0')), ':')
    END AS client_key
  FROM {out}_c
)"""


def stats_sql(bucket_len: int = 10, bucket_name: str = "day", per_file: bool = False,
              gemstash: str = "gemstash") -> str:
    """Exact stats over ``requests``: commands, fields, client keys and quarantine."""
    extra = "source_file, " if per_file else ""
    fields = [("tls_cipher", "tls_cipher"), ("rubygems", "rubygems"), ("bundler", "bundler"),
              ("ruby", "ruby"), ("platform", "platform"), ("ci", "ci"),
              ("gemstash", gemstash)]
    unions = "\n  UNION ALL ".join(
        f"SELECT {extra}bucket, client_key, '{name}' AS field, {col} AS value FROM good"
        for name, col in fields)
    return f"""WITH cmd AS (
  SELECT source_file, timestamp, client_ip, user_agent, tls_cipher, {agent_columns()}
  FROM requests
  WHERE {COMMAND_PREDICATE}
), agents AS (
  SELECT *, {AGENT_FIELDS} FROM cmd
), {client_key_ctes("agents", "keyed")}, good AS (
  SELECT *, substr(timestamp, 1, {bucket_len}) AS bucket FROM keyed
  WHERE client_key IS NOT NULL AND length(timestamp) >= {bucket_len}
), long AS (
  {unions}
)
SELECT {extra}bucket AS {bucket_name}, field, value, CAST(count(*) AS BIGINT) AS total,
       CAST(count(DISTINCT client_key) AS BIGINT) AS "unique"
FROM long WHERE value IS NOT NULL
GROUP BY {extra}bucket, field, value"""


NAMED_ROLLUP_BUNDLER = _re2(
    rf"\Abundler/(?P<b>{v}) rubygems/(?P<rg>{v}) ruby/(?P<r>{v}) \((?P<p>.*)\) "
    rf"command/(?P<c>.*?)(?P<jo> jruby/(?P<j>{v}))?(?: truffleruby/{v})?"
    rf"(?P<oo> options/(?P<o>\S.*)?)?(?P<co> ci/(?P<ci>\S.*)?)? (?P<u>.*)\z")
NAMED_ROLLUP_RUBYGEMS = _re2(
    rf"\A(?:Ruby, )?RubyGems/(?P<rg>{v}) (?P<p>.*) Ruby/(?P<r>{v}) \((?P<rb>.*?)\)"
    rf"(?: jruby|truffleruby)?(?: Gemstash/(?P<g>{v}))?\z")
ROLLUP_FIELDS = f"""regexp_extract(user_agent, '{NAMED_ROLLUP_BUNDLER}',
                      ['b','rg','r','p','c','jo','j','oo','o','co','ci','u']) AS rb,
       regexp_extract(user_agent, '{NAMED_ROLLUP_RUBYGEMS}', ['rg','p','r','rb','g']) AS rr"""
ROLLUP_VALUES = """nullif(rb.b, '') AS bundler, coalesce(nullif(rb.rg, ''), nullif(rr.rg, '')) AS rubygems,
       coalesce(nullif(rb.r, ''), nullif(rr.r, '')) AS ruby,
       coalesce(nullif(rb.p, ''), nullif(rr.p, '')) AS platform,
       nullif(rb.c, '') AS bundler_command, nullif(rb.j, '') AS jruby,
       nullif(rb.o, '') AS bundler_options, nullif(rb.ci, '') AS ci,
       nullif(rb.u, '') AS bundler_command_uid, nullif(rr.rb, '') AS ruby_build,
       nullif(rr.g, '') AS gemstash"""

NAMED_HISTOGRAM = _re2(
    r"\Abundler/(?P<bundler>[a-z0-9.]+) rubygems/(?P<rubygems>[a-z0-9.]+) "
    r"ruby/(?P<ruby>[a-z0-9.]+) \((?P<cpu>[^-]+)-(?P<vendor>[^-]+)-(?P<os>.+)\) "
    r"command/(?P<command>.*?) (?P<jo>jruby/(?P<jruby>[a-z0-9.]+) )?"
    r"(?P<oo>options/(?P<options>.+?) )?(?P<co>ci/(?P<ci>.+) )?[a-f0-9]+(?P<eo> (?P<extra>.+))?\z")
HISTOGRAM_COLUMNS = f"""regexp_extract(user_agent, '{NAMED_HISTOGRAM}',
    ['bundler','rubygems','ruby','cpu','vendor','os','command','jo','jruby','oo','options',
     'co','ci','eo','extra']) AS s"""
HISTOGRAM_SOURCE = f"""SELECT {HISTOGRAM_COLUMNS} FROM requests
  WHERE starts_with(user_agent, 'bundler')
    AND request_path IN ('/api/v1/dependencies', '/versions')
    AND regexp_matches(user_agent, '{NAMED_HISTOGRAM}')"""
