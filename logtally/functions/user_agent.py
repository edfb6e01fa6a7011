"""User-agent grammars of the package registry's clients.

Three grammars are kept:

* the current one (``AGENT_FIELDS``): Bundler, RubyGems, the ``gems`` client and
  a generic ``name/version`` prefix, tried in that order;
* the early rollup jobs' stricter one (``ROLLUP_FIELDS``), without a generic
  family;
* the Bundler agent histograms's one (``HISTOGRAM_AGENT_FIELDS``), which splits the platform into
  cpu, vendor and os.

Each pattern is matched with Java regular expressions in ``(?d)`` mode, so that
``.`` excludes only ``\\n``.  All groups of a pattern are read with one regex
evaluation: the whole agent is replaced by its groups joined with ``\\n``
(which no ``.``-based group can contain; the one group that can is placed
last) and split again.  An agent that does not match is left unchanged by the
replacement, which tells matching agents apart without a second evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Version text of the current grammar: letters of either case, digits, dots, hyphens.
V = r"[0-9a-zA-Z.\-]+"
# Version text of the stricter grammars: no upper case.
v = r"[0-9a-z.\-]+"

# Current grammar.  Groups: 1 bundler, 2 rubygems, 3 ruby, 4 platform, 5 command,
# 6/7 jruby, 8/9 truffleruby, 10/11 options, 12/13 ci, 14/15 gemstash.
BUNDLER_PATTERN = (
    rf"(?d)\Abundler/({V}) rubygems/({V}) ruby/({V}) \(([^)]*)\) command/(.*?)"
    rf"( jruby/({V}))?( truffleruby/({V}))?( options/(.*?))?( ci/(.*?))? [a-f0-9]{{16}}"
    rf"( Gemstash/({V}))?\z"
)
# Groups: 1 rubygems, 2 platform, 3 ruby, 4 gemstash.
RUBYGEMS_PATTERN = (
    rf"(?d)\A(?:Ruby, )?RubyGems/({v}) (.*) Ruby/({v}) \(.*?\)(?: jruby| truffleruby| rbx)?"
    rf"(?: Gemstash/({v}))?\z"
)
GEMS_PATTERN = rf"(?d)\ARuby, Gems ({v})\z"
GENERIC_PATTERN = r"(?d)\A(?:Ruby, )?([^ /]+)(?:/([^ /]+))?"

# Early rollup grammar.  Groups: 1 bundler, 2 rubygems, 3 ruby, 4 platform,
# 5 bundler_command, 6/7 jruby, 8 truffleruby, 9/10 bundler_options, 11/12 ci,
# 13 bundler_command_uid.
ROLLUP_BUNDLER_PATTERN = (
    rf"(?d)\Abundler/({v}) rubygems/({v}) ruby/({v}) \((.*)\) command/(.*?)"
    rf"( jruby/({v}))?( truffleruby/{v})?( options/(\S.*)?)?( ci/(\S.*)?)? (.*)\z"
)
# Groups: 1 rubygems, 2 platform, 3 ruby, 4 ruby_build, 5 gemstash.
ROLLUP_RUBYGEMS_PATTERN = (
    rf"(?d)\A(?:Ruby, )?RubyGems/({v}) (.*) Ruby/({v}) \((.*?)\)(?: jruby|truffleruby)?"
    rf"(?: Gemstash/({v}))?\z"
)

# Bundler histogram grammar.  Groups: 1 bundler, 2 rubygems, 3 ruby, 4 cpu, 5 vendor,
# 6 os, 7 command, 8/9 jruby, 10/11 options, 12/13 ci, 14/15 extra.
HISTOGRAM_PATTERN = (
    r"(?d)\Abundler/([a-z0-9.]+) rubygems/([a-z0-9.]+) ruby/([a-z0-9.]+) "
    r"\(([^-]+)-([^-]+)-(.+)\) command/(.*?) (jruby/([a-z0-9.]+) )?(options/(.+?) )?"
    r"(ci/(.+) )?[a-f0-9]+( (.+))?\z"
)

AGENT_FIELDS = ["agent_name", "agent_version", "bundler", "rubygems", "ruby", "platform",
                "command", "options", "jruby", "truffleruby", "ci", "gemstash"]
ROLLUP_FIELDS = ["bundler", "rubygems", "ruby", "platform", "bundler_command", "jruby",
                 "bundler_options", "ci", "bundler_command_uid", "ruby_build", "gemstash"]
HISTOGRAM_AGENT_FIELDS = ["bundler", "rubygems", "ruby", "cpu", "vendor", "os", "command", "jruby",
                 "options", "ci", "extra"]
FAMILIES = ["bundler", "rubygems", "gems", "generic"]


def match_groups(text: Column, pattern: str, order: list[int], tail: str | None = None) -> Column:
    """Array of the listed groups of a whole-string match, or null if no match.

    ``tail`` is an optional last element, a replacement template of its own.
    Only the last element may contain a newline.  Groups that took no part come
    back as empty strings.
    """
    pieces = [f"${g}" for g in order] + ([tail] if tail else [])
    replaced = F.regexp_replace(text, pattern, "\n".join(pieces))
    return F.when(replaced != text, F.split(replaced, "\n", len(pieces)))


def _g(arr: Column, i: int) -> Column:
    return F.get(arr, i)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


# Listing order of the current bundler groups; platform (4) last.
_BUNDLER_ORDER = [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 4]
_RUBYGEMS_ORDER = [1, 2, 3, 4]


def agent_fields_from_parts(ua: Column, b: Column, r: Column, gems: Column,
                            gems_ok: Column, gen_ok: Column,
                            gemstash_fix: bool = False) -> dict[str, Column]:
    """The twelve client attributes from the raw match arrays.

    ``gemstash_fix`` also reads the Gemstash version appended to Bundler agents,
    which the current grammar captures but historically never reported.
    """
    is_b = b.isNotNull()
    is_r = ~is_b & r.isNotNull()
    is_gems = ~is_b & ~is_r & gems_ok
    is_gen = ~is_b & ~is_r & ~is_gems & gen_ok
    gen_name = F.regexp_extract(ua, GENERIC_PATTERN, 1)
    gen_version = F.regexp_extract(ua, GENERIC_PATTERN, 2)
    bundler_version = _g(b, 0)
    family = (F.when(is_b, "bundler").when(is_r, "rubygems").when(is_gems, "gems")
              .when(is_gen, "generic"))
    gemstash_b = F.when(is_b & (_g(b, 12) != ""), _g(b, 13)) if gemstash_fix else F.lit(None)
    return {
        "family": family,
        "agent_name": (F.when(is_b, "bundler").when(is_r, "rubygems").when(is_gems, "gems")
                       .when(is_gen, gen_name)),
        "agent_version": (F.when(is_b, bundler_version).when(is_r, _g(r, 0))
                          .when(is_gems, gems).when(is_gen, _nonempty(gen_version))),
        "bundler": F.when(is_b, bundler_version),
        "rubygems": F.when(is_b, _g(b, 1)).when(is_r, _g(r, 0)),
        "ruby": F.when(is_b, _g(b, 2)).when(is_r, _g(r, 2)),
        "platform": F.when(is_b, _g(b, 14)).when(is_r, _g(r, 1)),
        "command": F.when(is_b, _g(b, 3)),
        "options": F.when(is_b & (_g(b, 8) != ""), _g(b, 9)),
        "jruby": F.when(is_b & (_g(b, 4) != ""), _g(b, 5)),
        "truffleruby": F.when(is_b & (_g(b, 6) != ""), _g(b, 7)),
        "ci": F.when(is_b & (_g(b, 10) != ""), _g(b, 11)),
        "gemstash": F.when(is_b, gemstash_b).when(is_r, _nonempty(_g(r, 3))),
    }


_ROLLUP_BUNDLER_ORDER = [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 4]
_ROLLUP_RUBYGEMS_ORDER = [1, 3, 4, 5, 2]


def rollup_parts(ua: Column) -> dict[str, Column]:
    return {
        "_rb": match_groups(ua, ROLLUP_BUNDLER_PATTERN, _ROLLUP_BUNDLER_ORDER),
        "_rr": match_groups(ua, ROLLUP_RUBYGEMS_PATTERN, _ROLLUP_RUBYGEMS_ORDER),
    }


def rollup_fields_from_parts(rb: Column, rr: Column) -> dict[str, Column]:
    """Fields of the early rollup grammar; empty captures are null.

    The two patterns cannot both match one agent (they start differently), so
    the RubyGems values only fill in when the Bundler pattern failed.
    """
    def b(i: int) -> Column:
        return _nonempty(_g(rb, i))

    def r(i: int) -> Column:
        return _nonempty(_g(rr, i))

    return {
        "bundler": b(0),
        "rubygems": F.coalesce(b(1), r(0)),
        "ruby": F.coalesce(b(2), r(1)),
        "platform": F.coalesce(b(12), r(4)),
        "bundler_command": b(3),
        "jruby": b(5),
        "bundler_options": b(8),
        "ci": b(10),
        "bundler_command_uid": b(11),
        "ruby_build": r(2),
        "gemstash": r(3),
    }


# cpu and vendor may hold newlines but never a hyphen, so they travel last,
# joined by a hyphen.
_HISTOGRAM_ORDER = [1, 2, 3, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15]
_HISTOGRAM_TAIL = "$4-$5"


def histogram_parts(ua: Column) -> Column:
    return match_groups(ua, HISTOGRAM_PATTERN, _HISTOGRAM_ORDER, _HISTOGRAM_TAIL)


def histogram_fields_from_parts(s: Column) -> dict[str, Column]:
    """Histogram fields; optional parts that took no part are null, ``command`` may be ''."""
    cpu_vendor = _g(s, 13)
    return {
        "bundler": _g(s, 0),
        "rubygems": _g(s, 1),
        "ruby": _g(s, 2),
        "cpu": F.substring_index(cpu_vendor, "-", 1),
        "vendor": F.substring_index(cpu_vendor, "-", -1),
        "os": _g(s, 3),
        "command": _g(s, 4),
        "jruby": F.when(_g(s, 5) != "", _g(s, 6)),
        "options": F.when(_g(s, 7) != "", _g(s, 8)),
        "ci": F.when(_g(s, 9) != "", _g(s, 10)),
        "extra": F.when(_g(s, 11) != "", _g(s, 12)),
    }


def matches_no_family(ua: Column) -> Column:
    """True when no family recognises the agent.

    The generic family accepts any agent whose first character is neither a
    space nor a slash, so only empty agents and those starting with a space or
    a slash are unrecognised.
    """
    return ~ua.rlike(GENERIC_PATTERN)
