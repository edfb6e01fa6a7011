"""Credentials in texts, found through an inverted index of trigrams.

Each rule's pattern is read for the character runs that any match must contain.
Their trigrams form a Boolean query, a choice of sets of which one must be present
in full.  An index lists the documents of every trigram that some rule asks for;
intersecting its lists leaves few candidates, on which the patterns are run.  A
rule whose pattern demands no trigram is run on all texts.  All of it runs as
DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import free_name, hex_sha256, read, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a group of the match must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULES = (*BASE_RULES,
         Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
         Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lowercase trigrams, of which any match of ``pattern`` has one in full.

    An empty set among them means that a match need not have any trigram.
    """
    def runs(items) -> list[tuple[str, ...]]:
        """Ways to match the items, each as the literal runs that it must contain."""
        ways = [("",)]
        for kind, value in items:
            if kind is re._constants.LITERAL:
                ways = [(*w[:-1], w[-1] + chr(value).lower()) for w in ways]
                continue
            inner = [("",)]
            if kind is re._constants.SUBPATTERN:
                inner = runs(value[3])
            elif kind is re._constants.BRANCH:
                inner = [way for branch in value[1] for way in runs(branch)]
            elif kind is re._constants.MAX_REPEAT and value[0] > 0:
                inner = [(*way, "") for way in runs(value[2])]
                ways = [(*w, "") for w in ways]
            else:
                ways = [(*w, "") for w in ways]
            ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, inner)]
        return ways

    sets = {frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2))
            for way in runs(re._parser.parse(pattern))}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The posting lists of the trigrams: ``trigram, doc_id``, stored by trigram."""
    lower = free_name(docs, "lower")
    found = docs.select("doc_id", F.lower("text").alias(lower)).select(
        "doc_id", F.explode(F.filter(F.array(*[
            F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams]),
            lambda t: t.isNotNull())).alias("trigram"))
    return stored(found.sortWithinPartitions("trigram"), "trigrams")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document meets."""
    asked = [(rule.kind, n, t, len(way)) for rule in rules
             for n, way in enumerate(trigram_query(rule.pattern)) for t in sorted(way)]
    terms = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(("kind", "way", "trigram", "needed"), row)])
        for row in asked])))
    index = trigram_index(docs, sorted({t for _, _, t, _ in asked}))
    return (index.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "way", "needed")
            .agg(F.count_distinct("trigram").alias("met")).where("met = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches in a text: start, end (code points), place of the rule, kind."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("measured"))
    kind = "array<struct<start: int, place: int, end: int, kind: string>>"
    empty = F.array().cast(kind)
    found = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda had, p: F.struct(
            (had["at"] + F.length(p["before"]) + F.length(p["match"])).alias("at"),
            F.when(F.length(p["measured"]) >= rule.least, F.concat(had["spans"], F.array(F.struct(
                (had["at"] + F.length(p["before"])).alias("start"), F.lit(place).alias("place"),
                (had["at"] + F.length(p["before"]) + F.length(p["match"])).alias("end"),
                F.lit(rule.kind).alias("kind"))).cast(kind))).otherwise(had["spans"])
            .alias("spans")), lambda had: had["spans"])
    return F.when(F.rlike(text, pattern), found).otherwise(empty)


def with_secrets(docs: DataFrame, name: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add a column ``name``: the secrets of each text, sorted by start and then rule.

    A secret has ``start`` and ``end`` in code points (end exclusive), ``place`` and
    ``kind`` of its rule.  Matches of one rule do not overlap; those of two may.  A
    missing or empty text has none.  Rows with the same ``doc_id``, or none, share
    their candidates and are searched one by one.
    """
    found_id, kinds = free_name(docs, "found_id"), free_name(docs, "kinds")
    chosen = candidates(docs, rules).toDF(found_id, kinds)
    met = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen[found_id]), "left")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = []
    for place, rule in enumerate(rules):
        spans = _spans(text, rule, place)
        if all(trigram_query(rule.pattern)):
            spans = F.when(F.array_contains(kinds, rule.kind), spans)
        found.append(F.coalesce(spans, F.array().cast(
            "array<struct<start: int, place: int, end: int, kind: string>>")))
    return met.withColumn(name, F.array_sort(F.concat(*found))).drop(found_id, kinds)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in all documents."""
    found = with_secrets(read(spark, data_dir, "documents").select("doc_id", "text"), "secrets")
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, rule.kind))).cast("long")
              .alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, hex_sha256(_listed(base)).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; other columns stay as they are.

    Secrets that overlap are replaced together.
    """
    name = free_name(docs, "secrets")
    found = with_secrets(docs, name)
    end = F.length("text") + 1
    state = F.aggregate(
        name, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda had, s: F.struct(
            F.greatest(had["at"], s["end"]).alias("at"),
            F.when(s["start"] >= had["at"], F.concat(
                had["out"], F.substring("text", had["at"] + 1, s["start"] - had["at"]),
                F.lit(mark))).otherwise(had["out"]).alias("out")),
        lambda had: F.concat(had["out"], F.substring("text", had["at"] + 1, end)))
    return found.withColumn("text", F.when(F.size(name) > 0, state).otherwise(F.col("text"))) \
        .select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return redacted(docs)
