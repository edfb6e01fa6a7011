"""Benchmark passages in training documents, found by shared word windows.

The distinct windows of all benchmark items form sets of a bounded size, mostly one.
Every document is scanned once for each set: the hash of each of its word windows is
looked up, and windows that are found are confirmed by their words.  All of it runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import free_name, read, stored

WINDOW = 10
#: About so many distinct benchmark windows are sent to every task at a time.
SET_SIZE = 50_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Words of ASCII digits and letters and any other characters, A-Z as a-z."""
    lower = F.translate(text.cast("string"), _UPPER, _LOWER)
    words = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def _windows(words: str, length: int, wanted: list | None = None) -> Column:
    """Start, length and joined words of each window of ``length`` words.

    With ``wanted``, rows of ``marker`` and ``hash``, only windows with one of the
    hashes are returned, and only those that hold a marker word are hashed.
    """
    last = F.size(words) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last))
    if wanted is not None:
        markers, hashes = ({r[i] for r in wanted} for i in ("marker", "hash"))
        at = F.filter(F.transform(words, lambda w, i: F.when(w.isin(markers), i + 1)),
                      lambda i: i.isNotNull())
        near = F.transform(at, lambda i: F.filter(
            F.sequence(i - length + 1, i), lambda start: start.between(1, last)))
        starts = F.filter(F.array_distinct(F.flatten(near)),
                          lambda i: F.xxhash64(F.slice(words, i, length)).isin(hashes))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"),
        F.array_join(F.slice(words, i, length), " ").alias("gram")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``length, gram, hash, marker, items`` of each distinct window of the items.

    ``marker`` is the window's longest word, which few other texts are likely to have.

    An item with fewer than ``window`` words is one window; one without words, or
    without an id, has none.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", normal_words(
        F.col("text")).alias("words")).withColumn("size", F.size("words"))
    whole = items.where(F.col("size") >= window).select(
        "item_id", F.explode(_windows("words", window)).alias("w"))
    short = items.where(F.col("size").between(1, window - 1)).select("item_id", F.struct(
        F.lit(1).alias("start"), F.col("size").alias("length"),
        F.array_join("words", " ").alias("gram")).alias("w"))
    return (whole.unionByName(short).groupBy("w.length", "w.gram")
            .agg(F.collect_set("item_id").alias("items"))
            .withColumn("hash", F.xxhash64(F.split("gram", " ")))
            .withColumn("marker", F.array_max(F.transform(
                F.split("gram", " "), lambda w: F.struct(F.length(w), w.alias("word"))))["word"]))


def _hits(docs: DataFrame, known: DataFrame, every_document: bool) -> DataFrame:
    """The places in documents of the known windows, which must be few enough to broadcast.

    With ``every_document``, those without any have a row too.
    """
    wanted = known.select("length", "hash", "marker").collect()
    found = [_windows("words", n, [r for r in wanted if r["length"] == n])
             for n in sorted({r["length"] for r in wanted})]
    hits = F.concat(*found) if found else F.array().cast(
        "array<struct<start: int, length: int, gram: string>>")
    explode = F.explode_outer if every_document else F.explode
    seen = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        normal_words(F.col("text")).alias("words"))
            .select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                    explode(hits).alias("hit"))
            .select("doc_id", "text_hash", "n_words", "hit.*"))
    return seen.join(F.broadcast(known.drop("hash", "marker")), ["length", "gram"], "left").drop("gram")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, the words inside benchmark windows and the items they come from.

    Returns ``doc_id, n_words, n_hit, items, contaminated, spans``; ``items`` is
    sorted as text, and ``spans`` holds the start (from 0) and length of each
    window found, in words.  A missing or empty text has no words and is clean.
    Rows that are equal in id and text are reported once.  An empty benchmark
    leaves all documents clean.  Other columns are ignored.
    """
    known = benchmark_windows(benchmark, window)
    sets = max(1, -(-known.count() // SET_SIZE))
    met = _hits(docs, known.where(F.pmod("hash", F.lit(sets)) == 0), True)
    for at in range(1, sets):  # written one by one, so that one set is in memory at a time
        met = met.unionByName(stored(_hits(
            docs, known.where(F.pmod("hash", F.lit(sets)) == at), False), "benchmark-hits"))
    span = F.when(F.col("items").isNotNull(), F.struct(
        (F.col("start") - 1).alias("start"), "length"))
    grouped = met.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.flatten(F.collect_set("items")).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
                          lambda had, s: F.struct(
                              F.greatest(had["end"], s["start"] + s["length"]).alias("end"),
                              (had["n"] + F.greatest(F.lit(0), s["start"] + s["length"]
                                                     - F.greatest(had["end"], s["start"])))
                              .alias("n")), lambda had: had["n"])
    return grouped.select(
        "doc_id", "n_words", covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string"))))
        .alias("items"), (F.size("spans") > 0).alias("contaminated"), "spans")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of all documents, with a digest of the items found in each."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Documents without an id are told apart by their text.
    """
    named = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    found = contamination(docs.select(named.alias("doc_id"), "text"), read(spark, data_dir, "benchmark"))
    hit = found.where("contaminated").select(F.col("doc_id").alias(free_name(docs, "hit_id"))).distinct()
    return docs.join(hit, named == hit[hit.columns[0]], "left_anti")
