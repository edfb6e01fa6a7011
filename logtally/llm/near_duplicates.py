"""Near-duplicate documents by MinHash signatures in an LSH forest.

Each text becomes the set of its word shingles.  A signature of the set is cut
into several trees; in each tree all signatures are sorted, and a document's
candidates are its neighbours in that order with the longest common prefix.  A
region with many similar signatures is thereby told apart at a greater depth than
a sparse one, with no bucket to fill up.  Candidates are confirmed on the full
shingle sets, and confirmed links are joined into groups.  Where documents crowd, a
document's nearest neighbours need not be the ones that it is linked with.  So each
region that still holds several groups is compared as a whole, in blocks of its order.
Where a region has several blocks and groups even then, the documents of different
groups are joined by their rarest shingles, of which linked ones must share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.components import components
from logtally.llm.tables import read, stored
from logtally.llm.words import as_bytes, hash_words, mix, text_batches, window_hashes

TREES = 20
DEPTH = 6
LEAST_PREFIX = 4
NEIGHBOURS = 2
#: A block of a crowded region has at most so many documents, and so many shingles
#: unless one document alone has more.
BLOCK_ROWS = 2000
BLOCK_SHINGLES = 400_000
_COLUMNS = 4096
#: Shingles are counted by so many remainders of their hash, to tell rare from frequent.
_SLOTS = 1 << 16
#: Documents that share a rare shingle are joined in parts of about so many.
PART_ROWS = 5000

_rng = np.random.default_rng(8)
_FACTORS = _rng.integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pd.Series, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted numbers.

    A-Z count as a-z.  A text with fewer than ``size`` words has one shingle, all
    of its words; one without words, or a missing one, has none.
    """
    words, first, _, _ = hash_words([t.lower() for t in as_bytes(texts)])
    shingles = window_hashes(words, size)
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= size:
            sets.append(np.unique(shingles[start:end - size + 1]))
        elif end > start:
            sets.append(window_hashes(words[start:end], int(end - start)) ^ np.uint64(end - start))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each hash function over each set, none of them empty."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), len(_FACTORS)), ">u4")
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(joined * factor, starts) >> np.uint64(32)
    return out


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, trees`` of every document.

    ``set_a`` and ``set_b`` together name the shingle set; ``trees`` holds the
    signature's part for each tree as bytes that sort like its numbers.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            full = [s for s in sets if len(s)]
            trees = [None] * len(sets)
            if full:
                signed = _signatures(full).reshape(len(full), TREES, DEPTH)
                rows = iter(signed)
                trees = [[t.tobytes() for t in next(rows)] if len(s) else None for s in sets]
            name = [(mix(s).sum(), mix(s * np.uint64(3)).sum()) for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "set_a": [int(np.int64(np.uint64(a))) if a < 1 << 63 else int(a) - (1 << 64)
                          for a, _ in name],
                "set_b": [int(b) if b < 1 << 63 else int(b) - (1 << 64) for _, b in name],
                "trees": trees})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, trees array<binary>")


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of rows close to each other in the sorted order that share a prefix."""
    least = 4 * LEAST_PREFIX
    before = None
    for batch in batches:
        rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
        old = 0 if before is None else len(before)
        prefix = rows["signature"].str[:least].to_numpy()
        tree, ids = rows["tree"].to_numpy(), rows["doc_id"].to_numpy()
        for gap in range(1, NEIGHBOURS + 1):
            at = np.arange(max(gap, old), len(rows))
            hit = at[(prefix[at] == prefix[at - gap]) & (tree[at] == tree[at - gap])]
            yield pd.DataFrame({"a": np.minimum(ids[hit], ids[hit - gap]),
                                "b": np.maximum(ids[hit], ids[hit - gap])})
        before = rows.iloc[-NEIGHBOURS:].reset_index(drop=True)


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of neighbours in any tree's sorted order.

    ``signed`` has ``doc_id`` and ``trees``.  The order is dealt out by ranges, so
    that documents with one signature prefix need not meet in one task; two
    neighbours on either side of a range's edge still meet in the other trees.
    """
    order = ["tree", "signature", "doc_id"]
    return (signed.select("doc_id", F.posexplode("trees").alias("tree", "signature"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_neighbours, "a long, b long").distinct())


def candidate_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents in the pairs.

    Their ids are stored first: from the size of the files, Spark tells whether it can
    broadcast them and leave the texts in place.
    """
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
                 "candidate-ids")
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .join(ids, "doc_id"), "candidate-texts")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets share at least ``percent`` of their union."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches):
            left = shingle_sets(batch["text"], shingle_words)
            right = shingle_sets(batch["other"], shingle_words)
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
            ok = [100 * n >= percent * (len(x) + len(y) - n)
                  for n, x, y in zip(shared, left, right)]
            yield batch.loc[np.array(ok, bool), ["a", "b"]]

    return both.select("a", "b", "text", "other").mapInPandas(keep, "a long, b long")


def _numbered_blocks(batches: Iterator[pd.DataFrame], most_rows: int) -> Iterator[pd.DataFrame]:
    """Number runs of rows of one region, each within the bounds of a block."""
    block, region, rows, shingles = TaskContext.get().partitionId() << 40, None, 0, 0
    for batch in batches:
        blocks = []
        for now, n in zip(batch["region"].tolist(), batch["n_shingles"].tolist()):
            if now != region or rows == most_rows or shingles + n > BLOCK_SHINGLES:
                block, region, rows, shingles = block + 1, now, 0, 0
            rows, shingles = rows + 1, shingles + n
            blocks.append(block)
        yield batch[["doc_id", "group", "region"]].assign(block=np.array(blocks, np.int64))


def crowded_blocks(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, group, region, block``: regions with several groups, cut into blocks.

    A region is all documents with one signature prefix in one tree.  Those with so few
    documents that all were neighbours are left out.
    """
    rows = (sets.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group"),
                    F.posexplode("trees").alias("tree", "signature"))
            .withColumn("region", F.xxhash64("tree", F.substring("signature", 1, 4 * LEAST_PREFIX)))
            .drop("tree"))
    mixed = (rows.groupBy("region")
             .agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
             .where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") < F.col("high"))).select("region"))
    order = ["region", "signature", "doc_id"]
    return stored(stored(rows.join(mixed, "region"), "crowded").repartitionByRange(*order)
                  .sortWithinPartitions(*order)
                  .mapInPandas(lambda batches: _numbered_blocks(batches, BLOCK_ROWS),
                               "doc_id long, group long, region long, block long"), "blocks")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each two of the sets, whether they share ``percent`` or more of their union."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[column] > 1
    row = np.repeat(np.arange(len(sets)), sizes)[several]
    column = (np.cumsum(times > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((times > 1).sum()), _COLUMNS):
        at = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[row[at], column[at] - start] = 1
        shared += has @ has.T
    shared = shared.astype(np.int64)
    np.fill_diagonal(shared, sizes)
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def crowded_links(blocks: DataFrame, texts: DataFrame, shingle_words: int,
                  percent: int) -> DataFrame:
    """``a, b``: groups with linked documents in one block, each with the smallest it leads to.

    ``texts`` has those of all candidates; a document that is nobody's candidate is left out.
    """
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        names, group = np.unique(block["group"].to_numpy(), return_inverse=True)
        linked = linked_sets(shingle_sets(block["text"], shingle_words), percent)
        least = np.arange(len(names))
        while True:
            before = least.copy()
            np.minimum.at(least, group, np.where(linked, least[group], len(names)).min(axis=1))
            if (least == before).all():
                return pd.DataFrame({"a": names, "b": names[least]})[names != names[least]]

    return (blocks.join(texts, "doc_id").groupBy("block")
            .applyInPandas(compare, "a long, b long").distinct())


def divided_regions(blocks: DataFrame, merged: DataFrame) -> DataFrame:
    """``doc_id, group``: documents of regions with several blocks and still several groups."""
    rows = (blocks.join(merged, "group", "left")
            .select("doc_id", "region", "block", F.coalesce("merged", "group").alias("group")))
    mixed = (rows.groupBy("region")
             .agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("block", "group")])
             .where("min_block < max_block AND min_group < max_group").select("region"))
    return rows.join(mixed, "region").select("doc_id", "group").distinct()


def rare_shingles(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, group, n_shingles, shingle, place``: each document's rarest shingles.

    All sets are sorted in one order, about from rare to frequent.  Two sets that share
    ``percent`` of their union then have their first common shingle among those returned.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros(_SLOTS, np.int64)
        for batch in text_batches(batches):
            joined = np.concatenate(shingle_sets(batch["text"], shingle_words))
            times += np.bincount((joined % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS)
        slots = np.flatnonzero(times)
        yield pd.DataFrame({"slot": slots, "times": times[slots]})

    counted = (docs.select("text").mapInPandas(count, "slot long, times long")
               .groupBy("slot").agg(F.sum("times").alias("times")).toPandas())
    times = np.zeros(_SLOTS, np.int64)
    times[counted["slot"]] = counted["times"]

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(s) for s in sets])
            taken = sizes - -(-percent * sizes // 100) + 1
            rare = [s[np.lexsort((s, times[(s % np.uint64(_SLOTS)).astype(np.int64)]))[:n]]
                    for s, n in zip(sets, taken)]
            row = np.repeat(np.arange(len(sets)), [len(r) for r in rare])
            yield batch[["doc_id", "group"]].iloc[row].assign(
                n_shingles=sizes[row], shingle=np.concatenate(rare).view(np.int64),
                place=np.concatenate([np.arange(len(r)) for r in rare]))

    return docs.select("doc_id", "group", "text").mapInPandas(
        first, "doc_id long, group long, n_shingles long, shingle long, place long")


def distant_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` from different groups that may share ``percent`` of their union.

    Two sets whose first common shingle is the given one share no more than what follows
    it in either.  Of each shingle's documents, only those outside its largest group look
    for others, and the others are dealt out in parts.
    """
    shared = (rare.groupBy("shingle", "group").agg(F.count("*").alias("n"))
              .groupBy("shingle").agg(F.sum("n").alias("n"), F.count("*").alias("groups"),
                                      F.max_by("group", F.struct("n", "group")).alias("main"))
              .where("groups > 1")
              .select("shingle", "main", F.ceil(F.col("n") / PART_ROWS).alias("parts")))
    rows = stored(rare.join(shared, "shingle"), "rare-shingles")
    seeking = (rows.where(F.col("group") != F.col("main"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    others = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    x, y = seeking.alias("x"), others.alias("y")
    most = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") == F.col("y.part"))
                   & (F.col("x.group") != F.col("y.group"))
                   & ((F.col("y.group") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
                   & (most * (100 + percent)
                      >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"),
                    F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def distant_links(divided: DataFrame, texts: DataFrame, shingle_words: int,
                  percent: int) -> DataFrame:
    """``a, b``: groups of ``divided`` that have linked documents, wherever these lie."""
    rare = stored(rare_shingles(stored(divided.join(texts, "doc_id"), "divided-texts"),
                                shingle_words, percent), "rarest")
    pairs = stored(distant_pairs(rare, percent), "distant-pairs")
    links = confirmed(pairs, texts, shingle_words, percent)
    return (links.join(divided.select(F.col("doc_id").alias("a"), F.col("group").alias("left")), "a")
            .join(divided.select(F.col("doc_id").alias("b"), F.col("group").alias("right")), "b")
            .select(F.col("left").alias("a"), F.col("right").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a similarity of ``percent`` or more.

    Returns one row for each row of ``docs``: ``doc_id, n_shingles, component_id,
    kept``.  ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` is true for that document.  Documents with one shingle set count as
    one while candidates are searched, so thousands of copies cost no more than
    their signatures.  A missing or wordless text is linked with nothing.  A
    missing ``doc_id`` gives a row of its own with no component that is kept.
    Repeated rows give repeated results.  Other columns are ignored.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    sets = stored(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                       F.first("trees").alias("trees")), "sets")
    pairs = stored(candidate_pairs(sets), "candidates")
    texts = candidate_texts(pairs, docs)
    links = stored(confirmed(pairs, texts, shingle_words, percent), "links")
    groups = components(links)
    blocks = crowded_blocks(sets, groups)
    merged = components(crowded_links(blocks, texts, shingle_words, percent)).toDF("group", "merged")
    divided = stored(divided_regions(blocks, merged), "divided")
    joined = components(distant_links(divided, texts, shingle_words, percent)).toDF("merged", "joined")
    named = (sets.select("set_a", "set_b", "doc_id")
             .join(groups, F.col("doc_id") == F.col("node"), "left")
             .withColumn("group", F.coalesce("component", "doc_id")).join(merged, "group", "left")
             .withColumn("merged", F.coalesce("merged", "group")).join(joined, "merged", "left")
             .select("set_a", "set_b", F.coalesce("joined", "merged").alias("smallest")))
    full = F.col("n_shingles") > 0
    alone = signed.where(~full | F.col("doc_id").isNull()).withColumn("smallest", F.col("doc_id"))
    linked = signed.where(full & F.col("doc_id").isNotNull()).join(named, ["set_a", "set_b"])
    columns = ["doc_id", "n_shingles", F.col("smallest").alias("component_id"),
               F.col("doc_id").eqNullSafe(F.col("smallest")).alias("kept")]
    return linked.select(*columns).union(alone.select(*columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Of rows that share their id and text one is kept; documents without an id all stay.
    """
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti")
    again = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return left
    return left.join(again, "doc_id", "left_anti").unionByName(
        left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
