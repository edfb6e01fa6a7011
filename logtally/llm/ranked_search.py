"""Ranked lexical search: for each query text, the documents that match it best.

Scores are whole numbers.  A query tile (some queries and only the terms that they
hold) is multiplied with a document tile (the impacts of those terms in some
documents) as dense float64 matrices.  The terms are cut so that no partial sum
reaches 2**53, hence every product is exact; the parts are added as integers.  Each
task keeps its best documents per query, and Spark ranks what the tasks found.

A term is a run of ASCII letters and digits and of any characters beyond ASCII, with
A-Z in lower case.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import read, stored
from logtally.llm.words import BLOCK_BYTES, as_bytes, text_batches

#: Characters of query text whose terms are looked up in one pass over the documents.
QUERY_CHARS = 8_000_000
TILE_QUERIES = 64
TILE_DOCUMENTS = 512
#: No impact reaches this, and sums of products below twice the limit are exact in float64.
MOST_IMPACT = 1_000_000
SUM_LIMIT = 1 << 52
#: The best documents are ranked in this many groups first, then over all groups.
GROUPS = 256

_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                  for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists from about one block of bytes each."""
    plain, at = text.translate(_TO_TERMS), 0
    while at < len(plain):
        cut = plain.find(b" ", at + BLOCK_BYTES)
        cut = len(plain) if cut < 0 else cut
        yield plain[at:cut].split()
        at = cut


def _count(numbers: dict[bytes, int], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document: its number of terms, and the counts of those that are numbered."""
    for batch in text_batches(batches):
        rows = []
        for doc_id, text in zip(batch["doc_id"], as_bytes(batch["text"])):
            length, found = 0, Counter()
            for part in terms(text):
                length += len(part)
                found.update(map(numbers.get, part))
            found.pop(None, None)
            rows.append((doc_id, length, list(found), list(found.values())))
        yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"])


def best_of(query: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each query with the highest scores, equal ones by smallest document."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    keep = place < k
    return query[keep], score[keep], doc[keep]


class QueryTile:
    """Some queries as a matrix over the terms that they hold."""

    def __init__(self, queries: list[list[tuple[int, int]]]):
        self.terms = np.unique([t for query in queries for t, _ in query]).astype(np.int64)
        self.weights = np.zeros((len(queries), len(self.terms)))
        for row, query in enumerate(queries):
            for term, weight in query:
                self.weights[row, np.searchsorted(self.terms, term)] = weight
        load = np.cumsum(self.weights.max(0, initial=0)) * MOST_IMPACT // SUM_LIMIT
        self.cuts = np.flatnonzero(np.diff(load)) + 1

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Exact scores, queries by documents, from impacts of all terms by documents."""
        total = np.zeros((len(self.weights), impacts.shape[1]), np.int64)
        for part in np.split(np.arange(len(self.terms)), self.cuts):
            total += (self.weights[:, part] @ impacts[self.terms[part]]).astype(np.int64)
        return total


def _impacts(docs: pd.DataFrame, n_terms: int, documents: int, all_terms: int) -> np.ndarray:
    """Impact of each numbered term (rows) in each document (columns)."""
    per_doc = docs["terms"].str.len().to_numpy(np.int64)
    column = np.repeat(np.arange(len(docs)), per_doc)
    count = np.concatenate([*docs["counts"], []]).astype(np.int64)
    long = 50 + 50 * docs["length"].to_numpy(np.int64) * documents // all_terms
    out = np.zeros((n_terms, len(docs)))
    out[np.concatenate([*docs["terms"], []]).astype(np.int64), column] = (
        1_000_000_000 * count // (1000 * count + 20 * long[column]))
    return out


def _rank(queries: list[list[tuple[int, int]]], n_terms: int, documents: int, all_terms: int,
          k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best documents of each query among those of one task."""
    tiles = [QueryTile(queries[at:at + TILE_QUERIES])
             for at in range(0, len(queries), TILE_QUERIES)]
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = np.ones(len(queries), np.int64)
    for batch in batches:
        for at in range(0, len(batch), TILE_DOCUMENTS):
            docs = batch.iloc[at:at + TILE_DOCUMENTS]
            impacts = _impacts(docs, n_terms, documents, all_terms)
            ids, found = docs["doc_id"].to_numpy(np.int64), [best]
            for number, tile in enumerate(tiles):
                first = number * TILE_QUERIES
                scores = tile.scores(impacts)
                # Scores equal to the lowest one kept stay in: the smaller id decides.
                query, doc = np.nonzero(scores >= least[first:first + len(scores), None])
                found.append((query + first, scores[query, doc], ids[doc]))
            best = best_of(*(np.concatenate(x) for x in zip(*found)), k)
            last = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
            least[last] = best[1][np.searchsorted(best[0], last, "right") - 1]
    yield pd.DataFrame(dict(zip(("query", "score", "doc_id"), best)))


def _search(docs: DataFrame, queries: list[tuple[object, str]], id_type: str, k: int) -> DataFrame:
    """Rank all documents for queries that fit in memory."""
    held = [set().union(*terms(as_bytes([text])[0])) for _, text in queries]
    numbers = {term: n for n, term in enumerate(sorted(set().union(*held)))}
    counted = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        partial(_count, numbers),
        "doc_id long, length long, terms array<int>, counts array<long>"), "term-counts")
    documents, all_terms = counted.where("length > 0").agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count()
                   .collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1)))
              for t in numbers.values()}
    weighted = [[(numbers[t], weight[numbers[t]]) for t in sorted(h)] for h in held]
    best = counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInPandas(
        partial(_rank, weighted, len(numbers), documents, all_terms, k),
        "query long, score long, doc_id long")
    for groups in (["query", F.pmod("doc_id", F.lit(GROUPS))], ["query"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(
        [(n, item_id) for n, (item_id, _) in enumerate(queries)], f"query long, item_id {id_type}")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has integer ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored.  Ranks start at 1; equal scores are ranked by
    ascending ``doc_id``, and only scores above 0 count.  A missing or empty text has no
    terms.  Documents without an id count in the statistics but are not returned.  A
    query repeated with the same id and text is ranked once; texts that share an id are
    ranked each on their own.

    The queries are read in blocks of about ``QUERY_CHARS`` characters, each searched in
    two passes over the documents.
    """
    asked = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    id_type = asked.schema["item_id"].dataType.simpleString()
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // QUERY_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    results = [_search(docs, [tuple(r) for r in asked.where(block == n).collect()], id_type, k)
               for n in range(blocks)]
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that resemble each benchmark item most."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
