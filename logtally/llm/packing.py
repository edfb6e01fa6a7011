"""Documents packed into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for packing, and there are at most
as many lengths as tokens in a sequence.  So the plan is made on those counts: for
the longest piece, one, two or three other lengths that fill its sequence exactly
are looked up in an index of sums and used as often as all of them last; where there are
none, the longest that fit are taken.  Pieces are numbered within their length and take
their places from the plan, whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import read, stored
from logtally.llm.tokens import END_ID, encoder, tokenizer_file
from logtally.llm.words import text_batches

SEQUENCE_TOKENS = 1024
#: Each length is numbered in so many parts, so that a common one is not one task's work.
PARTS = 64


class SumIndex:
    """Available lengths by the sum of one, two or three of them.

    For each sum the index holds where to look next: lengths run out but never return, so
    a combination that failed once needs no second look.  Of all combinations the one with
    the longest pieces is taken, which leaves short pieces for the gaps that only they fill.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.pair_from = list(range(len(counts)))
        self.first_from = list(range(len(counts)))

    def _pair(self, total: int, used: int = 0) -> tuple[int, ...]:
        """Two lengths with this sum, or none; one piece of length ``used`` is taken already."""
        long, counts = min(self.pair_from[total], total - 1), self.counts
        while 2 * long >= total:
            short = total - long
            if counts[long] and counts[short] and (long != short or counts[long] > 1):
                break
            long -= 1
        self.pair_from[total] = long
        while 2 * long >= total:
            short = total - long
            if all(counts[n] >= (long, short, used).count(n) for n in (long, short)):
                return long, short
            long -= 1
        return ()

    def exact(self, gap: int, most: int) -> tuple[int, ...]:
        """One to ``most`` (three at most) available lengths that add up to ``gap``, or none."""
        counts = self.counts
        for first in range(self.first_from[gap], 0, -1):
            rest = gap - first
            if counts[first] and 3 * first >= gap:
                if not rest:
                    return (first,)
                if most > 1 and rest <= first and counts[rest] > (rest == first):
                    return first, rest
                pair = self._pair(rest, first) if most > 2 else ()
                if pair:
                    return (first, *pair)
            self.first_from[gap] = first - 1
        return ()


def _best_fit(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """The longest available lengths that fit, one after the other."""
    taken = []
    while gap > 0:
        fits = np.flatnonzero(counts[:gap + 1])
        if not len(fits):
            break
        taken.append(int(fits[-1]))
        counts[taken[-1]] -= 1
        gap -= taken[-1]
    for length in taken:
        counts[length] += 1
    return tuple(taken)


def _plan(lengths: dict[int, int], capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill the longest pieces' sequences exactly with up to ``most`` others, else as well as possible."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        counts[length] = count
    plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    index = SumIndex(counts)
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            gap = capacity - length
            others = index.exact(gap, most) or _best_fit(counts, gap)
            counts[length] += 1
            sequence = (length, *others)
            times = min(int(counts[n]) // k for n, k in Counter(sequence).items())
            for n in sequence:
                counts[n] -= times
            plan.append((sequence, times))
    return plan


def packing_plan(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many such sequences to fill.

    ``lengths`` says how many pieces there are of each length from 1 to ``capacity``.
    Larger exact combinations fill more sequences to the last token, but can use up short
    pieces that the end needs.  So plans with one, two and three other pieces are compared;
    the first equals plain best-fit decreasing, which is thus never better.
    """
    return min((_plan(lengths, capacity, most) for most in (3, 2, 1)),
               key=lambda plan: sum(times for _, times in plan))


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are numbered in the order of ``doc_id`` and ``piece``.  Every sequence is
    filled from offset 0 without gaps.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, used = [], 0, Counter()
    for together, times in packing_plan(lengths, capacity):
        offset = 0
        for length in together:
            slots.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    names = ["slot_length", "from_rank", "to_rank", "from_sequence", "offset"]
    places = pieces.sparkSession.createDataFrame(
        slots, ", ".join(f"{n} long" for n in names))
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    before = Window.partitionBy("in_length").orderBy("in_part")
    parts = parted.groupBy(F.col("length").alias("in_length"), F.col("part").alias("in_part")) \
        .count().withColumn("earlier", F.sum("count").over(before) - F.col("count"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = (parted.withColumn("number", number)
              .join(F.broadcast(parts), (F.col("length") == F.col("in_length"))
                    & (F.col("part") == F.col("in_part")))
              .withColumn("rank", F.col("earlier") + F.col("number") - 1))
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("slot_length"))
                         & (F.col("rank") >= F.col("from_rank"))
                         & (F.col("rank") < F.col("to_rank")))
    return placed.select(*pieces.columns, (F.col("from_sequence") + F.col("rank")
                                           - F.col("from_rank")).alias("sequence_id"), "offset")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of each document, with an end id after its text.

    Only a document longer than ``capacity`` is cut, so that all of its pieces but the
    first are full.  ``ids`` are little-endian unsigned 32-bit numbers.  A missing or
    empty text gives one piece with the end id.  Other columns are ignored.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in text_batches(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].tolist())):
                ids += end
                total = len(ids) // 4
                stops = range(total % capacity or capacity, total + 1, capacity) \
                    if total > capacity else [total]
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                    start = stop
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of all documents in sequences of 1024 tokens."""
    pieces = stored(token_pieces(read(spark, data_dir, "documents"), tokenizer_file()), "pieces")
    return packed(pieces.select("doc_id", "piece", "start", "length",
                                F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, with their token ids."""
    return packed(stored(token_pieces(docs, tokenizer_file()), "pieces"))
