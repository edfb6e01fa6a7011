"""Documents scored by how well each word fits between its neighbours.

A small window network sees the words on both sides of a position and predicts the
word in it.  It is trained on the whole corpus: every block of text improves a copy of
the current network on masked positions, and the copies are averaged.  A document's
score is the sum of the log-probabilities of all its words.

The network predicts numbers of a fixed vocabulary: the most frequent words of the
corpus have their own, and one stands for any other word.  A number has two digits, and
the second is predicted with the first known.  Which other word it is has a probability
too: its share of the corpus if it is common enough to be listed, or else that of its
spelling, byte by byte.  As neighbours, the other words share the rest of the numbers by
their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import read, stored
from logtally.llm.words import GAP, as_bytes, hash_words, text_batches

BASE = 48
VOCABULARY = BASE * BASE
OWN_NUMBER = 1500
#: At most so many other words are listed with their share; all seen once are spelled.
LISTED = 100_000
SIDE = 2
WIDTH, HIDDEN = 12, 24
ROUNDS = 2
#: One position in so many is masked in each round, so that every one is predicted once.
MASKED = ROUNDS
BATCH = 512
STEP = 1 << 12

Network = dict[str, np.ndarray]

_AS_SPACE = np.arange(256, dtype=np.uint8)
_AS_SPACE[list(GAP)] = 32


class Vocabulary(NamedTuple):
    """Word hashes, each kind sorted, and the logarithms of what tells other words apart."""

    frequent: np.ndarray
    listed: np.ndarray
    shares: np.ndarray
    spelled: float
    letters: np.ndarray


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count``: how often each word's hash occurs in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches, 8 << 20):
            words, counts = np.unique(hash_words(as_bytes(batch["text"]))[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "count": counts})

    return docs.select(F.col("text").cast("string")).mapInPandas(
        count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _byte_pairs(texts: list[bytes]) -> np.ndarray:
    """For each byte of the texts joined by one space, it and the one before as a number.

    A space stands for all that separates words, and is also before the first and after
    the last byte.
    """
    data = _AS_SPACE[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)].astype(np.int64)
    return data[:-1] * 256 + data[1:]


def letter_chances(docs: DataFrame) -> np.ndarray:
    """Log-probability of each byte after each other one in a word; a space ends the word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros(1 << 16, np.int64)
        for batch in text_batches(batches):
            times += np.bincount(_byte_pairs(as_bytes(batch["text"])), minlength=1 << 16)
        pairs = np.flatnonzero(times)
        yield pd.DataFrame({"pair": pairs, "times": times[pairs]})

    seen = docs.select(F.col("text").cast("string")).mapInPandas(
        count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).toPandas()
    times = np.full(1 << 16, 0.1)
    times[seen["pair"]] += seen["times"]
    times[32 * 257] = 1e-9  # no word is empty
    times = times.reshape(256, 256)
    return np.log(times / times.sum(1, keepdims=True)).ravel()


def _listed(counts: DataFrame, frequent: np.ndarray) -> pd.DataFrame:
    """The most frequent words without a number of their own, seen twice or more."""
    step = F.floor(F.log2("count") * 8)
    sizes = (counts.where("count > 1").groupBy(step.alias("step")).agg(F.count("*").alias("n"))
             .toPandas().sort_values("step", ascending=False))
    fits = sizes["step"][sizes["n"].cumsum() <= LISTED + len(frequent)]
    if not len(fits):
        return pd.DataFrame({"word": np.zeros(0, np.uint64), "count": np.zeros(0, np.int64)})
    words = counts.where((F.col("count") > 1) & (step >= int(fits.min()))).toPandas()
    words["word"] = words["word"].to_numpy(np.int64).view(np.uint64)
    return words[~words["word"].isin(frequent)].sort_values("word")


def other_words(vocabulary: Vocabulary, texts: list[bytes], words: np.ndarray,
                starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-probability of each word among those without a number of their own."""
    steps = np.concatenate([[0.0], np.cumsum(vocabulary.letters[_byte_pairs(texts)])])
    chances = vocabulary.spelled + steps[ends + 1] - steps[starts]
    if len(vocabulary.listed):
        at = np.minimum(np.searchsorted(vocabulary.listed, words), len(vocabulary.listed) - 1)
        chances = np.where(vocabulary.listed[at] == words, vocabulary.shares[at], chances)
    return chances


def numbered(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Vocabulary numbers of word hashes; ``frequent`` is sorted."""
    shared = (words % np.uint64(VOCABULARY - len(frequent))).astype(np.int64) + len(frequent)
    if not len(frequent):
        return shared
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at, shared)


def _windows(numbers: np.ndarray, first: np.ndarray, chosen: np.ndarray | None = None) -> np.ndarray:
    """Neighbours of every word, or the chosen ones; ``VOCABULARY`` where the text ends."""
    place = np.arange(len(numbers)) + np.repeat(np.arange(1, len(first)) * SIDE, np.diff(first))
    apart = np.full(len(numbers) + len(first) * SIDE, VOCABULARY, np.int16)
    apart[place] = numbers
    place = place if chosen is None else place[chosen]
    return apart[place[:, None] + [*range(-SIDE, 0), *range(1, SIDE + 1)]]


def new_network(shares: np.ndarray, seed: int = 5) -> Network:
    """A network that expects each vocabulary number by its share of the corpus."""
    rng = np.random.default_rng(seed)
    shapes = {"words": (VOCABULARY + 1, WIDTH), "inner": (2 * SIDE * WIDTH, HIDDEN),
              "inner_bias": (HIDDEN,), "first": (HIDDEN, BASE), "first_bias": (BASE,),
              "digit": (BASE, HIDDEN), "second": (HIDDEN, BASE), "second_bias": (BASE, BASE)}
    net = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    table = np.maximum(shares, 1e-9).reshape(BASE, BASE)
    net["inner_bias"][:] = 0
    net["first_bias"][:] = np.log(table.sum(1))
    net["second_bias"][:] = np.log(table / table.sum(1, keepdims=True))
    return net


def _log_shares(values: np.ndarray) -> np.ndarray:
    values = values - values.max(1, keepdims=True)
    values -= np.log(np.exp(values) @ np.ones((values.shape[1], 1), values.dtype))
    return values


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values given for each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[starts], np.add.reduceat(values[order], starts, axis=0)


def _predict(net: Network, around: np.ndarray, target: np.ndarray):
    seen = net["words"][around].reshape(len(around), -1)
    inner = np.tanh(seen @ net["inner"] + net["inner_bias"])
    known = inner + net["digit"][target // BASE]
    return (seen, inner, known, _log_shares(inner @ net["first"] + net["first_bias"]),
            _log_shares(known @ net["second"] + net["second_bias"][target // BASE]))


def log_probabilities(net: Network, around: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each target word given the words around it."""
    out = [np.zeros(0, np.float32)]
    for at in range(0, len(target), STEP):
        word = target[at:at + STEP]
        *_, first, second = _predict(net, around[at:at + STEP], word)
        row = np.arange(len(word))
        out.append(first[row, word // BASE] + second[row, word % BASE])
    return np.concatenate(out)


def train(net: Network, around: np.ndarray, target: np.ndarray, rate: float = 0.05) -> Network:
    """One pass of adaptive gradient steps over the positions, on a copy of the network."""
    net = {name: values.copy() for name, values in net.items()}
    seen_slopes = {name: np.full(values.shape, 1e-4, np.float32) for name, values in net.items()}
    every_digit = np.arange(BASE)[:, None]
    for at in range(0, len(target), BATCH):
        near, word = around[at:at + BATCH], target[at:at + BATCH]
        seen, inner, known, first, second = _predict(net, near, word)
        row, digit = np.arange(len(word)), word // BASE
        to_first, to_second = -np.exp(first), -np.exp(second)
        to_first[row, digit] += 1
        to_second[row, word % BASE] += 1
        to_known = to_second @ net["second"].T
        to_inner = (to_first @ net["first"].T + to_known) * (1 - inner ** 2)
        is_digit = (digit == every_digit).astype(np.float32)
        near, to_words = _summed(near.ravel(), (to_inner @ net["inner"].T).reshape(-1, WIDTH))
        slopes = {"digit": is_digit @ to_known, "second_bias": is_digit @ to_second,
                  "first": inner.T @ to_first, "first_bias": to_first.sum(0),
                  "second": known.T @ to_second, "inner": seen.T @ to_inner,
                  "inner_bias": to_inner.sum(0), "words": to_words}
        for name, slope in slopes.items():
            slope /= len(word)
            at_rows = near if name == "words" else slice(None)  # only words seen have a slope
            seen_slopes[name][at_rows] += slope ** 2
            net[name][at_rows] += rate * slope / np.sqrt(seen_slopes[name][at_rows])
    return net


def masked(positions: int, turn: int) -> np.ndarray:
    """The positions to predict in a round, in random order."""
    return np.random.default_rng(turn).permutation(np.arange(turn % MASKED, positions, MASKED))


def _improved(docs: DataFrame, net: Network, frequent: np.ndarray, turn: int) -> Network:
    """Average of the networks that blocks of the corpus make of ``net``.

    Each block weighs as much as its positions, and each row of each layer is summed
    by itself, so the driver gets one network however large the corpus is.
    """
    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches, 8 << 20):
            words, first, _, _ = hash_words(as_bytes(batch["text"]))
            numbers = numbered(words, frequent)
            chosen = masked(len(numbers), turn)
            if len(chosen):
                better = train(net, _windows(numbers, first, chosen),
                               np.minimum(numbers, len(frequent))[chosen])
                yield pd.DataFrame({"layer": list(better), "positions": len(chosen), "values": [
                    v.ravel().astype(float) * len(chosen) for v in better.values()]})

    blocks = docs.select(F.col("text").cast("string")).mapInPandas(
        improve, "layer string, positions long, values array<double>")
    summed = (blocks.select("layer", "positions", F.posexplode("values").alias("at", "value"))
              .groupBy("layer", "at").agg((F.sum("value") / F.sum("positions")).alias("value"))
              .toPandas())
    if summed.empty:
        return net
    return {name: summed[summed["layer"] == name].sort_values("at")["value"]
            .to_numpy(np.float32).reshape(values.shape) for name, values in net.items()}


def fit(docs: DataFrame, rounds: int = ROUNDS) -> tuple[Network, Vocabulary]:
    """The network trained on all texts, and their vocabulary."""
    counts = stored(word_counts(docs), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    top = counts.orderBy(F.desc("count"), "word").limit(OWN_NUMBER).toPandas()
    top["word"] = top["word"].to_numpy(np.int64).view(np.uint64)
    top = top.sort_values("word")
    frequent, own = top["word"].to_numpy(), top["count"].to_numpy(float)
    rest = np.zeros(VOCABULARY - len(own))
    rest[0] = total - own.sum() + 1
    listed = _listed(counts, frequent)
    vocabulary = Vocabulary(
        frequent, listed["word"].to_numpy(), np.log(listed["count"].to_numpy(float) / rest[0]),
        float(np.log((rest[0] - listed["count"].sum()) / rest[0])), letter_chances(docs))
    net = new_network(np.concatenate([own, rest]) / (total + 1))
    for turn in range(rounds):
        net = _improved(docs, net, frequent, turn)
    return net, vocabulary


def scored(docs: DataFrame, model: tuple[Network, Vocabulary]) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` for each row of ``docs``.

    A text without words, or a missing one, has likelihood 0 and no value per word.
    Repeated rows get the same score.  Other columns are ignored.
    """
    net, vocabulary = model
    frequent = vocabulary.frequent

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches):
            texts = as_bytes(batch["text"])
            words, first, starts, ends = hash_words(texts)
            numbers = numbered(words, frequent)
            chances = log_probabilities(net, _windows(numbers, first),
                                        np.minimum(numbers, len(frequent))).astype(float)
            other = numbers >= len(frequent)
            chances[other] += other_words(vocabulary, texts, words[other], starts[other], ends[other])
            total = np.concatenate([[0.0], np.cumsum(chances, dtype=float)])[first]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_words": np.diff(first),
                                "log_likelihood": np.diff(total)})

    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        score, "doc_id long, n_words long, log_likelihood double")
    return out.withColumn("per_word", F.when(F.col("n_words") > 0,
                                             F.col("log_likelihood") / F.col("n_words")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of all documents under a network trained on them."""
    docs = read(spark, data_dir, "documents")
    return scored(docs, fit(docs))
