"""Passages that occur again in the corpus, found by their windows and cut out.

A passage repeats if some window of its words occurs earlier.  Each window has one
phrase that stands for it, the one with the least hash; equal windows have equal
phrases, and a run of windows with the same phrase forms a segment.  Only windows
whose phrase recurs anywhere are compared.  The first occurrence of each is a minimum
that every task takes of its own rows beforehand, so that neither a phrase nor a window
found all over the corpus has to be gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import read
from logtally.llm.words import as_bytes, hash_words, inside, text_batches, window_hashes

WINDOW = 20
PHRASE = 6


def _least_places(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the least of each ``size`` consecutive values, the first among equals."""
    best, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        left, right = best[:-step], best[step:]
        best, width = np.where(values[right] < values[left], right, left), width + step
    return best


def segments(texts: list[bytes], window: int = WINDOW, phrase: int = PHRASE) -> pd.DataFrame:
    """``text, phrase, start, windows``: the segments of each text, in order.

    ``start`` is the place of the segment's first window in the text, and ``windows``
    their number.
    """
    words, first, _, _ = hash_words(texts)
    phrases = window_hashes(words, phrase)
    at = np.flatnonzero(inside(first, window))
    if not len(at):
        return pd.DataFrame({"text": [], "phrase": [], "start": [], "windows": []}, dtype=np.int64)
    place = _least_places(phrases, window - phrase + 1)[at]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(at) != 1)]))
    text = np.searchsorted(first, at[begins], side="right") - 1
    return pd.DataFrame({"text": text, "phrase": phrases[place[begins]].view(np.int64),
                         "start": at[begins] - first[text],
                         "windows": np.diff(np.append(begins, len(at)))})


def recurring_phrases(docs: DataFrame) -> DataFrame:
    """``doc_id, phrases``: the phrases of each document that occur twice or more anywhere."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches):
            found = segments(as_bytes(batch["text"]))
            times = found.groupby(["text", "phrase"], as_index=False).size()
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[times["text"]],
                                "phrase": times["phrase"], "times": times["size"]})

    found = docs.where("doc_id IS NOT NULL").mapInPandas(
        find, "doc_id long, phrase long, times int")
    again = found.groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1").select("phrase")
    return found.select("doc_id", "phrase").join(again, "phrase").groupBy("doc_id").agg(
        F.collect_set("phrase").alias("phrases"))


def _recurring(batch: pd.DataFrame) -> tuple[list[bytes], pd.DataFrame]:
    """The batch's texts, and their segments with a recurring phrase."""
    texts = as_bytes(batch["text"])
    found = segments(texts)
    listed = [np.zeros(0, np.int64) if p is None else np.asarray(p, np.int64)
              for p in batch["phrases"]]
    pairs = pd.DataFrame({"text": np.repeat(np.arange(len(texts)), [len(p) for p in listed]),
                          "phrase": np.concatenate([*listed, np.zeros(0, np.int64)])})
    return texts, found.merge(pairs, on=["text", "phrase"])


def _places(found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the segments, its segment's row and its place in the text."""
    windows = found["windows"].to_numpy(np.int64)
    row = np.repeat(np.arange(len(found)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    return row, found["start"].to_numpy(np.int64)[row] + step


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of each segment with a recurring phrase."""
    for batch in text_batches(batches):
        texts, found = _recurring(batch)
        words, first, _, _ = hash_words(texts)
        row, at = _places(found)
        text = found["text"].to_numpy(np.int64)[row]
        yield pd.DataFrame({"phrase": found["phrase"].to_numpy(np.int64)[row],
                            "window": window_hashes(words, WINDOW)[first[text] + at].view(np.int64),
                            "doc_id": batch["doc_id"].to_numpy()[text], "at": at})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row of ``docs``.

    A word is removed if a window of ``WINDOW`` words around it also starts earlier: in
    a document with a smaller ``doc_id``, or before it in the same one.  ``kept`` has the
    other words, joined by one space.  Windows are judged on the whole input, so what is
    removed in one place does not protect another.  A missing or short text is kept as
    it is, and so is a row without ``doc_id``.  Rows that share a ``doc_id`` must be
    copies and count as one document.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    listed = recurring_phrases(docs)
    # Both uses of this join have the same rows, so its shuffled texts are written once.
    listed_docs = docs.join(listed, "doc_id", "left")
    firsts = (listed_docs.mapInPandas(
        _occurrences, "phrase long, window long, doc_id long, at int")
        .groupBy("phrase", "window").agg(F.min(F.struct("doc_id", "at")).alias("first"))
        .select("first.*").groupBy("doc_id").agg(F.collect_list("at").alias("firsts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_batches(batches):
            texts, found = _recurring(batch)
            row, places = _places(found)
            places = pd.Series(places).groupby(found["text"].to_numpy()[row])
            places = {at: group.to_numpy() for at, group in places}
            rows = []
            for at, text in enumerate(texts):
                words = text.split()
                removed = np.zeros(len(words) + 1, np.int64)
                if at in places:
                    firsts = batch["firsts"].iloc[at]
                    again = np.setdiff1d(places[at], [] if firsts is None else firsts)
                    removed[again] += 1
                    removed[again + WINDOW] -= 1
                gone = np.cumsum(removed)[:-1] > 0
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) \
                    if gone.any() else b" ".join(words)
                rows.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    return (listed_docs.join(firsts, "doc_id", "left")
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without repeated passages, as a digest."""
    return without_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256)
        .alias("kept_sha256"))
