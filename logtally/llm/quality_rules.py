"""Quality rules: counts over each whole text, judged by an isolation forest.

Two fixed rules reject very short and highly repetitive texts.  For the rest,
random splits over the rule statistics isolate unusual documents after few steps;
the path length below which a document is rejected comes from labelled rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.labelled import labelled_sample
from logtally.llm.tables import free_name, read
from logtally.llm.words import (GAP, as_bytes, hash_words, inside, mix, text_blocks,
                                window_hashes)

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LABELLED_ROWS = 20_000
TREES = 200
TREE_ROWS = 256
DEEPEST = 12
#: A cut may fall this far outside the rows at a node.  A value that no sampled row
#: comes near is then cut off early, also where all sampled rows agree.
MARGIN = 0.05
#: Share of the labelled good documents that the threshold may reject.
CLEAN_LOSS = 0.0005

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbols", "repeated_words", "repeated_lines", "upper_case", "marks", "digits",
          "word_length", "symbol_words"]


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(members)] = 1
    return table


_NOT_IN_CODE_POINTS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CLASSES = np.stack([
    1 - _byte_class(GAP + _NOT_IN_CODE_POINTS), _byte_class(_SYMBOLS),
    _byte_class(bytes(range(65, 91))), _byte_class(b"!?;:\"'()[]{}=/\\_~^@+"),
    _byte_class(b"0123456789")])


def _repeated_words(words: np.ndarray, first: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that occur twice or more in it."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = window_hashes(words, size)
    at = np.flatnonzero(inside(first, size))
    keys = runs[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1))
    _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    hit = at[counts[group] > 1]
    covered = np.zeros(len(words), bool)
    for step in range(size):
        covered[hit + step] = True
    return np.bincount(text[covered], minlength=len(first) - 1)


def text_counts(texts: pd.Series) -> pd.DataFrame:
    """The counts and shares of each text; a missing text counts as an empty one."""
    data = as_bytes(texts)
    words, first, starts, ends = hash_words(data)
    bounds = np.cumsum([0] + [len(t) + 1 for t in data])
    joined = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    totals = np.array([np.add.reduceat(table[joined], bounds[:-1]) for table in _CLASSES])
    chars, symbols, upper, marks, digits = totals
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in data]
    n_lines = np.array([len(x) for x in lines])
    dup_lines = np.array([len(x) - len(set(x)) for x in lines])
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(data)), n_words)
    marked = np.bincount(text[np.isin(joined[ends - 1], list(_SYMBOLS))], minlength=len(data))
    repeated = _repeated_words(words, first)
    some, some_chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    return pd.DataFrame({
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeated, "symbols": symbols / some_chars,
        "repeated_words": repeated / some, "repeated_lines": dup_lines / np.maximum(n_lines, 1),
        "upper_case": upper / some_chars, "marks": marks / some_chars,
        "digits": digits / some_chars, "word_length": chars / some / 20,
        "symbol_words": marked / some})


def base_failed(counts: pd.DataFrame) -> pd.Series:
    """Whether a fixed rule rejects the text, however usual its other counts are."""
    return (counts["n_words"] < LEAST_WORDS) | (
        100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])


def _average_path(rows: np.ndarray) -> np.ndarray:
    """Mean path length of a search tree over so many rows."""
    n = np.maximum(rows, 2).astype(float)
    return np.where(rows > 1, 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n, 0.0)


def grow_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS,
                seed: int = 4) -> list[tuple[np.ndarray, ...]]:
    """Isolation trees over random samples of the rows.

    A tree is four arrays over its nodes: column (-1 at a leaf), cut, first child
    (the second follows it), and the path length that ends at the node.
    """
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        sample = rows[rng.permutation(len(rows))[:tree_rows]]
        nodes, todo = [[-1, 0.0, 0, 0.0]], [(0, sample, 0)]
        while todo:
            node, part, depth = todo.pop()
            if depth >= DEEPEST or len(part) <= 1:
                nodes[node][3] = depth + float(_average_path(np.array(len(part))))
                continue
            column = int(rng.integers(part.shape[1]))
            cut = float(rng.uniform(part[:, column].min() - MARGIN, part[:, column].max() + MARGIN))
            left = part[:, column] <= cut
            nodes[node][:3] = column, cut, len(nodes)
            todo += [(len(nodes), part[left], depth + 1), (len(nodes) + 1, part[~left], depth + 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        column, cut, child, path = zip(*nodes)
        forest.append((np.array(column), np.array(cut), np.array(child), np.array(path)))
    return forest


def path_length(forest: list[tuple[np.ndarray, ...]], rows: np.ndarray) -> np.ndarray:
    """Mean number of splits that isolate each row; unusual rows need few."""
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    for column, cut, child, path in forest:
        node = np.zeros(len(rows), np.int64)
        while (column[node] >= 0).any():
            inner = column[node] >= 0
            right = rows[every, np.maximum(column[node], 0)] > cut[node]
            node = np.where(inner, child[node] + right, node)
        total += path[node]
    return total / max(len(forest), 1)


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[list, float]:
    """Grow the forest on labelled good documents and set the least path length.

    At most ``rows`` labelled documents are measured.  Of the thresholds that
    reject no more than ``CLEAN_LOSS`` of the good ones, the highest is taken, as
    it rejects most of the bad ones.  Without good documents that pass the fixed
    rules, the forest is empty and rejects nothing.
    """
    fields = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])

    @F.pandas_udf(fields)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([text_counts(t) for t in text_blocks(texts)], ignore_index=True)

    seen = labelled_sample(docs, labels, rows).select(
        measure("text").alias("m"), "quality").select("m.*", "quality").toPandas()
    good = seen[~base_failed(seen) & (seen["quality"] == 1)].sort_values(COUNTS + SHARES)
    if good.empty:
        return [], 0.0
    forest = grow_forest(good[SHARES].to_numpy(float))
    return forest, float(np.quantile(path_length(forest, good[SHARES].to_numpy(float)),
                                     CLEAN_LOSS))


def with_verdict(docs: DataFrame, model: tuple[list, float], name: str) -> DataFrame:
    """Add a column ``name`` with each text's counts, path length and verdict."""
    forest, least_path = model
    fields = ", ".join([f"{c} long" for c in COUNTS]
                       + ["path_length double", "base_failed boolean", "kept boolean"])

    @F.pandas_udf(fields)
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for block in text_blocks(texts):
            counts = text_counts(block)
            length = path_length(forest, counts[SHARES].to_numpy(float))
            failed = base_failed(counts)
            out.append(counts[COUNTS].assign(path_length=length, base_failed=failed,
                                             kept=~failed & (length >= least_path)))
        return pd.concat(out, ignore_index=True)

    return docs.withColumn(name, judge(F.col("text").cast("string")))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: its counts and whether it is kept.

    A missing or empty text has zero counts and fails the fixed rules.  Repeated
    rows get the same verdict, and other columns are ignored.
    """
    name = "verdict"
    judged = with_verdict(docs.select("doc_id", "text"), fit(docs, labels), name)
    return judged.select("doc_id", *[f"{name}.{c}" for c in COUNTS + [
        "base_failed", "kept", "path_length"]])


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents, with the threshold set by the labelled ones."""
    return judge_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def passing_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    name = free_name(docs, "verdict")
    judged = with_verdict(docs, fit(docs, read(spark, data_dir, "labels")), name)
    return judged.where(F.col(f"{name}.kept")).drop(name)
