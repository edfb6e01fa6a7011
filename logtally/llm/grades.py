"""Quality grades of documents by ordinal regression on hashed text.

One weight for each hashed word and word beginning gives a text its score.  Ordered
thresholds on that score separate the grades, so all grades share the weights.  The
model gives the expected grade and the chance of each grade or a better one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.labelled import labelled_sample
from logtally.llm.tables import read
from logtally.llm.words import as_bytes, hash_words, mix, text_blocks

BUCKETS = 1 << 18
BEGINNING_BYTES = 5
LABELLED_ROWS = 12_000
EPOCHS = 8
PENALTY = 0.002
GRADES = ("toxic", "poor", "good")
#: A document is selected if it has the best grade with at least this chance.
LEAST_CHANCE = 0.35


@dataclass
class GradeModel:
    """Weights of the buckets, and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per score, the chance of grade 1 or better, 2 or better, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def text_features(texts: pd.Series) -> list[np.ndarray]:
    """The distinct buckets of each text's words and their beginnings, A-Z as a-z."""
    data = [t.lower() for t in as_bytes(texts)]
    words, first, starts, ends = hash_words(data)
    joined = np.frombuffer(b" ".join(data) + bytes(BEGINNING_BYTES + 1), np.uint8)
    beginning = np.zeros(len(words), np.uint64)
    for step in range(BEGINNING_BYTES):
        byte = np.where(starts + step < ends, joined[starts + step], 0).astype(np.uint64)
        beginning = beginning << np.uint64(8) | byte
    both = np.stack([words, mix(beginning + np.uint64(1))], 1) % np.uint64(BUCKETS)
    return [np.unique(both[a:b]).astype(np.int32) for a, b in zip(first[:-1], first[1:])]


def text_scores(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Sum of the weights of each text's buckets."""
    return np.array([weights[f].sum() for f in features], float)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, n_grades: int = len(GRADES),
               epochs: int = EPOCHS, rate: float = 0.1, batch: int = 64,
               penalty: float = PENALTY, seed: int = 2) -> GradeModel:
    """Maximise the likelihood of the grades by adaptive gradient steps.

    The thresholds start at the grades' shares, so that a text without telling words
    gets those.  The gaps between thresholds are kept positive through their
    logarithms.  The penalty keeps words without clear influence at weight zero.
    """
    rng = np.random.default_rng(seed)
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    below = np.cumsum(np.bincount(grades, minlength=n_grades) + 1.0)[:-1]
    cuts = np.log(below / (len(grades) + n_grades - below))
    cuts[1:] = np.log(np.diff(cuts))
    cuts_seen = np.full(len(cuts), 1e-2)
    for _ in range(epochs if len(features) else 0):
        order = rng.permutation(len(features))
        for rows in np.split(order, range(batch, len(order), batch)):
            chosen = [features[i] for i in rows]
            thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            score = np.clip(text_scores(weights, chosen), -30, 30)
            low, high = edges[grades[rows]] - score, edges[grades[rows] + 1] - score
            p_low, p_high = (1 / (1 + np.exp(-np.clip(x, -50, 50))) for x in (low, high))
            p_low[np.isneginf(low)], p_high[np.isposinf(high)] = 0, 1
            chance = np.maximum(p_high - p_low, 1e-9)
            up_low, up_high = p_low * (1 - p_low) / chance, p_high * (1 - p_high) / chance
            slope = (up_low - up_high) / len(rows)
            at = np.concatenate(chosen)
            change = np.bincount(at, np.repeat(slope, [len(c) for c in chosen]), BUCKETS)
            used = np.unique(at)
            seen[used] += change[used] ** 2
            step = rate / np.sqrt(seen[used])
            moved = weights[used] + step * change[used]
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
            by_edge = np.zeros(n_grades + 1)
            np.add.at(by_edge, grades[rows], -up_low / len(rows))
            np.add.at(by_edge, grades[rows] + 1, up_high / len(rows))
            inner = by_edge[1:-1]
            change = np.array([inner[i:].sum() for i in range(len(inner))])
            change[1:] *= np.exp(cuts[1:])
            cuts_seen += change ** 2
            cuts += rate * change / np.sqrt(cuts_seen)
    return GradeModel(weights.astype(np.float32),
                      np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> GradeModel:
    """Fit the model on at most ``rows`` labelled documents.

    Toxic ones have the lowest grade, others of poor quality the next.  Without
    labelled documents the weights are zero and every text gets the same chances.
    """
    @F.pandas_udf("array<int>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([f for block in text_blocks(texts) for f in text_features(block)])

    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    seen = labelled_sample(docs, labels, rows).select(
        F.xxhash64("text").alias("key"), measure(F.col("text").cast("string")).alias("features"),
        grade.alias("grade")).toPandas().sort_values(["key", "grade"])
    return fit_grades([np.asarray(f, np.int32) for f in seen["features"]],
                      seen["grade"].to_numpy(int))


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id, expected_grade, p_poor_or_better, p_good, kept`` for each row of ``docs``.

    A text without words has score zero.  Repeated rows get the same grade.  Other
    columns are ignored.
    """
    @F.pandas_udf("expected_grade double, p_poor_or_better double, p_good double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores = np.concatenate([text_scores(model.weights, text_features(block))
                                 for block in text_blocks(texts)] or [np.zeros(0)])
        tails = model.tails(scores)
        return pd.DataFrame({"expected_grade": tails.sum(1), "p_poor_or_better": tails[:, 0],
                             "p_good": tails[:, 1]})

    return docs.select("doc_id", judge(F.col("text").cast("string")).alias("g")).select(
        "doc_id", "g.*", (F.col("g.p_good") >= LEAST_CHANCE).alias("kept"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents by a model fitted on the labelled ones."""
    docs = read(spark, data_dir, "documents")
    return graded(docs, fit(docs, read(spark, data_dir, "labels")))
