"""Grading texts by ordinal regression on hashed words.

A cumulative-link model learns from graded ratings: every hashed feature has one
weight, shared by all grades, and ordered thresholds cut the weighted sum into
grades.  It gives the expected grade of a text and the probability that it
reaches a grade, by which texts are selected.

Features are the distinct words of a text with the beginning and end of each,
and how much it repeats itself, hashed.  An L1 penalty keeps the weights of uninformative ones at zero, so
long texts gather no noise.  The model is fitted on a bounded sample of rated
rows in one task; scoring runs over all rows with the weights alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tables import read

HASH_BITS = 18


def _hashed(feature: bytes) -> int:
    return crc32(feature) & (1 << HASH_BITS) - 1


@lru_cache(maxsize=1 << 17)
def _word_features(word: bytes) -> tuple[int, int, int]:
    """Hashed word, beginning and last character."""
    return _hashed(word), _hashed(b"^" + word[:4]), _hashed(b"$" + word[-1:])


def features(text: str | None) -> np.ndarray:
    """Distinct features of a text, ascending; none for null and empty texts.

    Besides those of its words: in tenths, the share of its words that occur for
    the first time, and of those that repeat the word before.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.int32)
    distinct = set(words)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    shape = [_hashed(b"new %d" % (10 * len(distinct) // len(words))), _hashed(b"again %d" % -(-10 * repeats // len(words)))]
    return np.unique(np.array([f for w in distinct for f in _word_features(w)] + shape, np.int32))


@dataclass(frozen=True)
class Model:
    """``weights`` by feature; ``thresholds``, ascending, between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade from the second on, one column each."""
        return _logistic(scores[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(rows: list[np.ndarray], grades: np.ndarray, levels: int, penalty: float = 2e-4, rounds: int = 300) -> Model:
    """Fit by accelerated proximal gradient steps, scaled by feature.

    Grades run from 0 to ``levels - 1``.  A grade without rows is allowed.
    """
    n = max(1, len(rows))
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used, col = np.unique(np.concatenate([np.zeros(0, np.int32), *rows]), return_inverse=True)
    lengths = np.array([len(r) for r in rows], float)
    reached = (grades[:, None] > np.arange(levels - 1)).mean(axis=0) if len(rows) else np.full(levels - 1, 0.5)
    share = np.clip(reached, 0.5 / n, 1 - 0.5 / n)
    cuts = np.sort(np.log((1 - share) / share))
    # Curvature of the loss along one weight, as bounded by the rows that have it.
    step = 1 / (np.bincount(col, lengths[row], len(used)) / (4 * n) + 1e-3)
    w = ahead = np.zeros(len(used))
    pace = 1.0
    index = np.arange(len(rows))
    for _ in range(rounds if len(rows) else 0):
        score = np.bincount(row, ahead[col], len(rows))
        upper = np.column_stack([_logistic(cuts - score[:, None]), np.ones(len(rows))])  # P(grade <= k)
        lower = np.column_stack([np.zeros(len(rows)), upper[:, :-1]])
        hi, lo = upper[index, grades], lower[index, grades]
        by_score = 1 - hi - lo  # derivative of -log(hi - lo)
        gradient = np.bincount(col, by_score[row], len(used)) / n
        after = ahead - step * gradient
        after = np.sign(after) * np.maximum(np.abs(after) - step * penalty, 0)
        # Thresholds move with the score fixed.
        chance = np.maximum(hi - lo, 1e-12)
        for k in range(levels - 1):
            slope = upper[:, k] * (1 - upper[:, k]) / chance
            cuts[k] += 0.5 * (np.where(grades == k, slope, 0) - np.where(grades == k + 1, slope, 0)).mean()
        cuts = np.maximum.accumulate(cuts)
        following = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        if np.dot(ahead - after, after - w) > 0:  # overshot: start the acceleration again
            following = 1.0
        ahead, w, pace = after + (pace - 1) / following * (after - w), after, following
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[used] = w
    return Model(weights, cuts)


def train(
    docs: DataFrame,
    rated: DataFrame,
    levels: int,
    max_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Model:
    """Fit on the texts of at most ``max_rows`` rows of ``rated(id, grade)``, chosen by a hash of their ids.

    Rows whose grade is null or outside 0 to ``levels - 1``, and rows whose text
    is missing from ``docs``, are left out.  Without any rated text the model
    gives every text the same even chances.
    """
    sample = rated.where(F.col("grade").between(0, levels - 1)).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    @F.pandas_udf("array<int>")
    def hashed(text: pd.Series) -> pd.Series:
        return text.map(features)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"grade": [], "features": []}), *batches])
        model = fit([np.asarray(f, np.int32) for f in rows["features"]], rows["grade"].to_numpy(np.int64), levels)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds]})

    found = (
        texts.join(sample, "id")
        .select("id", "grade", hashed("text").alias("features"))
        .repartition(1)
        .sortWithinPartitions("id", "grade")
        .select("grade", "features")
        .mapInPandas(fitted, "weights binary, thresholds array<double>")
        .first()
    )
    if found is None:
        return fit([], np.zeros(0, np.int64), levels)
    return Model(np.frombuffer(found["weights"], np.float32), np.array(found["thresholds"]))


def grade(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """Struct column ``expected`` (mean grade) and ``reaches`` (probability of each grade from the second on).

    Null and empty texts are graded as texts without any feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, reaches array<double>")
    def graded(texts: pd.Series) -> pd.DataFrame:
        weights = shared.value.weights
        reaches = shared.value.at_least(np.array([weights[features(t)].sum() for t in texts], float))
        return pd.DataFrame({"expected": reaches.sum(axis=1), "reaches": list(reaches)})

    return graded(F.col(text_col).cast("string"))


# Grades of the document labels.
TOXIC, POOR, GOOD = range(3)

# A document is kept from this probability of being good on.
KEEP_FROM = 0.4


def rated_documents(labels: DataFrame) -> DataFrame:
    """``(id, grade)`` of labelled documents: toxic ones lowest, then poor ones, then good ones."""
    grades = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when((F.col("quality") == 1) & (F.col("toxic") == 0), GOOD)
    return labels.select(F.col("doc_id").alias("id"), grades.alias("grade"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, its chance of being good, and whether that is enough to keep it."""
    docs = read(spark, sf_dir, "documents")
    model = train(docs, rated_documents(read(spark, sf_dir, "labels")), levels=3)
    good = F.col("grade.reaches")[GOOD - 1]
    return docs.select("doc_id", grade(docs, model).alias("grade")).select(
        "doc_id", F.col("grade.expected").alias("expected_grade"), good.alias("good_probability"), (good >= KEEP_FROM).alias("selected")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are likely enough to be good."""
    model = train(docs, rated_documents(labels), levels=3)
    return docs.where(grade(docs, model)["reaches"][GOOD - 1] >= KEEP_FROM)
