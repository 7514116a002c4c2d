"""A quality grade for every text, by ordinal regression on hashed text.

Texts are rated on an ordered scale. A cumulative-link model has one set of weights over
hashed features and one threshold between each two grades:

    P(grade <= g) = 1 / (1 + exp(score - threshold g))

so it gives the expected grade and the probability of reaching any grade. Features are the
shares, among all positions of the text, of three-byte runs, of five-character shapes
(capital, small letter, digit, white space or the mark itself) and of words that repeat the
word before or a line seen before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerflow.llm.staging import fit_on_sample, labelled_sample, table
from ledgerflow.llm.text_arrays import TextBytes, slices

BITS = 15
SCALE = 30.0
SAMPLE_PER_GRADE = 1_000
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("a") : ord("z") + 1] = ord("a")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_SHAPES[128:] = ord("a")


def _runs(codes: np.ndarray, n: int, salt: int) -> np.ndarray:
    """Buckets of all runs of n codes; the last ones reach past the end and repeat it."""
    total = np.full(len(codes), salt, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(0x100000001B3) + np.roll(codes, -k)
    return ((total * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def features(part: TextBytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of features: the text each one belongs to and its bucket. Each group's shares sum to 1."""
    place = np.arange(1, len(part.bytes) - 1)
    text = np.searchsorted(part.edges, place, "right") - 1
    inside = place != part.edges[text]
    for codes, n, salt in ((part.bytes.astype(np.uint64), 3, 1), (_SHAPES[part.bytes], 5, 2)):
        yield text[inside], _runs(codes, n, salt)[place[inside]]
    words = part.word_hashes
    if len(words):
        owner = np.repeat(np.arange(part.n), np.diff(part.first_words))
        again = np.r_[False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
        yield owner, again.astype(np.int64)
        feeds = np.cumsum(part.bytes == 10)[part.word_spans[0]]
        first = np.flatnonzero(np.r_[True, (feeds[1:] != feeds[:-1]) | (owner[1:] != owner[:-1])])
        line = np.add.reduceat(words * (np.arange(len(words)) - np.repeat(first, np.diff(np.r_[first, len(words)])) + 1).astype(np.uint64), first)
        order = np.lexsort((np.arange(len(line)), line, owner[first]))
        seen = np.zeros(len(line), dtype=np.int64)
        seen[order[1:]] = (line[order[1:]] == line[order[:-1]]) & (owner[first][order[1:]] == owner[first][order[:-1]])
        yield owner[first], 2 + seen


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, part in slices(texts):
            for text, bucket in features(part):
                n = np.maximum(np.bincount(text, minlength=part.n), 1)
                out[first : first + part.n] += SCALE * np.bincount(text, self.weights[bucket], minlength=part.n) / n
        return out

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """For each text the probability of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit_grades(texts: list[str], grades: np.ndarray, scale: int, steps: int = 150, rate: float = 0.05) -> GradeModel:
    """Maximum likelihood by full-batch gradient steps with per-weight step sizes (Adam).

    Grades run from 0 to ``scale`` - 1. Grades above the highest rated one are out of reach. If all texts have
    one grade, every text gets it; without any rated text, every text gets the best.
    """
    count = int(grades.max(initial=0)) if len(grades) else scale - 1
    unseen = np.full(scale - 1 - count, 10.0)
    if len(np.unique(grades)) < 2:  # nothing to tell apart
        return GradeModel(np.zeros(1 << BITS), np.concatenate([np.full(count, -10.0), unseen]))
    rows, buckets, shares = [], [], []
    for first, part in slices(texts):
        for text, bucket in features(part):
            cell, n = np.unique(text * (1 << BITS) + bucket, return_counts=True)
            row = cell >> BITS
            rows.append(row + first)
            buckets.append(cell & ((1 << BITS) - 1))
            shares.append(SCALE * n / np.bincount(text, minlength=part.n)[row])
    row, bucket, share = np.concatenate(rows), np.concatenate(buckets), np.concatenate(shares)
    at = np.arange(len(grades))
    size = np.bincount(grades, minlength=count + 1)
    importance = 1 / np.maximum(size[grades], 1) / (count + 1)
    # The thresholds are the first one and the logarithms of the gaps to the next ones.
    values = np.concatenate([np.zeros(1 << BITS), [-1.0], np.zeros(count - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[: 1 << BITS], np.exp(values[(1 << BITS) + 1 :])
        thresholds = values[1 << BITS] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights[bucket] * share, minlength=len(grades))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -500, 500)))
        below = np.concatenate([np.zeros((len(score), 1)), below, np.ones((len(score), 1))], axis=1)
        low, high = below[at, grades], below[at, grades + 1]
        push = importance * (low + high - 1)
        slope = np.zeros((len(score), count + 2))
        slope[at, grades + 1] = high * (1 - high)
        slope[at, grades] -= low * (1 - low)
        on_thresholds = ((importance / np.maximum(high - low, 1e-12))[:, None] * slope).sum(axis=0)[1:-1]
        later = np.cumsum(on_thresholds[::-1])[::-1]
        gradient = np.concatenate(
            [np.bincount(bucket, push[row] * share, minlength=1 << BITS) - 1e-5 * weights, later[:1], later[1:] * gaps]
        )
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(values[(1 << BITS) + 1 :])
    thresholds = values[1 << BITS] + np.concatenate([[0.0], np.cumsum(gaps)])
    return GradeModel(values[: 1 << BITS], np.concatenate([thresholds, thresholds[-1] + unseen]))


def train(docs: DataFrame, ratings: DataFrame, grades: int, per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """A model fitted on at most ``per_grade`` documents of each grade; ``ratings`` has ``doc_id, grade``."""
    sample = labelled_sample(docs, ratings, F.col("grade"), per_grade, grades)
    return fit_on_sample(sample, lambda x: fit_grades(x["text"].tolist(), x["stratum"].to_numpy(dtype=np.int64), grades))


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``reach``, the probabilities of reaching grade 1, 2 and so on.

    A null text counts as empty and is scored by the thresholds alone. Every row gives a row, repeated ones
    too; columns of these two names are replaced and other ones stay.
    """

    @pandas_udf("array<double>")
    def reach(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.reaches(model.scores(texts.tolist()))))

    with_reach = docs.withColumn("reach", reach(F.coalesce("text", F.lit(""))))
    return with_reach.withColumn("expected_grade", F.aggregate("reach", F.lit(0.0), lambda a, p: a + p))


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from two labels: 0 for poor quality, 1 for good but toxic, 2 for good and civil texts."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t"))
    return known.select("doc_id", F.when(F.col("q") == 0, 0).when(F.col("t") == 1, 1).otherwise(2).alias("grade"))


def acceptable(least: float = 0.5) -> Column:
    """Is a text more likely than ``least`` to reach grade 1?"""
    return F.get("reach", F.lit(0)) >= least


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of each grade, and whether it is selected."""
    docs = table(spark, data_dir, "documents")
    model = train(docs, label_grades(table(spark, data_dir, "labels")), grades=3)
    return graded(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", F.get("reach", F.lit(0)).alias("p_acceptable"),
        F.get("reach", F.lit(1)).alias("p_best"), acceptable().alias("selected"),
    )
