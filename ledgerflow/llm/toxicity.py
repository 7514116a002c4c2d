"""Toxicity of texts from subword embeddings.

A passage of some words is the average of the embeddings of its words' character
n-grams, and a linear softmax on the average tells toxic from civil. Embeddings
and softmax are trained together. As words share n-grams, a misspelt or inflected insult
that was never seen still lies near the known ones. A text is as toxic as its worst passage,
so a few words count in a long text too.

Only whole texts are labelled, so training first finds, in each text, the passage that looks
most toxic: by how unevenly the n-grams are spread over the labels, later by the model itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerflow.llm.staging import fit_on_sample, labelled_sample, table
from ledgerflow.llm.text_arrays import SPACES, TextBytes, slices

BITS = 18
DIMENSIONS = 8
PASSAGE_WORDS = 12
SAMPLE_PER_LABEL = 3_000
GRAMS = (3, 4, 5, 6)


def grams(part: TextBytes) -> np.ndarray:
    """Buckets of the n-grams that start at each byte, one column per length; -1 where there is none.

    An n-gram lies in one word and may take in the space before or after it.
    """
    codes, space = part.bytes.astype(np.uint64), np.cumsum(SPACES[part.bytes])
    out = np.full((len(codes), len(GRAMS)), -1, dtype=np.int32)
    total = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, max(GRAMS) + 1):
        total[: len(codes) - n + 1] = total[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :] + np.uint64(1)
        if n in GRAMS and len(codes) >= n:
            hashed = (total[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
            inner = space[n - 2 : len(codes) - 1] == space[: len(codes) - n + 1]  # no space after the first byte
            out[: len(codes) - n + 1, GRAMS.index(n)] = np.where(inner, hashed.astype(np.int32), -1)
    return out


def passages(part: TextBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first byte and end of overlapping passages that cover all words."""
    start, end = part.word_spans
    firsts = part.first_words
    words = np.diff(firsts)
    count = np.where(words > 0, np.maximum(-(-(words - PASSAGE_WORDS // 2) // (PASSAGE_WORDS // 2)), 1), 0)
    text = np.repeat(np.arange(part.n), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    a = firsts[text] + step * (PASSAGE_WORDS // 2)
    b = np.minimum(a + PASSAGE_WORDS, firsts[text + 1])
    return text, start[a] - 1, end[b - 1]


def passage_means(part: TextBytes, buckets: np.ndarray, values: np.ndarray, spans: tuple) -> np.ndarray:
    """The mean value of the n-grams of each passage."""
    known = np.append(values, 0.0)
    sums = np.r_[0.0, np.cumsum(known[buckets].sum(axis=1))]
    counts = np.r_[0, np.cumsum((buckets >= 0).sum(axis=1))]
    _, first, end = spans
    return (sums[end] - sums[first]) / np.maximum(counts[end] - counts[first], 1)


@dataclass
class ToxicityModel:
    values: np.ndarray  # what each n-gram adds to the toxic side, after the softmax weights
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities; a text without words scores 0."""
        out = np.zeros(len(texts))
        for first, part in slices([t.lower() if t else "" for t in texts]):
            spans = passages(part)
            if len(spans[0]):
                margin = passage_means(part, grams(part), self.values, spans) + self.bias
                chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                np.maximum.at(out, first + spans[0], chance)
        return out


def worst_passages(texts: list[str], values: np.ndarray) -> list[np.ndarray]:
    """The n-grams of the passage of each text with the highest mean value."""
    out = [np.zeros(0, dtype=np.int64)] * len(texts)
    for first, part in slices(texts):
        spans, buckets = passages(part), grams(part)
        order = np.lexsort((passage_means(part, buckets, values, spans), spans[0]))
        text = spans[0][order]
        for i in order[np.flatnonzero(np.r_[text[1:] != text[:-1], True][: len(text)])]:
            own = buckets[spans[1][i] : spans[2][i]].ravel()
            out[first + spans[0][i]] = own[own >= 0].astype(np.int64)
    return out


def spread(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Log odds of each n-gram's texts being toxic, drawn towards 0 for rare ones."""
    counts = np.zeros((2, 1 << BITS))
    for first, part in slices(texts):
        buckets, owner = grams(part), np.searchsorted(part.edges, np.arange(len(part.bytes)), "right") - 1
        cells = np.unique((owner[:, None].clip(0, part.n - 1) * (1 << BITS) + buckets)[buckets >= 0])
        for label in (0, 1):
            own = cells[toxic[first + (cells >> BITS)] == label]
            counts[label] += np.bincount(own & ((1 << BITS) - 1), minlength=1 << BITS)
    n = np.maximum([(toxic == 0).sum(), (toxic == 1).sum()], 1)
    return np.log((counts[1] / n[1] + 5 / n[1]) / (counts[0] / n[0] + 5 / n[0]))


def fit_toxicity(texts: list[str], toxic: np.ndarray, steps: int = 40, rounds: int = 4) -> ToxicityModel:
    """Train embeddings and softmax on the worst passages, choosing these anew in each round."""
    texts = [t.lower() if t else "" for t in texts]
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BITS), -5.0)
    rng = np.random.default_rng(5)
    table_ = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    values, bags, labels = spread(texts, toxic), [], []
    for _ in range(rounds):
        found = worst_passages(texts, values)
        bags += [b for b in found if len(b)]
        labels += [y for b, y in zip(found, toxic) if len(b)]
        target = np.eye(2)[np.array(labels)]
        sizes = np.array([len(b) for b in bags])
        row, firsts = np.repeat(np.arange(len(bags)), sizes), np.cumsum(sizes) - sizes
        used, column = np.unique(np.concatenate(bags), return_inverse=True)
        # Only n-grams that occur change, so the steps work on their rows.
        params = [table_[used], weights, bias]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
        for step in range(1, steps + 1):
            rows, weights, bias = params
            mean = np.add.reduceat(rows[column], firsts, axis=0) / sizes[:, None]
            logits = mean @ weights + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            wrong = (chance - target) / len(bags)
            back = wrong @ weights.T / sizes[:, None]
            on_rows = np.stack(
                [np.bincount(column, back[row, d], minlength=len(used)) for d in range(DIMENSIONS)], axis=1
            )
            gradients = [on_rows + 1e-7 * rows, mean.T @ wrong + 1e-4 * weights, wrong.sum(axis=0)]
            for p, (m, v), g in zip(params, moments, gradients):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        table_[used], weights, bias = params
        values = table_ @ (weights[:, 1] - weights[:, 0])
    return ToxicityModel(values.astype(np.float32), float(bias[1] - bias[0]))


def held_out() -> Column:
    """Is the document kept for testing? A third is, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """A model fitted on at most ``per_label`` toxic and as many civil documents that aren't held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labelled_sample(docs, known, F.col("toxic"), per_label, 2)
    return fit_on_sample(sample, lambda x: fit_toxicity(x["text"].tolist(), x["stratum"].to_numpy(dtype=np.int64)))


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, computed from ``text`` alone.

    Null and empty texts score 0. Every row gives a row, repeated ones too; a column ``score`` is replaced
    and other ones stay.
    """

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and whether it is called toxic, at 0.7 or more."""
    docs = table(spark, data_dir, "documents")
    model = train(docs, table(spark, data_dir, "labels"))
    return toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
