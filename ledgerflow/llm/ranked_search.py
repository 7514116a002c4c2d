"""Ranked lexical search: the best documents for each item of a query set, with exact integer scores.

Many documents look the same to a query set: once reduced to the items' vocabulary, copies, short texts
and texts off the subject have equal term counts. So documents are restricted to that vocabulary and
grouped by a hash of their term counts and length factor; the counts themselves are compared too, so a
hash collision can't join two classes. Each class is scored once, and its documents take its place in
the ranking in ascending order of their ids.

Items are searched in blocks of a bounded number of terms, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table

#: Terms of all items of a block, repeats in several items counted; a longer item is a block of its own.
BLOCK_TERMS = 200_000
SCORE_CELLS = 2_000_000
#: Of the ASCII bytes, letters and digits belong to terms, letters as small ones; bytes of other characters all do.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(128)) + bytes(range(128, 256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters, in UTF-8; only A to Z become small letters."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``, one row for each different term of an item."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, t) for i, text in zip(batch["item_id"], batch["text"]) for t in dict.fromkeys(terms(text))]
            yield pd.DataFrame(rows, columns=["item_id", "term"]).astype({"item_id": "Int64"})

    known = items.select("item_id", "text").where("text is not null")
    return known.mapInPandas(split, "item_id long, term binary").distinct()


class ItemBlock:
    """The items of a block: their vocabulary, and for each term the items that hold it."""

    def __init__(self, rows: list):
        self.items = list(dict.fromkeys(r.item_id for r in rows))
        item = {x: i for i, x in enumerate(self.items)}
        self.terms: dict[bytes, int] = {}
        pairs = sorted((self.terms.setdefault(bytes(r.term), len(self.terms)), item[r.item_id]) for r in rows)
        self.holders = np.array([i for _, i in pairs], dtype=np.int64)
        self.firsts = np.searchsorted([t for t, _ in pairs], np.arange(len(self.terms) + 1))


def restricted_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, bag`` of each document with a term.

    ``n`` is its number of terms; ``bag`` holds the numbers of its terms in the vocabulary in
    ascending order, then how often each occurs, as unsigned 32-bit integers.
    """

    def restrict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text)
                if found:
                    counts = Counter(found)
                    own = sorted((vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys())
                    rows.append((doc_id, len(found), np.array(own, dtype="<u4").reshape(-1, 2).T.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "bag"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").where("text is not null").mapInPandas(restrict, "doc_id long, n long, bag binary")


def open_bags(bags: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, term and count of every entry of the bags."""
    counts = [np.frombuffer(b, dtype="<u4").reshape(2, -1) for b in bags]
    joined = np.concatenate(counts, axis=1).astype(np.int64) if counts else np.zeros((2, 0), dtype=np.int64)
    return np.repeat(np.arange(len(counts)), [c.shape[1] for c in counts]), joined[0], joined[1]


def document_frequencies(restricted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(open_bags(batch["bag"])[1], minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(total), "df": total[total > 0]})

    out = np.zeros(size, dtype=np.int64)
    for row in restricted.select("bag").mapInPandas(count, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row.term] = row.df
    return out


def classes(restricted: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``m, bag, members`` of each class of documents that score alike; members are its k least ids.

    Only these can be among the k best of an item. Each task passes on k documents of a class at most,
    so a class may hold any share of the documents.
    """
    m = (F.lit(10) + F.expr(f"(90L * n * {n_docs}L) div {max(n_terms, 1)}L")).cast("long")
    rows = restricted.where((F.length("bag") > 0) & F.col("doc_id").isNotNull()).select("doc_id", m.alias("m"), "bag")
    rows = rows.withColumn("class", F.xxhash64("m", "bag"))
    own = Window.partitionBy("class", "m", "bag").orderBy("doc_id")
    least = rows.withColumn("place", F.row_number().over(own)).where(F.col("place") <= k)
    return least.groupBy("class", "m", "bag").agg(
        F.sort_array(F.collect_list(F.struct("place", "doc_id"))).alias("members")
    ).select("m", "bag", F.col("members.doc_id").alias("members"), F.get("members.doc_id", F.lit(0)).alias("first"))


def scored_classes(found: DataFrame, block: ItemBlock, weights: np.ndarray, k: int) -> DataFrame:
    """``item, score, members``: of each batch of classes the k best for every item, by score and first id."""
    cells = SCORE_CELLS

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = len(block.items)
        step = max(1, cells // width)
        for batch in batches:
            batch = batch.sort_values("first", ignore_index=True)
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                row, term, tf = open_bags(part["bag"])
                gain = weights[term] * ((1_000_000_000 * tf) // (1_000 * tf + 8 * part["m"].to_numpy()[row]))
                total = np.zeros(len(part) * width, dtype=np.int64)
                holders = block.firsts[term + 1] - block.firsts[term]
                # A slice of entries at a time: each stands once for every item that holds its term.
                ends = np.cumsum(holders)
                for lo in range(0, int(ends[-1]) if len(ends) else 0, cells):
                    a, b = np.searchsorted(ends, [lo, lo + cells], "right")
                    span = slice(a, b)
                    n = holders[span]
                    first = np.repeat(block.firsts[term[span]] - np.cumsum(n) + n, n)
                    cell = np.repeat(row[span] * width, n) + block.holders[first + np.arange(n.sum())]
                    np.add.at(total, cell, np.repeat(gain[span], n))
                total = total.reshape(len(part), width)
                best = np.argsort(-total, axis=0, kind="stable")[:k]
                rows, items = best.ravel(), np.tile(np.arange(width), len(best))
                scores = total[rows, items]
                hit = scores > 0
                yield pd.DataFrame(
                    {"item": items[hit], "score": scores[hit], "members": part["members"].to_numpy()[rows[hit]]}
                )

    return found.mapInPandas(score, "item int, score long, members array<bigint>")


def best_documents(scored: DataFrame, k: int) -> DataFrame:
    """``item, rank, doc_id, score``: the k best documents, from at most k classes of each item."""
    by_first = Window.partitionBy("item").orderBy(F.desc("score"), F.get("members", F.lit(0)))
    top = scored.withColumn("place", F.row_number().over(by_first)).where(F.col("place") <= k)
    by_id = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = top.select("item", "score", F.explode("members").alias("doc_id")).withColumn("rank", F.row_number().over(by_id))
    return ranked.where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def search_block(docs: DataFrame, block: ItemBlock, k: int) -> DataFrame:
    restricted = staged(restricted_documents(docs, block.terms), "restricted-documents")
    size = restricted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = document_frequencies(restricted, len(block.terms))
    weights = np.array([math.floor(1000 * math.log((2 * size.docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    found = classes(restricted, size.docs, size.terms, k)
    # The numbers of a block's items back to their ids; the block's size bounds the list.
    ids = F.lit(block.items) if len(block.items) > 1 else F.array(F.lit(block.items[0]))
    best = best_documents(scored_classes(found, block, weights, k), k)
    return best.select(F.get(ids, F.col("item")).alias("item_id"), "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of ``docs`` (``doc_id, text``) that match each item (``item_id, text``) best.

    Returns ``item_id, rank, doc_id, score``, ranks from 1, equal scores by ascending ``doc_id``. With N
    documents that have terms, L terms in all of them and df documents holding a term, the term weighs
    floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has the length factor m = 10 + 90 n N div L,
    and scores weight * (1000000000 tf div (1000 tf + 8 m)) for each different term of the item that it
    holds tf times.

    Only scores above 0 count, so an item may get fewer than k documents or none; null and empty texts have
    no terms. Rows with one ``item_id`` are one item with the terms of all of them, and rows without one are
    left out. Rows with one ``doc_id`` are documents of their own; those without one count in N, L and df but
    aren't listed. Other columns are ignored.
    """
    wanted = staged(item_terms(items.where("item_id is not null")), "item-terms")
    blocks = max(1, -(-wanted.count() // BLOCK_TERMS))
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        if rows:
            out = out.unionByName(search_block(docs, ItemBlock(rows), k))
    return out


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, which shows where benchmark text leaked into the corpus."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
