"""Exact nearest vectors by inner product, with candidates ruled out by distances to pivots.

Adding one component makes all candidates equally long, so that a larger inner product is
the same as a smaller distance. The distances from every vector to many pivots are computed
beforehand. By the triangle inequality, the largest difference between a query's and a
candidate's distances to a pivot bounds their own distance from below. Candidates are scored
in the order of that bound, and a query is done when the bound of the next one cannot beat
its k-th best score: the answer is exact.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one
group; only the k best of each block leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table

PIVOTS = 32
BLOCK_QUERIES = 2_048
BLOCK_VECTORS = 8_192
STEP = 256
NO_ID = 2**63 - 1


def pivot_distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of the lengthened vectors to the pivots, whose own extra component is 0."""
    squares = (vectors**2).sum(axis=1) + extra**2
    apart = squares[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(apart, 0))


def best_scores(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, pivots: int = PIVOTS
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the positions and inner products of its k best vectors, ties to smaller ids.

    ``own`` is the position of the query itself among the vectors, or -1. Unused places hold -1.
    """
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    centres = vectors[np.linspace(0, len(vectors) - 1, min(pivots, len(vectors))).astype(int)]
    to_vectors = pivot_distances(vectors, np.sqrt(longest - squares), centres)
    to_queries = pivot_distances(queries, np.zeros(len(queries)), centres)
    query_squares = (queries**2).sum(axis=1)
    # Rounding errors of the distances are far below this part of their squares.
    slack = 1e-6 * (longest + query_squares.max() + 1)
    position, score = np.full((len(queries), k), -1), np.zeros((len(queries), k))
    for first in range(0, len(queries), 256):
        part = np.arange(first, min(first + 256, len(queries)))
        bound = np.zeros((len(part), len(vectors)), dtype=np.float32)
        for p in range(len(centres)):
            away = np.abs(to_queries[part, p, None].astype(np.float32) - to_vectors[:, p].astype(np.float32))
            np.maximum(bound, away, out=bound)
        most = (query_squares[part, None] + longest - np.square(bound * (1 - 1e-6), dtype=np.float64)) / 2 + slack
        here = own[part] >= 0
        most[np.flatnonzero(here), own[part][here]] = -np.inf
        order = np.argsort(-most, axis=1)
        most = np.take_along_axis(most, order, axis=1)
        found_at = np.full((len(part), k), -1)
        found = np.full((len(part), k), -np.inf)
        active = np.arange(len(part))
        for at in range(0, len(vectors), STEP):
            active = active[(most[active, at] >= found[active, -1]) & (most[active, at] > -np.inf)]
            if not len(active):
                break
            near = order[active, at : at + STEP]
            scores = np.einsum("qd,qnd->qn", queries[part[active]], vectors[near])
            scores[most[active, at : at + STEP] == -np.inf] = -np.inf
            near = np.concatenate([found_at[active], near], axis=1)
            scores = np.concatenate([found[active], scores], axis=1)
            best = np.lexsort((ids[near], -scores), axis=1)[:, :k]
            found_at[active] = np.take_along_axis(near, best, axis=1)
            found[active] = np.take_along_axis(scores, best, axis=1)
        position[part], score[part] = np.where(found > -np.inf, found_at, -1), found
    return position, score


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row, exactly.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` marks the queries,
    which are candidates for each other but not for themselves. Returns ``query_id, rank, vec_id,
    score``, ties to the smaller id, then missing ids. Rows that repeat an id are vectors of their
    own. Null vectors and those with null components take no part; shorter vectors count as filled up
    with zeros. With fewer than ``k`` candidates all are returned.
    """
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    rows = staged(
        whole.select(
            F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "vectors",
    )
    sizes = rows.agg(F.count("*").alias("n"), F.count(F.when(F.col("asks"), 1)).alias("asks"), F.max(F.size("vector")).alias("width")).first()
    blocks, query_blocks = max(1, -(-sizes.n // BLOCK_VECTORS)), max(1, -(-sizes.asks // BLOCK_QUERIES))
    width = sizes.width or 0

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), max(width, 1)))
        for i, x in enumerate(column):
            out[i, : len(x)] = x
        return out

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asking, held = group[group["as_query"]], group[~group["as_query"]].sort_values("row")
        if not len(asking) or not len(held):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_row", "query_id", "vec_id", "score")})
        ids, place = held["vec_id"].to_numpy(), np.searchsorted(held["row"], asking["row"])
        own = np.where(held["row"].to_numpy()[np.minimum(place, len(held) - 1)] == asking["row"], place, -1)
        position, score = best_scores(matrix(asking["vector"]), matrix(held["vector"]), ids, own, k)
        query, rank = np.nonzero(position >= 0)
        return pd.DataFrame(
            {
                "query_row": asking["row"].to_numpy()[query], "query_id": asking["vec_id"].to_numpy()[query],
                "vec_id": ids[position[query, rank]], "score": score[query, rank].astype("int64"),
            }
        )

    # A block of queries meets every block of vectors once.
    def all_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = rows.select(
        "row", "vec_id", "vector", F.lit(False).alias("as_query"), F.pmod("row", F.lit(blocks)).cast("int").alias("block"),
        all_blocks(query_blocks).alias("query_block"),
    )
    asking = rows.where("asks").select(
        "row", "vec_id", "vector", F.lit(True).alias("as_query"), all_blocks(blocks).alias("block"),
        F.pmod(F.xxhash64("row"), F.lit(query_blocks)).cast("int").alias("query_block"),
    )
    found = held.unionByName(asking).groupBy("block", "query_block").applyInPandas(
        search, "query_row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding its 20 best matches by inner product, in steps of 1/64."""
    rows = table(spark, data_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_k(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0, k=20)
