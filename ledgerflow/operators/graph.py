"""Connected components of an undirected graph given as an edge DataFrame.

Every round rewires the graph towards stars around the least node of each
component: first every node's larger neighbours are linked to its least
neighbour, then every node and its smaller neighbours are. Distances shrink by
a factor each round, so a chain of n nodes settles in about log(n) rounds, and
the number of edges never grows. A node with very many neighbours is never
gathered in one task: each half round is an aggregation that combines before it
shuffles and a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one comparable type; edges with
    a null end are left out, and a node linked only to itself is its own
    component. Returns ``node, component``, one row per node.
    """
    given = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
    given = given.checkpoint(eager=True)
    current = given.where(F.col("src") != F.col("dst"))
    seen = None
    while True:
        current = _link_smaller(_link_larger(current)).checkpoint(eager=True)
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    nodes = given.select(F.col("src").alias("node")).union(given.select("dst")).distinct()
    return nodes.join(current.toDF("node", "least"), "node", "left").select(
        "node", F.coalesce("least", "node").alias("component")
    )


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("least"))
    return both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), "least").toDF(
        "src", "dst"
    ).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of those neighbours."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("least"))
    moved = down.join(least, "src").where(F.col("dst") != F.col("least")).select("dst", "least")
    return moved.union(least.select("src", "least")).toDF("src", "dst").distinct()
