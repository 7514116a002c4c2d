"""Connected components against a plain union-find, on chains, stars and odd edges."""

from __future__ import annotations

import random

from ledgerflow.operators.graph import connected_components


def _expected(edges):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _labels(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_in_random_order(spark):
    names = list(range(300))
    random.Random(7).shuffle(names)
    edges = list(zip(names, names[1:]))
    assert set(_labels(spark, edges).values()) == {0}


def test_random_graph_star_and_loops(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [(500, n) for n in range(501, 560)] + [(900, 900), (501, 500), (501, 500)]
    assert _labels(spark, edges) == _expected(edges)


def test_null_ends_and_no_edges(spark):
    assert _labels(spark, [(None, 1), (2, None), (3, 4)]) == {3: 3, 4: 3}
    assert _labels(spark, []) == {}
