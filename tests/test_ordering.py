"""Global order operators against brute force, on inputs spread over several partitions."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from ledgerflow.plans.audits import head_lines, tail_lines
from ledgerflow.plans.reports import multi_sort


def _values(seed: int, n: int):
    rng = random.Random(seed)
    # Few distinct values, so ties are common; some nulls.
    return [(i, None if rng.random() < 0.1 else Decimal(rng.randint(-20, 20)) / 4) for i in range(n)]


def _brute_dense_rank(values, descending: bool, nulls_first: bool):
    distinct = {v for v in values}
    non_null = sorted((v for v in distinct if v is not None), reverse=descending)
    order = ([None] if nulls_first and None in distinct else []) + non_null
    if not nulls_first and None in distinct:
        order.append(None)
    return {v: i + 1 for i, v in enumerate(order)}


@pytest.fixture(scope="module")
def measures(spark):
    rows = _values(7, 300)
    return rows, spark.createDataFrame(rows, "id long, m decimal(10,2)").repartition(5)


FRACTIONS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.fixture(scope="module")
def spread(spark):
    rng = random.Random(3)
    values = [rng.choice([None, *range(-5, 40)]) for _ in range(501)] + [rng.randint(-10**6, 10**6) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    present = sorted(v for v in values if v is not None)
    return df, [present[max(1, math.ceil(q * len(present))) - 1] for q in FRACTIONS]


def test_multi_sort_puts_nulls_first_descending(spark):
    rows = [("1", "A", Decimal("10.00"), Decimal("5.00")), ("2", "B", None, Decimal("1.00")),
            ("3", "C", Decimal("10.00"), None), ("4", "D", Decimal("10.00"), Decimal("7.00")),
            ("5", "E", Decimal("-1.00"), Decimal("0.00"))]
    df = spark.createDataFrame(
        rows, "id_fonte_recurso string, nome_fonte_recurso string, total_liquidado decimal(28,2), total_arrecadado decimal(28,2)"
    )
    got = [(r.position, r.id_fonte_recurso) for r in multi_sort(df).collect()]
    assert got == [(1, "2"), (2, "3"), (3, "4"), (4, "1"), (5, "5")]


def test_head_and_tail_follow_file_order(spark):
    rows = [(f, n, f"{f}-{n}") for f in (3, 1, 2) for n in range(1, 6)] + [(1, 2, "1-2")]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, cell string").repartition(4)
    head = [(r.file_id, r.line_no) for r in head_lines(lines, 7).collect()]
    assert head == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1), (2, 2)]
    tail = sorted((r.file_id, r.line_no) for r in tail_lines(lines, 2).collect())
    assert tail == [(1, 4), (1, 5), (2, 4), (2, 5), (3, 4), (3, 5)]
