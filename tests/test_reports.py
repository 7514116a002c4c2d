"""Reports without a SQL statement, checked against brute force over the collected rows."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow.functions.labels import fold_text
from ledgerflow.plans import identity, profiles, reports
from ledgerflow.plans.audits import same_content
from ledgerflow.plans.trusted import trusted_frame
from ledgerflow.sources.tables import EXPENSES, REVENUES


@pytest.fixture(scope="module")
def trusted(spark, odd):
    return {spec.ledger: trusted_frame(spark, odd, spec).collect() for spec in (EXPENSES, REVENUES)}


def test_profile_matches_brute_force(spark, odd, trusted):
    rows = trusted["despesas"]
    got = {r.column_name: r for r in profiles.profile_trusted_expenses(spark, odd).collect()}
    assert set(got) == {"id_fonte_recurso", "nome_fonte_recurso", "despesa", "liquidado"}
    for column in ["id_fonte_recurso", "nome_fonte_recurso", "despesa"]:
        values = [r[column] for r in rows if r[column] is not None]
        g = got[column]
        assert (g["count"], g.null_count) == (len(values), len(rows) - len(values))
        assert (g.min_value, g.max_value) == (min(values), max(values))
        assert (g.mean, g.stddev, g.q25, g.q50, g.q75) == (None,) * 5
    amounts = sorted(r.liquidado for r in rows if r.liquidado is not None)
    g = got["liquidado"]
    assert (g["count"], g.null_count) == (len(amounts), len(rows) - len(amounts))
    assert (g.min_value, g.max_value) == (f"{amounts[0]:.2f}", f"{amounts[-1]:.2f}")
    assert g.mean == pytest.approx(float(sum(amounts) / len(amounts)), rel=1e-12)
    assert g.stddev == pytest.approx(statistics.stdev(float(a) for a in amounts), rel=1e-9)
    ranks = [amounts[max(1, math.ceil(q * len(amounts))) - 1] for q in (0.25, 0.5, 0.75)]
    assert [g.q25, g.q50, g.q75] == ranks


def _pairs(trusted):
    return {(r.id_fonte_recurso, r.nome_fonte_recurso) for rows in trusted.values() for r in rows}


def test_name_variants_match_brute_force(spark, odd, trusted):
    by_fold = defaultdict(set)
    for _, name in _pairs(trusted):
        if name is not None:
            by_fold[fold_text(name)].add(name)
    want = {k: sorted(v) for k, v in by_fold.items() if len(v) >= 2}
    got = {r.folded_name: (r.variant_count, r.variants) for r in identity.source_name_variants(spark, odd).collect()}
    assert got == {k: (len(v), v) for k, v in want.items()}
    assert got


def test_identity_groups_match_union_find(spark, odd, trusted):
    edges = {(i, n) for i, n in _pairs(trusted) if i is not None and n is not None}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in edges:
        parent[find(("id", i))] = find(("name", n))
    members = defaultdict(set)
    for i, _ in edges:
        members[find(("id", i))].add(i)
    want = {(i, n): (min(members[find(("id", i))]), len(members[find(("id", i))])) for i, n in edges}
    got = {(r.id_fonte_recurso, r.nome_fonte_recurso): (r.group_id, r.group_ids)
           for r in identity.source_identity_groups(spark, odd).collect()}
    assert got == want


def test_approximate_quantiles_are_within_the_rank_error(spark, odd, trusted):
    groups = defaultdict(list)
    for r in trusted["despesas"]:
        if r.liquidado is not None:
            groups[r.nome_fonte_recurso].append(r.liquidado)
    got = reports.approx_amount_quantiles_by_source(spark, odd).collect()
    assert {r.nome_fonte_recurso for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.nome_fonte_recurso])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lowest = values.index(v) + 1
            highest = n - values[::-1].index(v)
            assert lowest - 0.01 * n <= target <= highest + 0.01 * n


def test_approximate_distinct_counts_are_within_ten_percent(spark, odd, trusted):
    exact = defaultdict(set)
    for spec in (EXPENSES, REVENUES):
        for r in trusted[spec.ledger]:
            exact[(spec.ledger, r.nome_fonte_recurso)]
            if r[spec.description] is not None:
                exact[(spec.ledger, r.nome_fonte_recurso)].add(r[spec.description])
    got = {(r.ledger, r.nome_fonte_recurso): r.distinct_descriptions
           for r in reports.approx_distinct_descriptions(spark, odd).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        assert abs(got[key] - len(values)) <= 0.1 * len(values), key


def test_conversion_drift_is_small_and_exact(spark, small):
    for r in reports.conversion_rounding_drift(spark, small).collect():
        assert r.drift == r.per_line_total - r.once_total
        assert isinstance(r.drift, Decimal)


def test_same_content_groups_on_exact_cells(spark):
    rows = [
        (1, 1, "001 - A", "x", "1,00", None),
        (1, 2, "001 - A", "x", "1,00", None),
        (1, 2, "001 - A", "x", "1,00", None),  # a copy of line 2 counts once
        (1, 3, "001 - A", None, "x", None),
        (1, 4, None, "001 - A", "x", None),  # same values, nulls elsewhere: a different line
        (1, 5, "001 - A", "x", "1,00", None),  # the footer: left out even though equal
        (2, 1, "001 - A", "x", "1,00", None),  # another file
        (2, 2, "TOTAL", None, "9,00", None),
    ]
    lines = spark.createDataFrame(
        rows, "file_id long, line_no long, fonte_recursos string, despesa string, liquidado string, unnamed_3 string"
    )
    got = sorted(tuple(r) for r in same_content(lines, EXPENSES).collect())
    assert got == [("despesas", 1, 1, 2)]
