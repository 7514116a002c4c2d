"""End to end on two small hand-written exports: scan, raw, trusted, consolidation, rankings and means."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerflow.operators.lines import KEY
from ledgerflow.plans.raw import raw_rows
from ledgerflow.plans.refined import consolidate
from ledgerflow.plans.reports import collapse_by_name, mean_by_source, ranked_sources, with_margin
from ledgerflow.plans.trusted import clean_ledger, trusted_rows
from ledgerflow.sources.landing import scan_exports
from ledgerflow.sources.tables import EXPENSES, REVENUES

RATE = Decimal("5.1945")
LOAD_TS = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)

# Made-up exports covering accents, padding, a separator inside a name, a label without separator,
# a blank amount, a blank description, one-sided sources, two codes sharing a name and rank ties.
EXPENSE_CSV = """Fonte de Recursos,Despesa,Liquidado,
001 - TESOURO,SALÁRIOS," 1.234,56 ",
001 - TESOURO,MANUTENÇÃO,"1.000",
001 - TESOURO,SUBTOTAL PESSOAL,"2.234,56",
002 - FUNDO - INTRA,Total de diárias,"10,00",
003 - CONVÊNIOS,OBRAS,"200,00",
043 - CONVÊNIOS,ESTORNO,"-50,00",
004 - SÓ DESPESA,ALUGUEL,"70,00",
005 - SEM VALOR,PENDENTE,,
SEM CÓDIGO,AVULSA,"5,00",
001 - TESOURO,,"9,99",
,Soma geral,"2.479,55",
"""

REVENUE_CSV = """Fonte de Recursos,Receita,Arrecadado
001 - TESOURO,ICMS,"3.000,00"
001 - TESOURO,IPVA,"0,01"
002 - FUNDO - INTRA,TAXAS,"300,00"
003 - CONVÊNIOS,REPASSE,"300,00"
005 - SEM VALOR,DOAÇÃO,"20,00"
099 - SÓ RECEITA,DEPÓSITOS,"0,00"
SEM CÓDIGO,AVULSA,"5,00"
,TOTAL,"3.625,01"
"""


def D(text):
    return None if text is None else Decimal(text)


@pytest.fixture(scope="module")
def ledgers(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {EXPENSES.ledger: "landing/despesas/UG1/despesas.csv", REVENUES.ledger: "landing/receitas/UG1/receitas.csv"}
    for (ledger, path), text in zip(paths.items(), [EXPENSE_CSV, REVENUE_CSV]):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full))
        with open(full, "wb") as fh:
            fh.write(text.replace("\n", "\r\n").encode("latin-1"))
    manifest = spark.createDataFrame(
        [(1, EXPENSES.ledger, paths[EXPENSES.ledger]), (2, REVENUES.ledger, paths[REVENUES.ledger])],
        "file_id long, ledger string, object_path string",
    )
    out = {}
    for spec in (EXPENSES, REVENUES):
        lines = scan_exports(spark, os.path.join(root, paths[spec.ledger]), root, manifest, spec)
        raw = raw_rows(lines, spec, LOAD_TS, keep_position=True)
        out[spec.ledger] = (raw, trusted_rows(clean_ledger(raw, spec, RATE), spec, keep_position=True))
    return out


def test_layer_sizes(ledgers):
    assert [ledgers[s.ledger][0].count() for s in (EXPENSES, REVENUES)] == [10, 7]
    assert [ledgers[s.ledger][1].count() for s in (EXPENSES, REVENUES)] == [8, 7]


def test_trusted_amounts_in_file_order(ledgers):
    expenses = [r.liquidado for r in ledgers["despesas"][1].orderBy(*KEY).collect()]
    revenues = [r.arrecadado for r in ledgers["receitas"][1].orderBy(*KEY).collect()]
    assert expenses == [D(x) for x in ["6412.92", "5194.50", "51.95", "1038.90", "-259.73", "363.62", None, "25.97"]]
    assert revenues == [D(x) for x in ["15583.50", "0.05", "1558.35", "1558.35", "103.89", "0.00", "25.97"]]


@pytest.fixture(scope="module")
def consolidated(ledgers):
    return consolidate(ledgers["despesas"][1], ledgers["receitas"][1])


def test_consolidation(consolidated):
    got = sorted(tuple(r) for r in consolidated.collect())
    assert got == sorted([
        ("001", "TESOURO", D("11607.42"), D("15583.55")),
        ("003", "CONVÊNIOS", D("1038.90"), D("1558.35")),
        ("002", "FUNDO - INTRA", D("51.95"), D("1558.35")),
        ("043", "CONVÊNIOS", D("-259.73"), D("1558.35")),
        ("005", "SEM VALOR", None, D("103.89")),
    ])


def test_collapse_by_name_counts_shared_revenue_once(consolidated):
    got = {r.nome_fonte_recurso: (r.total_liquidado, r.total_arrecadado, r.margem_bruta)
           for r in with_margin(collapse_by_name(consolidated)).collect()}
    assert got == {
        "TESOURO": (D("11607.42"), D("15583.55"), D("3976.13")),
        "CONVÊNIOS": (D("779.17"), D("1558.35"), D("779.18")),
        "FUNDO - INTRA": (D("51.95"), D("1558.35"), D("1506.40")),
        "SEM VALOR": (None, D("103.89"), None),
    }


# Dense rank of each name in the six rankings: revenue, expense and margin, each descending then ascending.
RANKS = {
    "TESOURO": (1, 1, 1, 3, 4, 4),
    "CONVÊNIOS": (2, 2, 3, 2, 3, 2),
    "FUNDO - INTRA": (2, 3, 2, 2, 2, 3),
    "SEM VALOR": (3, 4, 4, 1, 1, 1),
}


@pytest.mark.parametrize("k", [1, 2, 3])
@pytest.mark.parametrize(
    "position, measure, descending",
    [(0, "total_arrecadado", True), (1, "total_liquidado", True), (2, "margem_bruta", True),
     (3, "total_arrecadado", False), (4, "total_liquidado", False), (5, "margem_bruta", False)],
)
def test_rankings_keep_ties(consolidated, k, position, measure, descending):
    got = [r.nome_fonte_recurso for r in ranked_sources(consolidated, measure, k, descending).collect()]
    want = sorted((name for name, ranks in RANKS.items() if ranks[position] <= k), key=lambda n: (RANKS[n][position], n))
    assert got == want


def test_means_per_name(ledgers):
    revenue = {r.nome_fonte_recurso: r.media_arrecadacao for r in mean_by_source(ledgers["receitas"][1], REVENUES).collect()}
    expense = {r.nome_fonte_recurso: r.media_liquidacao for r in mean_by_source(ledgers["despesas"][1], EXPENSES).collect()}
    assert revenue == {"TESOURO": D("7791.78"), "CONVÊNIOS": D("1558.35"), "FUNDO - INTRA": D("1558.35"),
                       "SEM VALOR": D("103.89"), None: D("25.97"), "SÓ RECEITA": D("0.00")}
    assert expense == {"TESOURO": D("5803.71"), "CONVÊNIOS": D("389.59"), "FUNDO - INTRA": D("51.95"),
                       "SEM VALOR": None, None: D("25.97"), "SÓ DESPESA": D("363.62")}


def test_mean_rounds_the_exact_quotient(spark):
    rows = [(i, "X", Decimal("0.01")) for i in range(10_000)] + [(10_000 + i, "X", Decimal("0.00")) for i in range(10_001)]
    df = spark.createDataFrame(rows, "line_no long, nome_fonte_recurso string, arrecadado decimal(18,2)")
    assert mean_by_source(df, REVENUES).first().media_arrecadacao == Decimal("0.00")
