"""Whole CSV exports held as bytes: quoting, record ends and rejected files."""

from __future__ import annotations

from ledgerflow.sources.csv_content import export_lines, parse_exports
from ledgerflow.sources.tables import EXPENSES, REVENUES

E = "Fonte de Recursos,Despesa,Liquidado,"
R = "Fonte de Recursos,Receita,Arrecadado"

# Made-up exports, some broken on purpose for the test.
FILES = [
    (1, "despesas", f'{E}\r\n001 - A,"Obras, ""fase\n2""","1,00",\r\n\r\n,say "hi",, x\n""\nlast,,,'),
    (2, "receitas", f'{R}\n002 - B\xc7,Taxa,2\n'),
    (3, "receitas", f'{R}\n002 - B,"never closed,2\n003,x,1\n'),
    (4, "receitas", f"{R}\n002 - B,Taxa,2,\n"),
    (5, "receitas", f"{E}\n002 - B,Taxa,2\n"),
    (6, "outros", f"{R}\n002 - B,Taxa,2\n"),
    (7, "receitas", ""),
    (8, None, None),
    (9, "receitas", '"Fonte de Recursos","Receita",Arrecadado\n'),
]


def test_cells_and_reasons(spark):
    rows = [(i, ledger, None if text is None else bytearray(text.encode("latin-1"))) for i, ledger, text in FILES]
    parsed = parse_exports(spark.createDataFrame(rows, "file_id long, ledger string, content binary"))
    reasons = {r.file_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "broken_quotes", 4: "extra_cells", 5: "wrong_header",
                       6: "unknown_ledger", 7: "wrong_header", 8: "unknown_ledger", 9: None}
    assert sorted(tuple(r) for r in export_lines(parsed, EXPENSES).collect()) == [
        (1, 1, "001 - A", 'Obras, "fase\n2"', "1,00", None),
        (1, 2, None, 'say "hi"', None, " x"),
        (1, 3, None, None, None, None),
        (1, 4, "last", None, None, None),
    ]
    assert [tuple(r) for r in export_lines(parsed, REVENUES).collect()] == [(2, 1, "002 - B\xc7", "Taxa", "2")]
