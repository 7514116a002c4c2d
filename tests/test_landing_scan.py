"""The CSV landing scan on hand-written Latin-1 exports, read whole and in many small splits."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.lines import positioned_raw_lines
from ledgerflow.sources import landing as landing_source
from ledgerflow.sources.landing import (
    LATIN_1,
    LISTING_TASKS,
    UTF_8,
    HeaderMismatchError,
    OpenQuoteError,
    UnregisteredFileError,
    line_quoting,
    read_csv_lines,
    scan_exports,
)
from ledgerflow.sources.tables import EXPENSES

HEADER = "Fonte de Recursos,Despesa,Liquidado,"


def _line(cells) -> str:
    out = []
    for c in cells:
        if c is None:
            out.append("")
        elif any(ch in c for ch in ',"\n'):
            out.append('"' + c.replace('"', '""') + '"')
        else:
            out.append(c)
    return ",".join(out)


def _files():
    """Made-up exports: (object_path, file_id, rows); the last row of each is a footer."""
    small = [
        ("001 - TESOURO", "Diárias de viagem", " 1.234,56 ", None),
        ("001 - TESOURO", 'Material "de consumo", escritório', "10,00", None),
        ("002 - RECEITA PRÓPRIA", "SUBTOTAL PESSOAL", "1.244,56", "sobra"),
        (None, "Soma geral", "2.489,12", None),
    ]
    large = [(f"{i % 7:03d} - FONTE {i % 7}", f"Linha {i} com acentuação ç", f"{i},{i % 100:02d}", None) for i in range(400)]
    large.append(("TOTAL", "TOTAL GERAL", "999.999,99", None))
    single = [("003 - UNICA", "Só rodapé", "1,00", None)]
    return [
        ("landing/despesas/UG000000001/a.csv", 11, small),
        ("landing/despesas/UG000000002/b.csv", 12, large),
        ("landing/despesas/UG000000003/c.csv", 13, single),
    ]


@pytest.fixture(scope="module")
def landing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path, _, rows in _files():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        text = "\r\n".join([HEADER] + [_line(r) for r in rows]) + "\r\n"
        with open(full, "wb") as fh:
            fh.write(text.encode("latin-1"))
    manifest = spark.createDataFrame(
        [(fid, "despesas", path) for path, fid, _ in _files()], "file_id long, ledger string, object_path string"
    )
    return root, manifest


def _expected():
    return sorted((fid, i + 1, *row) for _, fid, rows in _files() for i, row in enumerate(rows))


def _scan(spark, landing, encoding=LATIN_1):
    root, manifest = landing
    return scan_exports(spark, f"{root}/landing/despesas/*/*.csv", root, manifest, EXPENSES, encoding=encoding)


def test_scan_recovers_every_cell_and_position(spark, landing):
    got = sorted(tuple(r) for r in _scan(spark, landing).collect())
    assert got == _expected()


def test_scan_does_not_depend_on_split_size(spark, landing):
    root, _ = landing
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        splits = read_csv_lines(spark, f"{root}/landing/despesas/*/*.csv", LATIN_1).rdd.getNumPartitions()
        assert splits > 10
        got = sorted(tuple(r) for r in _scan(spark, landing).collect())
        footers = positioned_raw_lines(_scan(spark, landing)).select("file_id", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == _expected()
    last = {fid: len(rows) for _, fid, rows in _files()}
    assert all(r.line_no < last[r.file_id] for r in footers)
    assert len(footers) == sum(n - 1 for n in last.values())


def test_rows_are_not_shuffled_to_find_their_file(spark, landing, capsys):
    root, manifest = landing
    with_default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        scan_exports(spark, f"{root}/landing/despesas/*/*.csv", root, manifest, EXPENSES).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_default)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_wrong_charset_shows_replacement_characters(spark, landing):
    got = _scan(spark, landing, encoding=UTF_8)
    damaged = got.where(F.col("despesa").contains("�")).count()
    assert damaged == 2 + 400 + 1
    clean = got.where(F.col("despesa") == "SUBTOTAL PESSOAL").count()
    assert clean == 1


def _write(root: str, path: str, lines: list[str]) -> None:
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("latin-1"))


def test_unexpected_header_is_rejected(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, fid, rows = _files()[0]
    _write(root, path, [HEADER] + [_line(r) for r in rows])
    _write(root, "landing/despesas/UG000000009/z.csv", ["Fonte,Descricao,Valor,", "001 - X,y,1,"])
    manifest = spark.createDataFrame(
        [(fid, "despesas", path), (19, "despesas", "landing/despesas/UG000000009/z.csv")],
        "file_id long, ledger string, object_path string",
    )
    glob = f"{root}/landing/despesas/*/*.csv"
    with pytest.raises(HeaderMismatchError):
        scan_exports(spark, glob, root, manifest, EXPENSES)
    skipped = scan_exports(spark, glob, root, manifest, EXPENSES, on_bad_header="skip")
    assert sorted(tuple(r) for r in skipped.collect()) == sorted((fid, i + 1, *r) for i, r in enumerate(rows))


def test_line_with_extra_cells_fails(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = "landing/despesas/UG000000004/d.csv"
    _write(root, path, [HEADER, "001 - X,y,1,,extra", "001 - X,y,2,"])
    manifest = spark.createDataFrame([(14, "despesas", path)], "file_id long, ledger string, object_path string")
    with pytest.raises(Exception):
        scan_exports(spark, os.path.join(root, path), root, manifest, EXPENSES).collect()


def test_odd_paths_line_breaks_and_unregistered_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = "landing/despesas/UG 12+3/50% é.csv"
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full))
    rows = [("001 - A", "two\nlines", "1,00", None), ("TOTAL", None, "1,00", None)]
    with open(full, "w", encoding="latin-1", newline="") as out:
        out.write("\n".join([HEADER] + [_line(r) for r in rows]))
    manifest = spark.createDataFrame([(7, "despesas", path)], "file_id long, ledger string, object_path string")
    folder = os.path.join(root, "landing/despesas/*/*.csv")
    got = scan_exports(spark, folder, root, manifest, EXPENSES).orderBy("line_no").collect()
    assert [(r.file_id, r.line_no, r.despesa) for r in got] == [(7, 1, "two\nlines"), (7, 2, None)]
    with pytest.raises(UnregisteredFileError, match="1 scanned files"):
        scan_exports(spark, folder, root, manifest.limit(0), EXPENSES)


# Made-up cells that hold line breaks, doubled quotes, commas, blank lines and lines that look like rows.
CELLS = ["plain", "two\nlines", "a\r\nb", 'say ""no""', "1,5\n\n2,5", '\n"', ',\n","', "", None, 'x\n001 - A,b,"1,00",\ny', "é\nü"]


def test_lines_with_a_closing_last_quote_are_not_searched(spark, monkeypatch):
    closed = ['001 - A,b,"1,00",', 'b"', 'a,"b" ,c']
    others = {"a": (False, True), 'a,"b': (True, False), '"': (True, False), '""': (False, True), 'a,"b""': (True, False), 'a,"",': (False, True)}
    lines = spark.createDataFrame([(line,) for line in [*closed, *others]], "line string")
    found = {r.line: (r.opens, r.stays) for r in line_quoting(lines).collect()}
    assert found == {line: (False, False) for line in closed} | others
    # A search that always succeeds shows which lines it is used for.
    monkeypatch.setattr(landing_source, "OPEN_CELL", "")
    searched = {r.line for r in line_quoting(lines).where("opens").collect()}
    assert searched == {line for line in others if '"' in line}


def test_quoted_line_breaks_are_read_in_many_splits(spark):
    rng = random.Random(7)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected, manifest = [], []
    for fid, (end, every, stray) in enumerate([("\n", 1.0, 0), ("\r\n", 0.05, 0), ("\n", 0.3, 1), ("\r\n", 0.0, 0)]):
        path = f"landing/despesas/UG{fid}/e.csv"
        os.makedirs(os.path.dirname(os.path.join(root, path)))
        rows = [(f"{i:03d} - A", rng.choice(CELLS) if rng.random() < every else "b", "1,00", None) for i in range(120)]
        # A quote amid an unquoted cell is an ordinary character.
        lines = [_line(r) for r in rows]
        if stray:
            rows[5::40] = [("001 - A", 'a 12" pipe', "1,00", None)] * len(rows[5::40])
            lines[5::40] = ['001 - A,a 12" pipe,"1,00",'] * len(lines[5::40])
        text = end.join([HEADER, *lines[:60], "", *lines[60:]]) + end * rng.randrange(3)
        with open(os.path.join(root, path), "wb") as out:
            out.write(text.encode("latin-1"))
        manifest.append((fid, "despesas", path))
        expected += [(fid, i + 1, *[c or None for c in row]) for i, row in enumerate(rows)]
    files = spark.createDataFrame(manifest, "file_id long, ledger string, object_path string")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "500", "90"):  # the smallest splits lie within single cells
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = scan_exports(spark, f"{root}/landing/despesas/*/*.csv", root, files, EXPENSES).collect()
            assert sorted(map(tuple, got), key=str) == sorted(expected, key=str), size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_file_cut_off_inside_a_cell_fails(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "landing/despesas/UG1/a.csv", [HEADER, "001 - X,y,1,", '001 - X,"cut off'])
    manifest = spark.createDataFrame([(1, "despesas", "landing/despesas/UG1/a.csv")], "file_id long, ledger string, object_path string")
    with pytest.raises(OpenQuoteError):
        scan_exports(spark, f"{root}/landing/despesas/*/*.csv", root, manifest, EXPENSES)


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(150):
        (tmp_path / f"unit-{i}").mkdir()
        (tmp_path / f"unit-{i}" / "export.csv").write_text("a,b\n")
    before = spark.conf.get(LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "folders of exports")
    lines = read_csv_lines(spark, f"{tmp_path}/*", "ISO-8859-1")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism < 150
    assert spark.conf.get(LISTING_TASKS) == before
    assert lines.count() == 150
