"""Physical plans of the core jobs: native expressions only, pruned scans, narrow shuffles, partial top-k."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from ledgerflow.operators.lines import distinct_line_counts, positioned_raw_lines, split_repeated
from ledgerflow.plans import audits, cube, refined, reports, trusted
from ledgerflow.plans.incremental import files_in_window, not_stored
from ledgerflow.sources.landing import scan_exports
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import EXPENSES, EXPORT_FILES, REVENUES, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


CORE_JOBS = {
    "trusted_expenses": lambda s, d: trusted.trusted_frame(s, d, EXPENSES),
    "trusted_revenues": lambda s, d: trusted.trusted_frame(s, d, REVENUES),
    "consolidated": lambda s, d: refined.consolidated_frame(s, d),
    "top_revenue_sources": reports.top_revenue_sources,
    "mean_expense_by_source": reports.mean_expense_by_source,
    "source_line_counts": reports.source_line_counts,
    "footer_control_totals": audits.footer_control_totals,
    "export_file_summary": audits.export_file_summary,
}


@pytest.mark.parametrize("name", sorted(CORE_JOBS))
def test_core_jobs_evaluate_no_python(spark, small, name):
    text = plan_text(CORE_JOBS[name](spark, small))
    assert not [node for node in PYTHON_NODES if node in text]


def _read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_consolidation_reads_only_the_columns_it_uses(spark, small):
    schemas = _read_schemas(plan_text(refined.consolidated_frame(spark, small)))
    assert schemas
    assert not [s for s in schemas if "unnamed_3" in s]


def test_copy_collapse_ships_no_descriptions_for_totals(spark, small):
    text = plan_text(refined.consolidated_frame(spark, small))
    collapses = re.findall(r"Keys \[2\]: \[file_id#\d+L, line_no#\d+L\]\nFunctions \[\d+\]: \[([^\n]*)\]", text)
    assert collapses
    assert not [c for c in collapses if "despesa" in c or "receita" in c]


def test_rankings_use_a_partial_top_k(spark, small):
    text = plan_text(reports.top_expense_sources(spark, small))
    assert "TakeOrderedAndProject" in text


def test_landing_filters_reach_the_scan(spark, small):
    utc = dt.timezone.utc
    window = files_in_window(
        read_table(spark, small, EXPORT_FILES), EXPENSES, dt.datetime(2023, 1, 1, tzinfo=utc), dt.datetime(2023, 2, 1, tzinfo=utc)
    )
    text = plan_text(window)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)
    assert pushed and "uploaded_at" in pushed[0] and "ledger" in pushed[0]


def test_csv_rows_join_their_split_not_their_file(spark, tmp_path):
    path = tmp_path / "landing" / "despesas" / "UG1" / "a.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes("Fonte de Recursos,Despesa,Liquidado,\r\n001 - X,y,1,\r\n001 - X,z,2,\r\n".encode("latin-1"))
    manifest = spark.createDataFrame(
        [(1, "despesas", "landing/despesas/UG1/a.csv")], "file_id long, ledger string, object_path string"
    )
    text = plan_text(scan_exports(spark, str(path), str(tmp_path), manifest, EXPENSES))
    keys = [k.split(", ") for k in re.findall(r"Left keys \[\d+\]: \[([^\]]*)\]", text)]
    names = [[re.sub(r"#\d+L?$", "", k) for k in ks] for ks in keys]
    # The small tables joined on paths are checkpointed, so rows only meet the per-split offsets on (file, split).
    assert names and all(ks == ["file_path", "block_start"] for ks in names)


def test_top_lines_compute_their_input_once(spark, small):
    # The candidates are checkpointed, so neither ranking them nor joining the ranks reads the ledger again.
    assert "Scan parquet" not in plan_text(reports.top_expense_lines(spark, small))


def test_row_counts_read_each_ledger_twice(spark, small):
    # Once for the lines' flags and once, two columns only, for each file's last line.
    text = plan_text(audits.layer_row_counts(spark, small))
    assert len(re.findall(r"\) Scan parquet", text)) == 4


def test_cube_does_not_repeat_its_rows_for_every_level_before_a_shuffle(spark, small):
    lines = trusted.trusted_frame(spark, small, EXPENSES, keep_position=True)
    text = plan_text(cube.ledger_cube(lines, read_table(spark, small, EXPORT_FILES), EXPENSES))
    assert "Expand" not in text


def test_only_lines_of_files_with_copies_are_collapsed(spark):
    rows = [(1, 1, "a"), (1, 65, "b"), (1, 129, "c"), (2, 1, "d"), (2, 1, "d"), (2, 2, "e"), (2, None, "f"), (None, 1, "g"), (None, 1, "g")]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, text string")
    once, repeated = split_repeated(lines)
    assert "hashpartitioning" not in plan_text(once)
    assert sorted(r.text for r in once.collect()) == ["a", "b"]
    assert sorted(r.text for r in repeated.collect()) == ["d", "d", "f", "g", "g"]
    assert sorted(r.text for r in positioned_raw_lines(lines).collect()) == ["a", "b", "d", "f", "g"]


def test_lines_are_counted_without_a_shuffle_of_their_keys(spark):
    rows = [(1, 1), (1, 1), (1, 64), (1, 65), (2, 7), (2, None), (2, None), (None, 3), (None, 3)]
    counts = distinct_line_counts(spark.createDataFrame(rows, "file_id long, line_no long"))
    assert {r.file_id: r.lines for r in counts.collect()} == {1: 3, 2: 2, None: 1}
    assert not re.search(r"hashpartitioning\(file_id#\d+L, line_no", plan_text(counts))


def test_only_lines_of_stored_files_are_compared_with_the_stored_ones(spark):
    schema = "file_id long, line_no long, text string"
    stored = spark.createDataFrame([(1, 1, "a"), (3, 1, "b")], schema)
    new = spark.createDataFrame([(2, 1, "c"), (2, 2, "d"), (None, 1, "e")], schema)
    added = not_stored(new, stored, new)
    assert "hashpartitioning" not in plan_text(added)
    assert sorted(r.text for r in added.collect()) == ["c", "d", "e"]
    mixed = new.unionByName(spark.createDataFrame([(1, 1, "a"), (1, 2, "f")], schema))
    assert sorted(r.text for r in not_stored(mixed, stored, mixed).collect()) == ["c", "d", "e", "f"]


def test_partitioned_snapshots_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    rows = spark.range(10).selectExpr("id", "id % 2 AS part")
    writer = type(rows.write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: (seen.append(spark.conf.get(setting)), write(self, path))[1])
    before = spark.conf.get(setting)
    path = LayerStore(spark, str(tmp_path)).overwrite_partitioned(rows, "trusted", "numbers", "part")
    assert int(seen[0]) >= 2 and spark.conf.get(setting) == before
    assert {(r.id, r.part) for r in spark.read.parquet(path).collect()} == {(i, i % 2) for i in range(10)}
