"""The Structured Streaming jobs on small landed files written by the test, one export file per Parquet file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerflow.plans.raw import read_raw
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import EXPENSES
from ledgerflow.streaming.ledger_streams import (
    lines_schema,
    running_totals,
    start_raw_load,
    start_source_totals,
    start_volume_windows,
)
from tests.test_plans import plan_text

UTC = dt.timezone.utc

# Made-up export lines: (file_id, line_no, label, description, amount, fourth column); the last line of each file is its footer.
FILES = {
    1: [(1, 1, "001 - TESOURO", "Diárias", "1.000,00", None), (1, 2, "001 - TESOURO", "Material", "10,00", None),
        (1, 2, "001 - TESOURO", "Material", "10,00", None), (1, 3, None, "Soma geral", "1.010,00", None)],
    2: [(2, 1, "002 - FUNDO", "Obras", "200,00", None), (2, 2, "002 - FUNDO", "SUBTOTAL", "200,00", None),
        (2, 3, "002 - FUNDO", "Aluguel", "abc", None), (2, 4, "TOTAL", "TOTAL GERAL", "400,00", None)],
    3: [(3, 1, "001 - TESOURO", "Luz", "5,50", None), (3, 2, "001 - TESOURO", "Luz", "5,50", None),
        (3, 3, None, None, "11,00", None)],
}


def _land_one(df, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file ``name`` in ``folder``, as an upload lands a whole file at once."""
    staging = os.path.join(folder, f"_{name}")
    df.coalesce(1).write.parquet(staging)
    part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _land(spark, folder: str, file_ids) -> None:
    for file_id in file_ids:
        _land_one(spark.createDataFrame(FILES[file_id], lines_schema(EXPENSES)), folder, f"export-{file_id}")


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def streamed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    store = LayerStore(spark, os.path.join(root, "layers"))
    checkpoint = os.path.join(root, "checkpoint-raw")
    _land(spark, landing, [1, 2])
    _run(start_raw_load(spark, landing, store, EXPENSES, checkpoint, files_per_batch=1))
    _land(spark, landing, [3])
    # A restart from the same checkpoint takes only the new file.
    _run(start_raw_load(spark, landing, store, EXPENSES, checkpoint, files_per_batch=1))
    return store, root


def test_raw_stream_loads_each_line_once_without_footers(streamed):
    store, _ = streamed
    got = sorted((r.file_id, r.line_no) for r in read_raw(store, EXPENSES).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2)]
    assert len(store.batches("raw", "despesas")) == 3


def test_running_totals_follow_the_trusted_rules(spark, streamed):
    store, root = streamed
    query = start_source_totals(
        spark, store, EXPENSES, Decimal("2.000000"), os.path.join(root, "checkpoint-totals"), "totals"
    )
    _run(query)
    got = {(r.id_fonte_recurso, r.nome_fonte_recurso): (r.total_liquidado, r.lines) for r in store.read("refined", "totals").collect()}
    # The subtotal and the unreadable amount are left out; copies count once.
    assert got == {("001", "TESOURO"): (Decimal("2042.00"), 4), ("002", "FUNDO"): (Decimal("400.00"), 1)}


def test_running_totals_parse_each_amount_once(spark):
    schema = "fonte_recursos string, despesa string, liquidado string, dt_insert timestamp"
    rows = [("001 - TESOURO", "Luz", "5,50", None), ("001 - TESOURO", "Luz", "?", None), ("002 - FUNDO", "Obras", "abc", None),
            ("003 - CAIXA", "Obras", " ", None)]
    totals = running_totals(spark.createDataFrame(rows, schema), EXPENSES, Decimal("2.000000"))
    # A source with unreadable amounts only has no trusted line, one with missing amounts has.
    assert {tuple(r) for r in totals.collect()} == {("001", "TESOURO", Decimal("11.00"), 1), ("003", "CAIXA", None, 1)}
    filters = [line for line in plan_text(totals).splitlines() if line.startswith("Condition")]
    assert filters and not [line for line in filters if "translate" in line or "decimal" in line]


def test_volume_windows_drop_files_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest_dir = os.path.join(root, "manifest")
    os.makedirs(manifest_dir)
    schema = "file_id long, ledger string, exported_at timestamp"
    arrivals = [
        [(1, "despesas", dt.datetime(2023, 3, 1, 10, tzinfo=UTC)), (2, "despesas", dt.datetime(2023, 3, 1, 12, tzinfo=UTC))],
        [(3, "despesas", dt.datetime(2023, 3, 20, 9, tzinfo=UTC))],
        [(4, "despesas", dt.datetime(2023, 3, 2, 9, tzinfo=UTC))],  # late: 18 days behind the newest export
    ]
    counts = spark.createDataFrame([(1, 3), (2, 4), (3, 2), (4, 5)], "file_id long, lines long")
    store = LayerStore(spark, os.path.join(root, "layers"))
    for i, batch in enumerate(arrivals):
        _land_one(spark.createDataFrame(batch, schema), manifest_dir, f"arrival-{i}")
        _run(
            start_volume_windows(
                spark, manifest_dir, spark.createDataFrame([], schema).schema, counts, store,
                os.path.join(root, "checkpoint"), "windows", "7 days", files_per_batch=1,
            )
        )
    got = {(r.window_start.date(), r.files, r.lines) for r in store.read("refined", "windows").collect()}
    assert got == {(dt.date(2023, 3, 1), 2, 7), (dt.date(2023, 3, 20), 1, 2)}
    # The state is small, so few partitions hold it, whatever the session's number is.
    partitions = [n for n in os.listdir(os.path.join(root, "checkpoint", "state", "0")) if n.isdigit()]
    assert len(partitions) == 2
