"""Laws of the layer jobs: parsing round trips, repeatable refreshes, failing early, incremental loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.operators.lines import KEY
from ledgerflow.plans import incremental, raw, refined, trusted
from ledgerflow.plans.raw import raw_rows
from ledgerflow.sources.layers import LayerStore, SnapshotPublisher
from ledgerflow.sources.rates import MissingRateError
from ledgerflow.sources.tables import EXPENSES, EXPORT_FILES, LEDGERS, RATE_RESPONSES, read_lines, read_table

UTC = dt.timezone.utc
LOAD_TS = dt.datetime(2023, 7, 1, 3, tzinfo=UTC)


def brazilian(value: Decimal, pad: str) -> str:
    """Format an amount as the exports do: ``.`` between thousands, ``,`` before decimals."""
    sign = "-" if value < 0 else ""
    whole, _, frac = f"{abs(value):f}".partition(".")
    groups = []
    while len(whole) > 3:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    groups.insert(0, whole)
    text = sign + ".".join(groups) + ("," + frac if frac else "")
    return pad + text + pad


amounts = st.decimals(min_value=Decimal("-999999999999999"), max_value=Decimal("999999999999999"), places=6, allow_nan=False)
pads = st.sampled_from(["", " ", "\t", "\xa0", "  ", "　"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(amounts, pads), min_size=1, max_size=40))
def test_formatting_then_parsing_returns_the_amount(spark, cases):
    rows = [(brazilian(v, p), str(v)) for v, p in cases]
    df = spark.createDataFrame(rows, "text string, want string")
    for row in df.select(parse_amount(F.col("text")).alias("got"), "want").collect():
        assert row.got == Decimal(row.want)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_full_refresh_is_repeatable(spark, small):
    store = LayerStore.fresh(spark, "refresh-test")
    lines = {s.ledger: read_lines(spark, small, s) for s in LEDGERS}
    rate = trusted.load_rate(spark, small)
    first = _rows(refined.refresh(store, lines, rate, LOAD_TS))
    tables = [("raw", s.ledger) for s in LEDGERS] + [("trusted", s.ledger) for s in LEDGERS] + [("refined", "consolidated")]

    def stored():
        out = {t: _rows(store.read(*t)) for t in tables if t[0] != "trusted"}
        for spec in LEDGERS:
            out[("trusted", spec.ledger)] = _rows(trusted.read_trusted(store, spec))
            out[("quarantine", spec.ledger)] = _rows(trusted.read_quarantine(store, spec))
        return out

    before = stored()
    second = _rows(refined.refresh(store, lines, rate, LOAD_TS))
    after = stored()
    assert first == second
    assert before == after
    assert all(len(store.snapshots(*t)) == 2 for t in tables)
    assert first == _rows(refined.consolidated_frame(spark, small, LOAD_TS))
    raw_expenses = store.read("raw", "despesas")
    assert raw_expenses.where(F.col("dt_insert") != F.lit(LOAD_TS)).count() == 0
    assert _rows(store.read("audit", "despesas_stray_cells")) == _rows(raw.stray_cells(lines["despesas"], EXPENSES))


def test_unreadable_input_replaces_no_table(spark, small):
    store = LayerStore.fresh(spark, "broken-test")
    lines = {s.ledger: read_lines(spark, small, s) for s in LEDGERS}
    rate = trusted.load_rate(spark, small)
    wrong_type = lines | {"receitas": lines["receitas"].withColumn("arrecadado", F.lit(1.5))}
    with pytest.raises(ValueError, match="arrecadado is double"):
        refined.refresh(store, wrong_type, rate, LOAD_TS)
    # The revenue rows fail only when they are read, after the expense tables are built.
    broken = lines | {"receitas": lines["receitas"].withColumn("arrecadado", F.raise_error(F.lit("unreadable")).cast("string"))}
    with pytest.raises(Exception, match="unreadable"):
        refined.refresh(store, broken, rate, LOAD_TS)
    for spec in LEDGERS:
        assert store.snapshots("raw", spec.ledger) == store.snapshots("trusted", spec.ledger) == []


def test_trusted_and_quarantine_split_the_cleaned_rows(spark, odd):
    store = LayerStore.fresh(spark, "quarantine-test")
    rate = trusted.load_rate(spark, odd)
    raw_rows_stored = store.overwrite(raw_rows(read_lines(spark, odd, EXPENSES), EXPENSES, LOAD_TS, keep_position=True), "raw", "despesas")
    kept = trusted.build_trusted(store, raw_rows_stored, EXPENSES, rate)
    quarantined = trusted.read_quarantine(store, EXPENSES)
    cleaned = trusted.clean_ledger(raw_rows_stored, EXPENSES, rate)
    assert kept.count() + quarantined.count() == cleaned.count()
    assert quarantined.count() > 0
    assert quarantined.where(F.col("liquidado").isNull()).count() == 0
    assert quarantined.columns == [*KEY, "fonte_recursos", "despesa", "liquidado", "dt_insert"]
    assert _rows(quarantined) == _rows(trusted.quarantined_rows(cleaned, EXPENSES))
    assert _rows(kept) == _rows(trusted.trusted_rows(cleaned, EXPENSES, keep_position=True))
    assert store.snapshots("trusted", "despesas") == ["snapshot=000001"]


def test_trusted_table_of_an_empty_ledger_reads_empty(spark, small):
    store = LayerStore.fresh(spark, "empty-test")
    empty = raw_rows(read_lines(spark, small, EXPENSES).limit(0), EXPENSES, LOAD_TS, keep_position=True)
    kept = trusted.build_trusted(store, empty, EXPENSES, trusted.load_rate(spark, small))
    assert kept.count() == 0 and trusted.read_quarantine(store, EXPENSES).count() == 0
    assert kept.columns == [*KEY, *EXPENSES.trusted_columns]


@pytest.fixture(scope="module")
def without_rate(spark, small):
    """The small data set with the conversion day's dollar quotes removed, in a folder made for the test."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in [EXPORT_FILES, EXPENSES.lines_table, "revenue_lines"]:
        read_table(spark, small, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    read_table(spark, small, RATE_RESPONSES).where(
        ~((F.col("pair") == "USD-BRL") & (F.col("quote_date") == F.lit(dt.date(2022, 6, 22))))
    ).write.parquet(os.path.join(root, f"{RATE_RESPONSES}.parquet"))
    return root


def test_missing_rate_fails_before_any_write(spark, without_rate):
    store = LayerStore.for_dataset(spark, without_rate)
    with pytest.raises(MissingRateError):
        refined.full_refresh(spark, without_rate, LOAD_TS)
    assert not store.exists(store.root)
    with pytest.raises(MissingRateError):
        trusted.trusted_frame(spark, without_rate, EXPENSES)


def test_raw_load_reports_stray_cells_before_dropping_the_column(spark, odd):
    store = LayerStore.fresh(spark, "raw-test")
    loaded = raw.load_raw(store, read_lines(spark, odd, EXPENSES), EXPENSES, LOAD_TS)
    stray = store.read("audit", "despesas_stray_cells")
    assert "unnamed_3" not in loaded.columns
    assert stray.count() == raw.stray_cells(read_lines(spark, odd, EXPENSES), EXPENSES).count() > 0


def test_incremental_windows_load_each_line_once(spark, odd):
    store = LayerStore.fresh(spark, "incremental-test")
    lines = read_lines(spark, odd, EXPENSES)
    files = read_table(spark, odd, EXPORT_FILES)
    for load_ts in [dt.datetime(2022, 10, 1, tzinfo=UTC), dt.datetime(2023, 3, 1, tzinfo=UTC), LOAD_TS]:
        start = incremental.stored_high_water(store, EXPENSES)
        rows, next_mark = incremental.load_new_files(store, lines, files, EXPENSES, load_ts)
        again, same_mark = incremental.load_new_files(store, lines, files, EXPENSES, load_ts, start)
        assert _rows(rows) == _rows(again) and next_mark == same_mark == incremental.stored_high_water(store, EXPENSES)
    stored = raw.read_raw(store, EXPENSES)
    everything = raw_rows(lines, EXPENSES, LOAD_TS, keep_position=True)
    assert _rows(stored.drop("dt_insert")) == _rows(everything.drop("dt_insert"))


def test_load_stopped_before_its_mark_is_finished_by_a_later_one(spark, small, monkeypatch):
    store = LayerStore.fresh(spark, "stopped-test")
    lines, files = read_lines(spark, small, EXPENSES), read_table(spark, small, EXPORT_FILES)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(LayerStore, "write_snapshot", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.load_new_files(store, lines, files, EXPENSES, dt.datetime(2023, 2, 1, tzinfo=UTC))
    assert raw.read_raw(store, EXPENSES).count() > 0
    assert incremental.stored_high_water(store, EXPENSES) == incremental.EPOCH
    rows, _ = incremental.load_new_files(store, lines, files, EXPENSES, LOAD_TS)
    everything = raw_rows(lines, EXPENSES, LOAD_TS, keep_position=True)
    assert _rows(rows.drop("dt_insert")) == _rows(everything.drop("dt_insert"))


def test_merge_leaves_stored_lines_and_repeats_add_nothing(spark, small):
    store = LayerStore.fresh(spark, "merge-test")
    lines, files = read_lines(spark, small, EXPENSES), read_table(spark, small, EXPORT_FILES)
    first_ts = dt.datetime(2023, 1, 1, tzinfo=UTC)
    early = incremental.files_in_window(files, EXPENSES, incremental.EPOCH, first_ts).select("file_id")
    raw.load_raw(store, lines.join(early, "file_id", "left_semi"), EXPENSES, first_ts)
    incremental.append_new_lines(store, lines, EXPENSES, LOAD_TS)
    once = _rows(raw.read_raw(store, EXPENSES))
    incremental.append_new_lines(store, lines, EXPENSES, LOAD_TS + dt.timedelta(days=1))
    assert _rows(raw.read_raw(store, EXPENSES)) == once
    early_ids = {r.file_id for r in early.collect()}
    want = raw_rows(lines, EXPENSES, LOAD_TS, keep_position=True).collect()
    assert once == Counter((*r[:-1], (first_ts if r.file_id in early_ids else LOAD_TS).replace(tzinfo=None)) for r in want)
    store.compact("raw", EXPENSES.ledger, raw.stored_raw_schema(EXPENSES))
    assert store.batches("raw", EXPENSES.ledger) == [] and _rows(raw.read_raw(store, EXPENSES)) == once


def test_daily_runs_add_up_to_the_trusted_table(spark, small):
    files = read_table(spark, small, EXPORT_FILES).where(F.col("ledger") == EXPENSES.ledger)
    days = sorted({r[0] for r in files.select(incremental.utc_day(F.col("uploaded_at"))).collect()})
    rate = trusted.load_rate(spark, small)
    lines = read_lines(spark, small, EXPENSES)
    raw_daily = incremental.raw_by_upload_day(lines, files, EXPENSES).checkpoint()
    cleaned = trusted.cleaned_frame(spark, small, EXPENSES, rate=rate)
    one_by_one, in_one_job = LayerStore.fresh(spark, "daily-test"), LayerStore.fresh(spark, "days-test")
    for day in days:
        incremental.clean_day(one_by_one, raw_daily, EXPENSES, day, rate)
    incremental.clean_every_day(in_one_job, raw_daily, EXPENSES, rate)
    for store in (one_by_one, in_one_job):
        incremental.clean_day(store, raw_daily, EXPENSES, days[-1], rate)
        kept, quarantined = trusted.read_trusted(store, EXPENSES), trusted.read_quarantine(store, EXPENSES)
        assert _rows(kept.drop("dt_insert")) == _rows(trusted.trusted_rows(cleaned, EXPENSES, True).drop("dt_insert"))
        assert _rows(quarantined.drop("dt_insert")) == _rows(trusted.quarantined_rows(cleaned, EXPENSES).drop("dt_insert"))
    with pytest.raises(ValueError, match="not empty"):
        incremental.clean_every_day(in_one_job, raw_daily, EXPENSES, rate)


def test_publisher_keeps_its_latest_snapshots_only(spark):
    store = LayerStore.fresh(spark, "publisher-test")
    earlier = store.write_snapshot(spark.createDataFrame([(0,)], "v int"), "refined", "totals")
    publisher = SnapshotPublisher(store, "refined", "totals", keep=2)
    for v in range(1, 5):
        publisher.publish(spark.createDataFrame([(v,)], "v int"))
    assert store.snapshots("refined", "totals") == ["snapshot=000001", "snapshot=000004", "snapshot=000005"]
    assert store.exists(earlier)
    assert store.read("refined", "totals").first().v == 4
    with pytest.raises(ValueError):
        store.remove_snapshot("/tmp/elsewhere/snapshot=000001")
