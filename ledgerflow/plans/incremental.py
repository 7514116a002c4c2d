"""Incremental loads: only newly landed lines, safe to stop, restart and repeat.

All of them append to the tables a full refresh writes, where every line is
stored once, so they can be mixed freely:

* :func:`append_new_lines` adds the landed lines a raw table lacks. What is
  stored stays as it is, so repeating a load adds nothing.
* :func:`load_new_files` loads the files uploaded since the stored high-water
  mark and then moves the mark. A run stopped between the two is simply
  repeated, whatever load time the next run has.
* :func:`clean_day` cleans the raw rows loaded on one UTC day and stores them
  as that day's batch of the trusted table, replacing an earlier run of the day.

Landed files never change; a corrected export is a new file. A full refresh
reads everything again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.lines import KEY, counted_files
from ledgerflow.plans.raw import (
    AUDIT_LAYER,
    DEFAULT_LOAD_TS,
    RAW_LAYER,
    UTC,
    raw_ctes,
    raw_rows,
    read_raw,
    timestamp_literal,
)
from ledgerflow.plans.trusted import (
    OUTCOME,
    TRUSTED_LAYER,
    clean_ledger,
    kept_rows,
    load_rate,
    outcome_rows,
    pipeline_ctes,
    read_trusted,
    stored_schema,
)
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import EXPENSES, EXPORT_FILES, REVENUES, LedgerSpec, read_lines, read_table

log = logging.getLogger(__name__)

STATE_LAYER = "state"
# Default window of an incremental run: the second half of the budget year's uploads.
DEFAULT_HIGH_WATER = dt.datetime(2023, 1, 1, tzinfo=UTC)
# Default cut between the stored raw table and the merged batch.
DEFAULT_CUT = dt.datetime(2023, 1, 1, tzinfo=UTC)
DEFAULT_FIRST_LOAD_TS = dt.datetime(2023, 1, 1, tzinfo=UTC)

ONE_MICROSECOND = dt.timedelta(microseconds=1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def _from_micros(micros: int | None) -> dt.datetime | None:
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def utc_day(ts):
    """UTC calendar day of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def files_in_window(files: DataFrame, spec: LedgerSpec, high_water: dt.datetime, load_ts: dt.datetime) -> DataFrame:
    uploaded = F.col("uploaded_at")
    return files.where(
        (F.col("ledger") == spec.ledger) & (uploaded > timestamp_literal(high_water)) & (uploaded <= timestamp_literal(load_ts))
    ).select("file_id", "uploaded_at")


def not_stored(rows: DataFrame, stored: DataFrame, source: DataFrame) -> DataFrame:
    """The rows whose (file_id, line_no) is not in ``stored``.

    Only the span of file ids in ``source``, the input of ``rows``, is looked
    up: the bounds reach the Parquet scan of the stored table, which skips the
    row groups of other files. Loads mostly bring new files, whose rows pass
    without a shuffle; only rows of files that are stored in part or whole are
    compared line by line.
    """
    files = source.select("file_id").distinct().checkpoint(eager=True)
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    keys = stored.where(F.col("file_id").between(F.lit(first), F.lit(last))).select(*KEY)
    known = keys.select("file_id").distinct().join(files, "file_id", "left_semi").checkpoint(eager=True)
    if known.isEmpty():
        return rows
    new = rows.join(F.broadcast(known), "file_id", "left_anti")
    return new.unionByName(rows.join(F.broadcast(known), "file_id", "left_semi").join(keys, KEY, "left_anti"))


def append_new_lines(store: LayerStore, lines: DataFrame, spec: LedgerSpec, load_ts: dt.datetime) -> None:
    """Append the landed lines that the ledger's raw table lacks, stamped ``load_ts``, as one batch.

    ``lines`` holds whole files: the last line of each is never loaded.
    """
    # The files are listed once, for the footers and copies as for the look-up of stored lines.
    files = counted_files(lines)
    rows = raw_rows(lines, spec, load_ts, keep_position=True, files=files)
    store.append(not_stored(rows, read_raw(store, spec), files), RAW_LAYER, spec.ledger)


def _mark_table(spec: LedgerSpec) -> str:
    return f"{spec.ledger}_high_water"


def stored_high_water(store: LayerStore, spec: LedgerSpec) -> dt.datetime:
    """The latest upload time loaded by :func:`load_new_files`; 1970 before its first run."""
    marks = store.read(STATE_LAYER, _mark_table(spec), schema=None) if store.snapshots(STATE_LAYER, _mark_table(spec)) else None
    return EPOCH if marks is None else _from_micros(marks.select(F.unix_micros("high_water")).first()[0])


def load_new_files(
    store: LayerStore,
    lines: DataFrame,
    files: DataFrame,
    spec: LedgerSpec,
    load_ts: dt.datetime,
    high_water: dt.datetime | None = None,
) -> tuple[DataFrame, dt.datetime]:
    """Append the lines of files uploaded in ``(high_water, load_ts]``, then move the high-water mark.

    ``high_water`` defaults to the stored mark. Returns the stored raw rows of
    those files and the next mark, the latest upload time loaded (unchanged
    when no file is new). The mark is stored only after the lines are, so a
    run stopped in between is repeated by the next one, which finds the lines
    stored and adds only what is missing.
    """
    stored_mark = stored_high_water(store, spec)
    high_water = stored_mark if high_water is None else high_water
    window = files_in_window(files, spec, high_water, load_ts)
    append_new_lines(store, lines.join(window.select("file_id"), "file_id", "left_semi"), spec, load_ts)
    next_mark = _from_micros(window.agg(F.max(F.unix_micros("uploaded_at"))).first()[0]) or high_water
    if next_mark > stored_mark:
        mark = store.spark.createDataFrame([(next_mark,)], "high_water timestamp")
        store.write_snapshot(mark, STATE_LAYER, _mark_table(spec))
    return read_raw(store, spec).join(window.select("file_id"), "file_id", "left_semi"), next_mark


def raw_by_upload_day(lines: DataFrame, files: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Raw rows as daily incremental runs leave them: dt_insert is the end of the file's upload day.

    Equal to the union of :func:`load_new_files` over consecutive UTC days,
    each run's load time being the next midnight minus one microsecond,
    computed in one pass; dt_insert comes from a per-file join with the manifest.
    """
    day = F.floor(F.unix_micros("uploaded_at") / 86_400_000_000)
    day_end = F.timestamp_micros((day + 1) * 86_400_000_000 - 1).alias("dt_insert")
    stamps = files.where(F.col("ledger") == spec.ledger).select("file_id", day_end).distinct()
    rows = raw_rows(lines, spec, DEFAULT_LOAD_TS, keep_position=True).drop("dt_insert")
    return rows.join(stamps, "file_id")


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    return start, start + dt.timedelta(days=1) - ONE_MICROSECOND


def clean_day(store: LayerStore, raw: DataFrame, spec: LedgerSpec, day: dt.date, rate) -> DataFrame:
    """Clean the raw rows loaded on ``day`` into the trusted table; return the day's kept rows.

    The rows are cleaned once: kept and quarantined ones go into one batch,
    split into an ``outcome`` folder each. Rerunning a day replaces its batch
    once the new one is complete. Lines another run has cleaned are left to it.
    """
    start, end = day_bounds(day)
    todays = raw.where(F.col("dt_insert").between(timestamp_literal(start), timestamp_literal(end)))
    rows = outcome_rows(clean_ledger(todays, spec, rate), spec)
    others = store.read(TRUSTED_LAYER, spec.ledger, stored_schema(spec), without=[day.isoformat()])
    batch = store.append(not_stored(rows, others, todays), TRUSTED_LAYER, spec.ledger, day.isoformat(), partition_by=OUTCOME)
    return kept_rows(store.spark.read.schema(stored_schema(spec)).parquet(batch), spec)


def clean_every_day(store: LayerStore, raw: DataFrame, spec: LedgerSpec, rate) -> DataFrame:
    """Fill an empty trusted table with one batch per load day of ``raw``; return the trusted rows.

    Leaves what :func:`clean_day` leaves after running on each day in turn,
    but cleans and writes all days in one job. Any day can be rerun later.
    """
    if store.snapshots(TRUSTED_LAYER, spec.ledger) or store.batches(TRUSTED_LAYER, spec.ledger):
        raise ValueError(f"the trusted table of {spec.ledger} is not empty; clean its new days one by one")
    rows = outcome_rows(clean_ledger(raw, spec, rate), spec).withColumn("load_day", utc_day(F.col("dt_insert")))
    store.append_by_key(rows, TRUSTED_LAYER, spec.ledger, "load_day", partition_by=OUTCOME)
    return read_trusted(store, spec)


def report_unregistered(store: LayerStore, lines: DataFrame, files: DataFrame, spec: LedgerSpec) -> None:
    """Store and log how many lines each file has that the manifest doesn't list under the ledger."""
    registered = files.where(F.col("ledger") == spec.ledger).select("file_id")
    unknown = lines.join(registered, "file_id", "left_anti").groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    found = store.overwrite(unknown, AUDIT_LAYER, f"{spec.ledger}_unregistered_files").count()
    if found:
        log.warning("%d %s files are not registered and were not loaded; see %s", found, spec.ledger, store.root)


# -- (spark, data_dir) entry points --------------------------------------------------


def incremental_raw_load(
    spark: SparkSession,
    data_dir: str,
    high_water: dt.datetime = DEFAULT_HIGH_WATER,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Raw expense lines of files uploaded in ``(high_water, load_ts]``, appended to the raw table of a new store."""
    lines, files = read_lines(spark, data_dir, EXPENSES), read_table(spark, data_dir, EXPORT_FILES)
    rows, _ = load_new_files(LayerStore.fresh(spark, "incremental"), lines, files, EXPENSES, load_ts, high_water)
    return rows


def raw_merge_by_line(
    spark: SparkSession,
    data_dir: str,
    cut: dt.datetime = DEFAULT_CUT,
    first_load_ts: dt.datetime = DEFAULT_FIRST_LOAD_TS,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Merge every landed expense row into a raw table holding the files uploaded by ``cut``.

    Each run builds its own store: the lines of files uploaded by ``cut``,
    stamped ``first_load_ts``, then every landed row merged at ``load_ts``.
    """
    store = LayerStore.fresh(spark, "raw-merge")
    lines = read_lines(spark, data_dir, EXPENSES)
    first_files = files_in_window(read_table(spark, data_dir, EXPORT_FILES), EXPENSES, EPOCH, cut).select("file_id")
    append_new_lines(store, lines.join(first_files, "file_id", "left_semi"), EXPENSES, first_load_ts)
    append_new_lines(store, lines, EXPENSES, load_ts)
    return read_raw(store, EXPENSES)


def incremental_trusted_expenses(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Trusted expense rows of the files uploaded on one UTC day (default: the latest upload day)."""
    store = LayerStore.fresh(spark, "trusted-day")
    files = read_table(spark, data_dir, EXPORT_FILES)
    if day is None:
        day = files.where(F.col("ledger") == EXPENSES.ledger).agg(F.max(utc_day(F.col("uploaded_at")))).first()[0]
    rate = load_rate(spark, data_dir)
    start, end = day_bounds(day)
    todays_files = files.where(F.col("uploaded_at").between(timestamp_literal(start), timestamp_literal(end)))
    lines = read_lines(spark, data_dir, EXPENSES).join(todays_files.select("file_id"), "file_id", "left_semi")
    return clean_day(store, raw_by_upload_day(lines, todays_files, EXPENSES), EXPENSES, day, rate)


def trusted_revenues_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted revenues as daily runs over every upload day leave them, with positions."""
    store = LayerStore.fresh(spark, "trusted-days")
    rate = load_rate(spark, data_dir)
    lines, files = read_lines(spark, data_dir, REVENUES), read_table(spark, data_dir, EXPORT_FILES)
    report_unregistered(store, lines, files, REVENUES)
    return clean_every_day(store, raw_by_upload_day(lines, files, REVENUES), REVENUES, rate)


# -- DuckDB SQL stating what the incremental jobs return with their default parameters --------


def _ts_sql(ts: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{ts.astimezone(UTC).isoformat(sep=' ')}'"


INCREMENTAL_RAW_LOAD_SQL = f"""WITH {raw_ctes(EXPENSES)}
SELECT r.file_id, r.line_no, r.fonte_recursos, r.despesa, r.liquidado, {_ts_sql(DEFAULT_LOAD_TS)} AS dt_insert
FROM raw_despesas r JOIN export_files f USING (file_id)
WHERE f.ledger = 'despesas' AND f.uploaded_at > {_ts_sql(DEFAULT_HIGH_WATER)} AND f.uploaded_at <= {_ts_sql(DEFAULT_LOAD_TS)}"""

RAW_MERGE_BY_LINE_SQL = f"""WITH {raw_ctes(EXPENSES)},
target_files AS (
    SELECT file_id FROM export_files WHERE ledger = 'despesas' AND uploaded_at <= {_ts_sql(DEFAULT_CUT)}
)
SELECT r.file_id, r.line_no, r.fonte_recursos, r.despesa, r.liquidado,
       CASE WHEN t.file_id IS NOT NULL THEN {_ts_sql(DEFAULT_FIRST_LOAD_TS)} ELSE {_ts_sql(DEFAULT_LOAD_TS)} END AS dt_insert
FROM raw_despesas r LEFT JOIN target_files t USING (file_id)"""

INCREMENTAL_TRUSTED_EXPENSES_SQL = f"""WITH {pipeline_ctes()},
last_day AS (SELECT max(CAST(uploaded_at AS DATE)) AS day FROM export_files WHERE ledger = 'despesas')
SELECT t.file_id, t.line_no, t.id_fonte_recurso, t.nome_fonte_recurso, t.despesa, t.liquidado,
       CAST(d.day AS TIMESTAMPTZ) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS dt_insert
FROM trusted_despesas t JOIN export_files f USING (file_id), last_day d
WHERE f.ledger = 'despesas' AND CAST(f.uploaded_at AS DATE) = d.day"""

TRUSTED_REVENUES_INCREMENTAL_SQL = f"""WITH {pipeline_ctes()}
SELECT t.file_id, t.line_no, t.id_fonte_recurso, t.nome_fonte_recurso, t.receita, t.arrecadado,
       CAST(CAST(f.uploaded_at AS DATE) AS TIMESTAMPTZ) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS dt_insert
FROM trusted_receitas t JOIN export_files f USING (file_id)
WHERE f.ledger = 'receitas'"""
