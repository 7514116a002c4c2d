"""Refined layer: expense and revenue totals side by side per funding source.

Both ledgers are aggregated before the join (partial aggregation on the map
side absorbs a hot source), so the join sees one row per source on each side
and Spark broadcasts whichever side is measured small.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import TOTAL_TYPE
from ledgerflow.plans.raw import AUDIT_LAYER, DEFAULT_LOAD_TS, RAW_LAYER, load_raw, stray_table
from ledgerflow.plans.trusted import TRUSTED_LAYER, build_trusted, load_rate, pipeline_ctes, trusted_frame
from ledgerflow.sources.csv_content import export_lines, parse_exports
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import CSV_FILES, EXPENSES, LEDGERS, REVENUES, read_lines, read_table

log = logging.getLogger(__name__)

REFINED_LAYER = "refined"
CONSOLIDATED = "consolidated"
CONSOLIDATED_COLUMNS = ["id_fonte_recurso", "nome_fonte_recurso", "total_liquidado", "total_arrecadado"]


def expense_totals(trusted_expenses: DataFrame, keys=("id_fonte_recurso", "nome_fonte_recurso")) -> DataFrame:
    """Sum of settled amounts per (id, name); null when all amounts are null."""
    return trusted_expenses.groupBy(*keys).agg(F.sum("liquidado").cast(TOTAL_TYPE).alias("total_liquidado"))


def revenue_totals(trusted_revenues: DataFrame, keys=("nome_fonte_recurso",)) -> DataFrame:
    """Sum of collected amounts per name, whatever the id."""
    return trusted_revenues.groupBy(*keys).agg(F.sum("arrecadado").cast(TOTAL_TYPE).alias("total_arrecadado"))


def consolidate(trusted_expenses: DataFrame, trusted_revenues: DataFrame) -> DataFrame:
    """Inner join of expense totals and revenue totals on the exact source name.

    Names in one ledger only and null names give no row; ids sharing a name
    each receive the name's full revenue total.
    """
    return expense_totals(trusted_expenses).join(revenue_totals(trusted_revenues), "nome_fonte_recurso").select(
        *CONSOLIDATED_COLUMNS
    )


def consolidated_frame(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """The consolidated rows computed from the landing tables, without writing."""
    rate = load_rate(spark, data_dir)
    return consolidate(
        trusted_frame(spark, data_dir, EXPENSES, load_ts, rate),
        trusted_frame(spark, data_dir, REVENUES, load_ts, rate),
    )


def check_inputs(lines_by_ledger: dict[str, DataFrame]) -> None:
    """Fail before any write when a landing table lacks a column the jobs read or holds it as another type."""
    for spec in LEDGERS:
        types = dict(lines_by_ledger[spec.ledger].dtypes)
        wanted = {"file_id": "bigint", "line_no": "bigint"} | {c: "string" for c in spec.text_columns}
        wrong = [f"{c} is {types.get(c, 'missing')}, not {t}" for c, t in wanted.items() if types.get(c) != t]
        if wrong:
            raise ValueError(f"{spec.lines_table}: {'; '.join(wrong)}")


def refresh(store: LayerStore, lines: dict[str, DataFrame], rate: Decimal, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Rebuild raw, trusted and refined layers of both ledgers with one load time and rate.

    ``lines`` holds the landed lines of each ledger by its name. Every table
    is built in a hidden folder and takes its place only when all of them are
    complete, so unreadable input in either ledger replaces nothing. Stray
    text in the dropped column is reported by the raw load. A rerun with the
    same load time and input writes identical rows. Errors propagate.
    """
    check_inputs(lines)
    staged = store.staging()
    trusted = {}
    tables = [(REFINED_LAYER, CONSOLIDATED)]
    for spec in LEDGERS:
        raw = load_raw(staged, lines[spec.ledger], spec, load_ts)
        trusted[spec.ledger] = build_trusted(staged, raw, spec, rate)
        tables += [(RAW_LAYER, spec.ledger), (TRUSTED_LAYER, spec.ledger)]
        if spec.extra:
            tables.append((AUDIT_LAYER, stray_table(spec)))
    staged.write_snapshot(consolidate(trusted[EXPENSES.ledger], trusted[REVENUES.ledger]), REFINED_LAYER, CONSOLIDATED)
    for layer, name in tables:
        store.adopt(staged, layer, name)
    return store.read(REFINED_LAYER, CONSOLIDATED)


# -- (spark, data_dir) entry points --------------------------------------------------


def refined_consolidated(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Write and return the refined consolidated table built from the trusted tables."""
    store = LayerStore.for_dataset(spark, data_dir)
    return store.overwrite(consolidated_frame(spark, data_dir, load_ts), REFINED_LAYER, CONSOLIDATED)


def expense_totals_by_source(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Settled total per (code, name) of the trusted expenses, every source kept.

    The expense side of the consolidation before the join on names, so it
    also shows sources without revenue; null codes and names form groups.
    """
    return expense_totals(trusted_frame(spark, data_dir, EXPENSES, load_ts))


def revenue_totals_by_source(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Collected total per name of the trusted revenues, every source kept."""
    return revenue_totals(trusted_frame(spark, data_dir, REVENUES, load_ts))


def full_refresh(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Rebuild all five tables from the landing data; returns the refined rows."""
    rate = load_rate(spark, data_dir)  # fails here, before anything is written
    lines = {spec.ledger: read_lines(spark, data_dir, spec) for spec in LEDGERS}
    return refresh(LayerStore.for_dataset(spark, data_dir), lines, rate, load_ts)


def refresh_from_csv_files(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Rebuild all layers of a new store from the landed CSV files themselves; returns the refined rows.

    Files that are no well-formed export of their ledger are left out whole
    and listed with the reason in the audit table ``rejected_files``.
    """
    rate = load_rate(spark, data_dir)  # fails here, before anything is written
    store = LayerStore.fresh(spark, "csv-refresh")
    parsed = parse_exports(read_table(spark, data_dir, CSV_FILES)).checkpoint(eager=True)
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_id", "ledger", "reason")
    found = store.overwrite(rejected, AUDIT_LAYER, "rejected_files").count()
    if found:
        log.warning("%d CSV files were rejected; see %s", found, store.root)
    return refresh(store, {spec.ledger: export_lines(parsed, spec) for spec in LEDGERS}, rate, load_ts)


# DuckDB SQL stating what the consolidation (and so a full refresh) returns.
REFINED_CONSOLIDATED_SQL = (
    "WITH " + pipeline_ctes() + "\nSELECT id_fonte_recurso, nome_fonte_recurso, total_liquidado, total_arrecadado "
    "FROM consolidated"
)

# DuckDB SQL stating what the two sides of the consolidation return.
EXPENSE_TOTALS_BY_SOURCE_SQL = (
    "WITH " + pipeline_ctes() + "\nSELECT id_fonte_recurso, nome_fonte_recurso, sum(liquidado) AS total_liquidado "
    "FROM trusted_despesas GROUP BY id_fonte_recurso, nome_fonte_recurso"
)
REVENUE_TOTALS_BY_SOURCE_SQL = (
    "WITH " + pipeline_ctes() + "\nSELECT nome_fonte_recurso, sum(arrecadado) AS total_arrecadado "
    "FROM trusted_receitas GROUP BY nome_fonte_recurso"
)
