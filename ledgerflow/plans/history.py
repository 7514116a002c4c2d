"""History of the consolidated table: which sources' totals changed on each upload day.

Only the totals that each upload day adds per source are kept, so recording a
day reads that day's lines and a small table, never the earlier lines again.
Three tables of the refined layer grow by one batch per day: the two ledgers'
daily totals and the history itself. The consolidated table is rewritten from
them. Recording a day again replaces its batches with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.amounts import TOTAL_TYPE
from ledgerflow.plans.incremental import utc_day
from ledgerflow.plans.raw import DEFAULT_LOAD_TS
from ledgerflow.plans.refined import CONSOLIDATED, CONSOLIDATED_COLUMNS, REFINED_LAYER, expense_totals, revenue_totals
from ledgerflow.plans.trusted import load_rate, pipeline_ctes, trusted_frame
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import EXPENSES, EXPORT_FILES, REVENUES, LedgerSpec, read_table

HISTORY = "consolidated_history"
SCHEMAS = {
    "expenses_by_day": "upload_day date, id_fonte_recurso string, nome_fonte_recurso string, total_liquidado decimal(28,2)",
    "revenues_by_day": "upload_day date, nome_fonte_recurso string, total_arrecadado decimal(28,2)",
    HISTORY: "upload_day date, id_fonte_recurso string, nome_fonte_recurso string, "
    "total_liquidado decimal(28,2), total_arrecadado decimal(28,2)",
}


def by_upload_day(totals_by_file: DataFrame, files: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Totals per file and source summed per UTC upload day; files not registered under the ledger are left out."""
    days = files.where(F.col("ledger") == spec.ledger).groupBy("file_id").agg(utc_day(F.min("uploaded_at")).alias("upload_day"))
    total = totals_by_file.columns[-1]
    keys = [c for c in totals_by_file.columns if c not in ("file_id", total)]
    joined = totals_by_file.join(days.where(F.col("upload_day").isNotNull()), "file_id")
    return joined.groupBy("upload_day", *keys).agg(F.sum(total).cast(TOTAL_TYPE).alias(total))


def changes(expenses: DataFrame, revenues: DataFrame) -> DataFrame:
    """Every upload day's new or changed rows of the consolidated table, from the ledgers' daily totals.

    A source is in the table from the first day on which its name has been in
    both ledgers. The windows run over one row per source and day.
    """
    source = ["id_fonte_recurso", "nome_fonte_recurso"]
    collected = expenses.select(*source).distinct().join(revenues, "nome_fonte_recurso")
    moves = (
        expenses.withColumn("spends", F.lit(True))
        .unionByName(collected.withColumn("collects", F.lit(True)), allowMissingColumns=True)
        .groupBy(*source, "upload_day")
        .agg(*[F.sum(c).alias(c) for c in CONSOLIDATED_COLUMNS[2:]], F.max("spends").alias("spends"), F.max("collects").alias("collects"))
    )
    in_order = Window.partitionBy(*source).orderBy("upload_day")
    listed = F.max("spends").over(in_order) & F.max("collects").over(in_order)
    totals = F.struct(*[F.sum(c).over(in_order).cast(TOTAL_TYPE).alias(c) for c in CONSOLIDATED_COLUMNS[2:]])
    state = moves.select("upload_day", *source, F.when(listed, totals).alias("now"))
    return (
        state.withColumn("before", F.lag("now").over(in_order))
        .where(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("before")))
        .select("upload_day", *source, "now.*")
    )


def latest(history: DataFrame) -> DataFrame:
    """The consolidated table that a history leads to: each source's last recorded row."""
    totals = F.max_by(F.struct(*CONSOLIDATED_COLUMNS[2:]), "upload_day").alias("last")
    return history.groupBy(*CONSOLIDATED_COLUMNS[:2]).agg(totals).select(*CONSOLIDATED_COLUMNS[:2], "last.*")


def stored(store: LayerStore, name: str) -> DataFrame:
    return store.read(REFINED_LAYER, name, StructType.fromDDL(SCHEMAS[name]))


def record_day(store: LayerStore, expenses: DataFrame, revenues: DataFrame, day: dt.date) -> None:
    """Bring the consolidated table and its history up to date with one upload day's totals.

    Record days in order; recording one again leaves both tables as they are.
    """
    for name, totals in {"expenses_by_day": expenses, "revenues_by_day": revenues}.items():
        store.append(totals.where(F.col("upload_day") == F.lit(day)), REFINED_LAYER, name, day.isoformat())
    known = changes(stored(store, "expenses_by_day"), stored(store, "revenues_by_day"))
    store.append(known.where(F.col("upload_day") == F.lit(day)), REFINED_LAYER, HISTORY, day.isoformat())
    store.write_snapshot(latest(known), REFINED_LAYER, CONSOLIDATED)


def record_every_day(store: LayerStore, expenses: DataFrame, revenues: DataFrame) -> None:
    """Leave what :func:`record_day` leaves after each upload day in turn, with one job per table."""

    def write(rows: DataFrame, name: str) -> None:
        keyed = rows.withColumn("day", F.col("upload_day")).repartition("day")
        store.append_by_key(keyed, REFINED_LAYER, name, "day")

    write(expenses, "expenses_by_day")
    write(revenues, "revenues_by_day")
    write(changes(stored(store, "expenses_by_day"), stored(store, "revenues_by_day")), HISTORY)
    store.write_snapshot(latest(stored(store, HISTORY)), REFINED_LAYER, CONSOLIDATED)


def consolidated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed rows of the consolidated table on every upload day, recorded in a new store."""
    store = LayerStore.fresh(spark, "history")
    rate, files = load_rate(spark, data_dir), read_table(spark, data_dir, EXPORT_FILES)
    # Totals per file come first, so that no line is joined with the manifest.
    spent, collected = (trusted_frame(spark, data_dir, spec, DEFAULT_LOAD_TS, rate, keep_position=True) for spec in (EXPENSES, REVENUES))
    record_every_day(
        store,
        by_upload_day(expense_totals(spent, ("file_id", *CONSOLIDATED_COLUMNS[:2])), files, EXPENSES),
        by_upload_day(revenue_totals(collected, ("file_id", "nome_fonte_recurso")), files, REVENUES),
    )
    return stored(store, HISTORY)


# DuckDB SQL stating what the history holds: the consolidated table of each upload day against the day before.
CONSOLIDATED_HISTORY_SQL = f"""WITH {pipeline_ctes()},
file_days AS (SELECT ledger, file_id, CAST(min(uploaded_at) AS DATE) AS day FROM export_files GROUP BY ledger, file_id),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS day_before FROM (SELECT DISTINCT day FROM file_days WHERE day IS NOT NULL)),
spent AS (
    SELECT f.day, t.id_fonte_recurso AS id, t.nome_fonte_recurso AS name, sum(t.liquidado) AS total
    FROM trusted_despesas t JOIN file_days f ON f.file_id = t.file_id AND f.ledger = 'despesas' GROUP BY ALL
),
collected AS (
    SELECT f.day, t.nome_fonte_recurso AS name, sum(t.arrecadado) AS total
    FROM trusted_receitas t JOIN file_days f ON f.file_id = t.file_id AND f.ledger = 'receitas' GROUP BY ALL
),
states AS (
    SELECT e.day, e.id, e.name, e.total AS spent, r.total AS collected
    FROM (SELECT d.day, s.id, s.name, sum(s.total) AS total FROM days d JOIN spent s ON s.day <= d.day GROUP BY ALL) e
    JOIN (SELECT d.day, c.name, sum(c.total) AS total FROM days d JOIN collected c ON c.day <= d.day GROUP BY ALL) r
    ON r.day = e.day AND r.name = e.name
)
SELECT s.day AS upload_day, s.id AS id_fonte_recurso, s.name AS nome_fonte_recurso,
       s.spent AS total_liquidado, s.collected AS total_arrecadado
FROM states s JOIN days d ON d.day = s.day
LEFT JOIN states b ON b.day = d.day_before AND b.id IS NOT DISTINCT FROM s.id AND b.name = s.name
WHERE b.day IS NULL OR b.spent IS DISTINCT FROM s.spent OR b.collected IS DISTINCT FROM s.collected"""
