"""Trusted and refined tables with each line converted at the dollar rate of its export day.

A day without a quote takes the last earlier one. Instead of searching the quotes for every file, each quote is
repeated for the days it is valid on, so that files find their rate by an ordinary join on the day.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import convert
from ledgerflow.operators.lines import KEY
from ledgerflow.plans.raw import AUDIT_LAYER, DEFAULT_LOAD_TS, raw_ctes
from ledgerflow.plans.rates import RATE_ANSWERS_CTE
from ledgerflow.plans.refined import CONSOLIDATED, REFINED_LAYER, consolidate
from ledgerflow.plans.trusted import OUTCOME, TRUSTED_LAYER, clean_lines, outcome_rows, read_trusted, trusted_ctes
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.rates import DEFAULT_PAIR, rate_table
from ledgerflow.sources.tables import (
    EXPENSES, EXPORT_FILES, LEDGERS, RATE_RESPONSES, REVENUES, LedgerSpec, read_lines, read_table,
)

log = logging.getLogger(__name__)


def rates_by_day(rates: DataFrame, pair: str, days: DataFrame) -> DataFrame:
    """``day, quote_date, rate`` for every day of ``days`` (column ``day``) with a quote of ``pair`` on or before it.

    The window holds one row per quoted day of one pair, and the result at most one per calendar day.
    """
    quoted = rates.where(F.col("pair") == pair).select("quote_date", "rate")
    until = F.lead("quote_date").over(Window.orderBy("quote_date"))
    latest = days.agg(F.max("day").alias("latest"))  # one row
    valid = quoted.withColumn("until", until).join(latest, F.col("quote_date") <= F.col("latest"))
    last_day = F.coalesce(F.least(F.date_sub("until", 1), "latest"), F.col("latest"))
    return valid.select(F.explode(F.sequence("quote_date", last_day)).alias("day"), "quote_date", "rate")


def file_rates(files: DataFrame, rates: DataFrame, pair: str = DEFAULT_PAIR) -> DataFrame:
    """``ledger, file_id, quote_date, rate`` of every export file; its export day is the UTC day of ``exported_at``."""
    micros = F.unix_micros("exported_at")
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    dated = files.select("ledger", "file_id", day.alias("day"))
    return dated.join(rates_by_day(rates, pair, dated), "day", "left").select("ledger", "file_id", "quote_date", "rate")


def refresh_at_export_day_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trusted and refined tables of a new store at export-day rates; returns every trusted line with its rate.

    Lines of files without a rate stay, without an amount; such files are listed in the audit table
    ``files_without_rate``. Unreadable amounts go to quarantine.
    """
    store = LayerStore.fresh(spark, "export-day-rates")
    rates = file_rates(read_table(spark, data_dir, EXPORT_FILES), rate_table(read_table(spark, data_dir, RATE_RESPONSES)))
    rates = rates.checkpoint(eager=True)
    landed, out, trusted = [], [], {}
    for spec in LEDGERS:
        lines, own = read_lines(spark, data_dir, spec), rates.where(F.col("ledger") == spec.ledger).drop("ledger")
        # At a rate of 1 only the text decides whether an amount is readable; the file's rate comes after.
        cleaned = clean_lines(lines, spec, 1, DEFAULT_LOAD_TS).join(own, "file_id", "left")
        converted = cleaned.withColumn(spec.amount, convert(F.col("usd"), F.col("rate")))
        store.overwrite_partitioned(outcome_rows(converted, spec), TRUSTED_LAYER, spec.ledger, OUTCOME)
        trusted[spec.ledger] = read_trusted(store, spec)
        landed.append(lines.select(F.lit(spec.ledger).alias("ledger"), "file_id").distinct())
        out.append(
            trusted[spec.ledger].join(own, "file_id", "left").select(
                F.lit(spec.ledger).alias("ledger"), *KEY, "id_fonte_recurso", "nome_fonte_recurso",
                F.col(spec.description).alias("description"), "quote_date", "rate", F.col(spec.amount).alias("amount"),
            )
        )
    store.overwrite(consolidate(trusted[EXPENSES.ledger], trusted[REVENUES.ledger]), REFINED_LAYER, CONSOLIDATED)
    rated = rates.where("rate is not null").select("ledger", "file_id")
    unrated = reduce(DataFrame.unionByName, landed).join(rated, ["ledger", "file_id"], "left_anti")
    missing = store.overwrite(unrated, AUDIT_LAYER, "files_without_rate").count()
    if missing:
        log.warning("%d files have no rate for their export day; see %s", missing, store.root)
    return reduce(DataFrame.unionByName, out)


def _lines_sql(spec: LedgerSpec) -> str:
    return f"""SELECT '{spec.ledger}' AS ledger, t.file_id, t.line_no, id_fonte_recurso, nome_fonte_recurso,
       {spec.description} AS description, r.quote_date, r.rate, CAST(round(t.usd * r.rate, 2) AS DECIMAL(18,2)) AS amount
FROM trusted_{spec.ledger} t LEFT JOIN file_rates r ON r.ledger = '{spec.ledger}' AND r.file_id = t.file_id"""


# DuckDB SQL stating what the job returns, over views named as the landing tables.
REFRESH_AT_EXPORT_DAY_RATES_SQL = f"""WITH {RATE_ANSWERS_CTE},{raw_ctes(EXPENSES)},{raw_ctes(REVENUES)},{trusted_ctes(EXPENSES)},{trusted_ctes(REVENUES)},
file_rates AS (
    SELECT f.ledger, f.file_id, q.quote_date, q.rate
    FROM export_files f ASOF JOIN (SELECT quote_date, rate FROM rates WHERE pair = 'USD-BRL') q
        ON CAST(f.exported_at AT TIME ZONE 'UTC' AS DATE) >= q.quote_date
)
""" + "\nUNION ALL\n".join(_lines_sql(spec) for spec in LEDGERS)
