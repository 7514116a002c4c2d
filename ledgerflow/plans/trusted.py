"""Trusted layer: typed ledger lines in reais.

Cleaning drops total rows, splits the funding-source label into code and
name, parses the amount text and converts dollars to reais with one rate per
run. Lines whose amount text is not a number are quarantined, not output.
Everything is a column expression; the rate is a literal resolved once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerflow.functions.amounts import INVALID, MONEY_TYPE, NULL, VALID, convert, normalise_amount_text, parse_normalised
from ledgerflow.functions.labels import split_label
from ledgerflow.operators.lines import KEY, distinct_lines, is_total_row, split_repeated
from ledgerflow.plans.raw import DEFAULT_LOAD_TS, LOAD_TS_SQL, load_raw, raw_ctes, timestamp_literal
from ledgerflow.plans.rates import RATE_ANSWERS_CTE, WHITE_SPACE_CLASS
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.rates import DEFAULT_PAIR, DEFAULT_QUOTE_DATE, rate_table, resolve_rate
from ledgerflow.sources.tables import EXPENSES, RATE_RESPONSES, REVENUES, LedgerSpec, read_lines, read_table

TRUSTED_LAYER = "trusted"


def load_rate(
    spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR, day: dt.date = DEFAULT_QUOTE_DATE
) -> Decimal:
    """The run's exchange rate from the stored quote answers; raises when missing."""
    return resolve_rate(rate_table(read_table(spark, data_dir, RATE_RESPONSES)), pair, day)


def clean_ledger(raw: DataFrame, spec: LedgerSpec, rate: Decimal) -> DataFrame:
    """Annotate raw rows that survive the total filter.

    Adds id_fonte_recurso, nome_fonte_recurso, ``usd`` (parsed dollars),
    the converted amount under the ledger's amount name, ``amount_text`` and
    ``amount_status`` (null, valid or invalid). Position columns are kept
    when present.

    The normalised amount text is a column of its own, so the parse and the
    status read it instead of normalising the text again.
    """
    text = F.col(spec.amount)
    code, name = split_label(F.col("fonte_recursos"))
    positions = [c for c in KEY if c in raw.columns]
    normalised = raw.where(~is_total_row(F.col(spec.description))).select(
        *positions,
        "fonte_recursos",
        code.alias("id_fonte_recurso"),
        name.alias("nome_fonte_recurso"),
        spec.description,
        text.alias("amount_text"),
        normalise_amount_text(text).alias("__norm"),
        "dt_insert",
    )
    parsed = normalised.withColumn("usd", parse_normalised(F.col("__norm")))
    converted = convert(F.col("usd"), rate)
    # A converted amount exists exactly when the text parsed and the result fits; a blank
    # text is a missing amount; anything else (junk, or too large to convert) is invalid.
    blank = F.col("amount_text").isNull() | (F.col("__norm") == "")
    status = F.when(blank, F.lit(NULL)).when(converted.isNotNull(), F.lit(VALID)).otherwise(F.lit(INVALID))
    return parsed.select(
        *positions,
        "fonte_recursos",
        "id_fonte_recurso",
        "nome_fonte_recurso",
        spec.description,
        "amount_text",
        "usd",
        converted.alias(spec.amount),
        status.alias("amount_status"),
        "dt_insert",
    )


def clean_lines(lines: DataFrame, spec: LedgerSpec, rate: Decimal, load_ts: dt.datetime) -> DataFrame:
    """:func:`clean_ledger` of the raw rows of landed lines, without materialising them.

    Equal to cleaning ``raw_rows(lines, keep_position=True)``, ordered for a
    narrow shuffle: only files that hold copies are collapsed. Copies of a
    line are identical, so their total rows are filtered and amounts parsed
    before, and the collapse moves only the columns the caller reads (a
    report summing amounts never ships descriptions).
    """
    once, repeated = split_repeated(lines)
    return clean_landed(once, spec, rate, load_ts).unionByName(distinct_lines(clean_landed(repeated, spec, rate, load_ts)))


def clean_landed(lines: DataFrame, spec: LedgerSpec, rate: Decimal, load_ts: dt.datetime) -> DataFrame:
    """:func:`clean_ledger` of all landed rows: copies of lines and each file's last line are still there."""
    return clean_ledger(lines.select(*KEY, *spec.raw_columns, timestamp_literal(load_ts).alias("dt_insert")), spec, rate)


def trusted_rows(cleaned: DataFrame, spec: LedgerSpec, keep_position: bool = False) -> DataFrame:
    cols = (KEY if keep_position else []) + spec.trusted_columns
    return cleaned.where(F.col("amount_status") != INVALID).select(*cols)


def quarantined_rows(cleaned: DataFrame, spec: LedgerSpec) -> DataFrame:
    positions = [c for c in KEY if c in cleaned.columns]
    return cleaned.where(F.col("amount_status") == INVALID).select(
        *positions, "fonte_recursos", spec.description, F.col("amount_text").alias(spec.amount), "dt_insert"
    )


def trusted_frame(
    spark: SparkSession,
    data_dir: str,
    spec: LedgerSpec,
    load_ts: dt.datetime = DEFAULT_LOAD_TS,
    rate: Decimal | None = None,
    keep_position: bool = False,
) -> DataFrame:
    """Trusted rows of a ledger computed from the landing tables, without writing."""
    rate = load_rate(spark, data_dir) if rate is None else rate
    cleaned = clean_lines(read_lines(spark, data_dir, spec), spec, rate, load_ts)
    return trusted_rows(cleaned, spec, keep_position=keep_position)


def cleaned_frame(
    spark: SparkSession, data_dir: str, spec: LedgerSpec, load_ts: dt.datetime = DEFAULT_LOAD_TS, rate=None
) -> DataFrame:
    """Cleaned rows (trusted and quarantined, with positions and parse status) from the landing tables."""
    rate = load_rate(spark, data_dir) if rate is None else rate
    return clean_lines(read_lines(spark, data_dir, spec), spec, rate, load_ts)


# A trusted snapshot holds the kept and the quarantined rows of one cleaning
# run, in two partition folders named by this column.
OUTCOME = "outcome"
KEPT = "kept"
QUARANTINED = "quarantined"


def stored_schema(spec: LedgerSpec) -> StructType:
    """Columns of a stored trusted table, partition column included."""
    return StructType(
        [StructField(c, LongType()) for c in KEY]
        + [
            StructField("id_fonte_recurso", StringType()),
            StructField("nome_fonte_recurso", StringType()),
            StructField(spec.description, StringType()),
            StructField(spec.amount, MONEY_TYPE),
            StructField("dt_insert", TimestampType()),
            StructField("fonte_recursos", StringType()),
            StructField("amount_text", StringType()),
            StructField(OUTCOME, StringType()),
        ]
    )


def outcome_rows(cleaned: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Cleaned rows in the stored shape: trusted columns, and for quarantined rows the landed label and amount text."""
    bad = F.col("amount_status") == INVALID
    return cleaned.select(
        *KEY,
        *spec.trusted_columns,
        F.when(bad, F.col("fonte_recursos")).alias("fonte_recursos"),
        F.when(bad, F.col("amount_text")).alias("amount_text"),
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(KEPT)).alias(OUTCOME),
    )


def kept_rows(stored: DataFrame, spec: LedgerSpec) -> DataFrame:
    """The trusted rows among rows in the stored shape, with positions."""
    return stored.where(F.col(OUTCOME) == KEPT).select(*KEY, *spec.trusted_columns)


def read_trusted(store: LayerStore, spec: LedgerSpec) -> DataFrame:
    """The stored trusted rows of a ledger with positions, appended days included."""
    return kept_rows(store.read(TRUSTED_LAYER, spec.ledger, stored_schema(spec)), spec)


def read_quarantine(store: LayerStore, spec: LedgerSpec) -> DataFrame:
    """The quarantined rows of a ledger, with positions and the label and amount text as landed."""
    rows = store.read(TRUSTED_LAYER, spec.ledger, stored_schema(spec)).where(F.col(OUTCOME) == QUARANTINED)
    return rows.select(*KEY, "fonte_recursos", spec.description, F.col("amount_text").alias(spec.amount), "dt_insert")


def build_trusted(store: LayerStore, raw: DataFrame, spec: LedgerSpec, rate: Decimal) -> DataFrame:
    """Replace the trusted table of a ledger with its quarantine; return the trusted rows.

    The raw rows are read and parsed once: kept and quarantined rows go into
    one snapshot, partitioned by outcome, and each reader prunes to its own
    partition (:func:`read_trusted`, :func:`read_quarantine`).
    """
    store.overwrite_partitioned(outcome_rows(clean_ledger(raw, spec, rate), spec), TRUSTED_LAYER, spec.ledger, OUTCOME)
    return read_trusted(store, spec)


def _run_trusted(spark: SparkSession, data_dir: str, spec: LedgerSpec, load_ts: dt.datetime) -> DataFrame:
    store = LayerStore.for_dataset(spark, data_dir)
    rate = load_rate(spark, data_dir)  # fails here, before anything is written
    raw = load_raw(store, read_lines(spark, data_dir, spec), spec, load_ts)
    return build_trusted(store, raw, spec, rate).select(*spec.trusted_columns)


def trusted_expenses(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Write and return the trusted expenses table (quarantining bad amounts)."""
    return _run_trusted(spark, data_dir, EXPENSES, load_ts)


def trusted_revenues(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Write and return the trusted revenues table (quarantining bad amounts)."""
    return _run_trusted(spark, data_dir, REVENUES, load_ts)


# -- DuckDB SQL stating what the trusted jobs return ------------------------------------------


def amount_norm_sql(column: str) -> str:
    """SQL of the normalised amount text: stripped, dots deleted, comma to dot."""
    return f"translate(regexp_replace({column}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'), ',.', '.')"


def amount_status_sql(column: str) -> str:
    """SQL of the parse status of an amount: 'null', 'valid' or 'invalid'."""
    norm = amount_norm_sql(column)
    return (
        f"CASE WHEN {column} IS NULL OR {norm} = '' THEN 'null' "
        rf"WHEN regexp_full_match({norm}, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST({norm} AS DECIMAL(21,6)) IS NOT NULL "
        "THEN 'valid' ELSE 'invalid' END"
    )


def amount_usd_sql(column: str) -> str:
    """SQL of the parsed dollar amount, null unless valid."""
    norm = amount_norm_sql(column)
    return rf"CASE WHEN regexp_full_match({norm}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({norm} AS DECIMAL(21,6)) END"


def trusted_ctes(spec: LedgerSpec) -> str:
    """CTEs ``typed_<ledger>`` (non-total raw rows with parse status) and ``trusted_<ledger>``.

    Needs the ``rates`` CTE of the rate SQL and the ``raw_<ledger>`` CTE.
    """
    s, d, a = spec.ledger, spec.description, spec.amount
    return rf"""
parsed_{s} AS (
    SELECT *, translate(regexp_replace({a}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'), ',.', '.') AS norm
    FROM raw_{s}
    WHERE {d} IS NOT NULL AND strpos({d}, 'TOTAL') = 0
),
typed_{s} AS (
    SELECT *,
           CASE WHEN {a} IS NULL OR norm = '' THEN 'null'
                WHEN regexp_full_match(norm, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(norm AS DECIMAL(21,6)) IS NOT NULL THEN 'valid'
                ELSE 'invalid' END AS status,
           CASE WHEN regexp_full_match(norm, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(norm AS DECIMAL(21,6)) END AS usd,
           CASE WHEN strpos(fonte_recursos, ' - ') > 0 THEN left(fonte_recursos, strpos(fonte_recursos, ' - ') - 1)
                ELSE fonte_recursos END AS id_fonte_recurso,
           CASE WHEN strpos(fonte_recursos, ' - ') > 0 THEN substr(fonte_recursos, strpos(fonte_recursos, ' - ') + 3) END
               AS nome_fonte_recurso
    FROM parsed_{s}
),
trusted_{s} AS (
    SELECT file_id, line_no, id_fonte_recurso, nome_fonte_recurso, {d}, usd,
           CAST(round(usd * (SELECT rate FROM rates WHERE pair = 'USD-BRL' AND quote_date = DATE '2022-06-22'), 2)
                AS DECIMAL(18,2)) AS {a},
           {LOAD_TS_SQL} AS dt_insert
    FROM typed_{s}
    WHERE status <> 'invalid'
)"""


def pipeline_ctes() -> str:
    """Rate, raw and trusted CTEs of both ledgers plus ``consolidated``."""
    return f"""{RATE_ANSWERS_CTE},{raw_ctes(EXPENSES)},{raw_ctes(REVENUES)},{trusted_ctes(EXPENSES)},{trusted_ctes(REVENUES)},
consolidated AS (
    SELECT e.id_fonte_recurso, e.nome_fonte_recurso, e.total_liquidado, r.total_arrecadado
    FROM (SELECT id_fonte_recurso, nome_fonte_recurso, sum(liquidado) AS total_liquidado
          FROM trusted_despesas GROUP BY id_fonte_recurso, nome_fonte_recurso) e
    JOIN (SELECT nome_fonte_recurso, sum(arrecadado) AS total_arrecadado
          FROM trusted_receitas GROUP BY nome_fonte_recurso) r USING (nome_fonte_recurso)
)"""


TRUSTED_EXPENSES_SQL = f"""WITH {pipeline_ctes()}
SELECT id_fonte_recurso, nome_fonte_recurso, despesa, liquidado, dt_insert FROM trusted_despesas"""

TRUSTED_REVENUES_SQL = f"""WITH {pipeline_ctes()}
SELECT id_fonte_recurso, nome_fonte_recurso, receita, arrecadado, dt_insert FROM trusted_receitas"""
