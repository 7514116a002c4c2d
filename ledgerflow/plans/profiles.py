"""Column profiles of the trusted ledgers: counts, nulls, extremes, spread and quartiles.

Counts, extremes, mean, standard deviation and a quantile sketch come from one
aggregation over the table, which is materialised once. Exact nearest-rank quartiles then take one more
pass, over the values the sketch brackets (see
:func:`ledgerflow.operators.ordering.resolve_quantiles`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerflow.functions.amounts import MONEY_TYPE
from ledgerflow.operators.ordering import quantile_brackets, resolve_quantiles
from ledgerflow.plans.trusted import trusted_frame
from ledgerflow.sources.tables import EXPENSES, REVENUES, LedgerSpec

PROFILE_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("count", LongType()),
        StructField("null_count", LongType()),
        StructField("min_value", StringType()),
        StructField("max_value", StringType()),
        StructField("mean", DoubleType()),
        StructField("stddev", DoubleType()),
        StructField("q25", MONEY_TYPE),
        StructField("q50", MONEY_TYPE),
        StructField("q75", MONEY_TYPE),
    ]
)

QUARTILES = [0.25, 0.5, 0.75]


def profile(trusted: DataFrame, spec: LedgerSpec) -> DataFrame:
    """One row per column of a trusted ledger (dt_insert excluded)."""
    trusted = trusted.drop("dt_insert").checkpoint(eager=True)
    text_columns = ["id_fonte_recurso", "nome_fonte_recurso", spec.description]
    amount = F.col(spec.amount)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in text_columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    aggs += [
        F.count(amount).alias("amount__n"),
        F.min(amount).alias("amount__min"),
        F.max(amount).alias("amount__max"),
        F.sum(amount).alias("amount__sum"),
        F.stddev_samp(amount).alias("amount__sd"),
        quantile_brackets(spec.amount, QUARTILES).alias("amount__brackets"),
    ]
    stats = trusted.agg(*aggs).first()
    rows = stats["__rows"]
    out = []
    for c in text_columns:
        n = stats[f"{c}__n"]
        out.append((c, n, rows - n, stats[f"{c}__min"], stats[f"{c}__max"], None, None, None, None, None))
    n = stats["amount__n"]
    quartiles = resolve_quantiles(trusted, spec.amount, QUARTILES, n, stats["amount__brackets"])
    mean = float(stats["amount__sum"] / n) if n else None
    sd = stats["amount__sd"] if n and n > 1 else None

    def text(v):
        return None if v is None else f"{v:.2f}"

    out.append(
        (spec.amount, n, rows - n, text(stats["amount__min"]), text(stats["amount__max"]), mean, sd, *quartiles)
    )
    return trusted.sparkSession.createDataFrame(out, PROFILE_SCHEMA)


def profile_trusted_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the trusted expenses."""
    return profile(trusted_frame(spark, data_dir, EXPENSES), EXPENSES)


def profile_trusted_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the trusted revenues."""
    return profile(trusted_frame(spark, data_dir, REVENUES), REVENUES)

