"""Reports over the consolidated and trusted tables.

The rankings read the consolidated table regrouped by source name; the means
and line counts read the trusted ledgers, so they include sources the
consolidation's inner join drops. Every ranking is a dense rank: equal values
share a rank and the top-k keeps ties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import INVALID, MONEY_TYPE, TOTAL_TYPE, exact_mean
from ledgerflow.operators.lines import KEY, distinct_lines, last_lines
from ledgerflow.operators.ordering import dense_ranks, leading_rows, ordered_positions, sort_key, top_k_with_ties
from ledgerflow.plans.raw import DEFAULT_LOAD_TS
from ledgerflow.plans.refined import consolidated_frame
from ledgerflow.plans.trusted import clean_landed, cleaned_frame, load_rate, pipeline_ctes, trusted_frame, trusted_rows
from ledgerflow.sources.tables import EXPENSES, EXPORT_FILES, REVENUES, LedgerSpec, read_lines, read_table

NAME = "nome_fonte_recurso"
MARGIN = "margem_bruta"

# The report measures: column shown and ranked.
REVENUE = "total_arrecadado"
EXPENSE = "total_liquidado"


def collapse_by_name(consolidated: DataFrame) -> DataFrame:
    """One row per name: expenses summed over its ids, revenue taken once, id count."""
    return consolidated.groupBy(NAME).agg(
        F.sum(EXPENSE).cast(TOTAL_TYPE).alias(EXPENSE),
        F.max(REVENUE).cast(TOTAL_TYPE).alias(REVENUE),
        F.count_distinct("id_fonte_recurso").alias("id_count"),
    )


def with_margin(by_name: DataFrame) -> DataFrame:
    """Gross margin: revenue minus expense, exact to the cent, negative when spending more."""
    return by_name.withColumn(MARGIN, (F.col(REVENUE) - F.col(EXPENSE)).cast(TOTAL_TYPE))


def source_measures(consolidated: DataFrame) -> DataFrame:
    return with_margin(collapse_by_name(consolidated)).select(NAME, EXPENSE, REVENUE, MARGIN)


def ranked_sources(consolidated: DataFrame, measure: str, k: int, descending: bool) -> DataFrame:
    """Names whose dense rank by ``measure`` is at most ``k``, best first.

    Descending rankings put nulls after all values, ascending ones before.
    """
    # One row per name: materialised once, so the ranking and the join back
    # read the stored rows instead of computing the ledgers twice.
    measures = source_measures(consolidated).select(NAME, measure).checkpoint(eager=True)
    top = top_k_with_ties(measures, measure, k, descending=descending, nulls_first=not descending)
    return top.orderBy("rank", NAME).select(NAME, measure)


def source_rankings_table(consolidated: DataFrame) -> DataFrame:
    """Scorecard per name: the three measures and their six dense ranks."""
    ranks = []
    for measure, label in ((REVENUE, "revenue"), (EXPENSE, "expense"), (MARGIN, "margin")):
        for descending, suffix in ((True, "desc"), (False, "asc")):
            ranks.append((measure, descending, not descending, f"rank_{label}_{suffix}"))
    card = dense_ranks(source_measures(consolidated), ranks)
    return card.select(
        NAME,
        EXPENSE,
        REVENUE,
        MARGIN,
        "rank_revenue_desc",
        "rank_expense_desc",
        "rank_margin_desc",
        "rank_revenue_asc",
        "rank_expense_asc",
        "rank_margin_asc",
    )


def mean_by_source(trusted: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Exact mean amount per line and name, rounded half away from zero; null names group."""
    sums = trusted.groupBy(NAME).agg(F.sum(spec.amount).alias("__sum"), F.count(spec.amount).alias("__n"))
    mean = exact_mean(F.col("__sum"), F.col("__n")).alias(spec.mean)
    return sums.select(NAME, mean).orderBy(F.col(spec.mean).desc_nulls_last(), F.col(NAME).asc_nulls_first())


def multi_sort(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows numbered by expense then revenue, both descending with nulls first."""
    order = [
        sort_key(EXPENSE, descending=True, nulls_first=True),
        sort_key(REVENUE, descending=True, nulls_first=True),
        F.col("id_fonte_recurso").asc_nulls_first(),
        F.col(NAME).asc_nulls_first(),
    ]
    positioned = ordered_positions(consolidated, order, "position")
    return positioned.select("position", "id_fonte_recurso", NAME, EXPENSE, REVENUE).orderBy("position")


def drilldown(consolidated: DataFrame, code: str) -> DataFrame:
    """Consolidated rows of one source code, compared exactly as text."""
    return consolidated.where(F.col("id_fonte_recurso") == F.lit(code))


def both_ledgers(trusted_expenses: DataFrame, trusted_revenues: DataFrame) -> DataFrame:
    """Every non-null name of either ledger with both totals and line counts (full outer join)."""
    e = (
        trusted_expenses.where(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.sum("liquidado").cast(TOTAL_TYPE).alias(EXPENSE), F.count(F.lit(1)).alias("expense_lines"))
    )
    r = (
        trusted_revenues.where(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.sum("arrecadado").cast(TOTAL_TYPE).alias(REVENUE), F.count(F.lit(1)).alias("revenue_lines"))
    )
    return e.join(r, NAME, "full").select(
        NAME,
        EXPENSE,
        REVENUE,
        F.coalesce("expense_lines", F.lit(0)).alias("expense_lines"),
        F.coalesce("revenue_lines", F.lit(0)).alias("revenue_lines"),
    )


def unmatched(trusted_expenses: DataFrame, trusted_revenues: DataFrame) -> DataFrame:
    """Names found in exactly one ledger, with that ledger's total."""
    both = both_ledgers(trusted_expenses, trusted_revenues)
    only_e = both.where(F.col("revenue_lines") == 0).select(NAME, F.lit(EXPENSES.ledger).alias("ledger"), F.col(EXPENSE).alias("total"))
    only_r = both.where(F.col("expense_lines") == 0).select(NAME, F.lit(REVENUES.ledger).alias("ledger"), F.col(REVENUE).alias("total"))
    return only_e.unionByName(only_r)


def largest_lines(trusted_expenses: DataFrame, k: int) -> DataFrame:
    """Expense lines whose amount is among the k largest distinct amounts, with its dense rank."""
    lines = trusted_expenses.where(F.col("liquidado").isNotNull())
    top = top_k_with_ties(lines, "liquidado", k, descending=True, nulls_first=False)
    return top.select("id_fonte_recurso", NAME, "despesa", "liquidado", F.col("rank").cast("int"))


def line_counts(trusted_expenses: DataFrame, trusted_revenues: DataFrame) -> DataFrame:
    """Trusted lines, lines with an amount and zero amounts per ledger and name."""

    def counts(df: DataFrame, spec: LedgerSpec) -> DataFrame:
        amount = F.col(spec.amount)
        return df.groupBy(NAME).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(amount).alias("amounts"),
            F.count_if(amount == 0).alias("zero_amounts"),
        ).select(F.lit(spec.ledger).alias("ledger"), NAME, "lines", "amounts", "zero_amounts")

    return counts(trusted_expenses, EXPENSES).unionByName(counts(trusted_revenues, REVENUES))


def approx_quantiles(trusted_expenses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per name with a bounded-size sketch per group.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    amount = F.col("liquidado")
    return (
        trusted_expenses.where(amount.isNotNull())
        .groupBy(NAME)
        .agg(
            F.count(amount).alias("n"),
            F.percentile_approx(amount, [0.5, 0.9], accuracy).alias("__p"),
        )
        .select(NAME, "n", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"))
    )


def approx_distinct_descriptions_table(
    trusted_expenses: DataFrame, trusted_revenues: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct descriptions per ledger and name."""

    def estimate(df: DataFrame, spec: LedgerSpec) -> DataFrame:
        return df.groupBy(NAME).agg(
            F.approx_count_distinct(spec.description, rsd).alias("distinct_descriptions")
        ).select(F.lit(spec.ledger).alias("ledger"), NAME, "distinct_descriptions")

    return estimate(trusted_expenses, EXPENSES).unionByName(estimate(trusted_revenues, REVENUES))


def rounding_drift(cleaned_expenses: DataFrame, rate) -> DataFrame:
    """Per (id, name): sum of per-line conversions against converting the dollar total once."""
    kept = cleaned_expenses.where(F.col("amount_status") != INVALID)
    sums = kept.groupBy("id_fonte_recurso", NAME).agg(
        F.sum("usd").cast("decimal(38,6)").alias("usd_total"),
        F.sum("liquidado").cast(TOTAL_TYPE).alias("per_line_total"),
    )
    once = F.round(F.col("usd_total") * F.lit(str(rate)).cast("decimal(12,6)"), 2).cast(TOTAL_TYPE)
    return sums.select(
        "id_fonte_recurso",
        NAME,
        "usd_total",
        "per_line_total",
        once.alias("once_total"),
        (F.col("per_line_total") - once).cast(TOTAL_TYPE).alias("drift"),
    )


def ledger_amounts(trusted_expenses: DataFrame, trusted_revenues: DataFrame) -> DataFrame:
    """Both ledgers' rows under one another: code, name, and the amount in its own ledger's column."""
    none = F.lit(None).cast(MONEY_TYPE)
    source = ["id_fonte_recurso", NAME]
    expenses = trusted_expenses.select(*source, "liquidado", none.alias("arrecadado"), F.lit(EXPENSES.ledger).alias("ledger"))
    revenues = trusted_revenues.select(*source, none.alias("liquidado"), "arrecadado", F.lit(REVENUES.ledger).alias("ledger"))
    return expenses.unionByName(revenues)


def consolidate_by_code(trusted_expenses: DataFrame, trusted_revenues: DataFrame) -> DataFrame:
    """Expense and revenue totals of every funding-source code found in both ledgers, with the names it has."""
    amounts = ledger_amounts(trusted_expenses, trusted_revenues).where(F.col("id_fonte_recurso").isNotNull())
    return (
        amounts.groupBy("id_fonte_recurso")
        .agg(
            F.sort_array(F.collect_set(NAME)).alias("names"),
            F.sum("liquidado").cast(TOTAL_TYPE).alias(EXPENSE),
            F.sum("arrecadado").cast(TOTAL_TYPE).alias(REVENUE),
            (F.min("ledger") != F.max("ledger")).alias("in_both"),
        )
        .where("in_both")
        .drop("in_both")
    )


def _share(part: Column, whole: Column) -> Column:
    """``part / whole`` as an unrounded fraction; null when either is null or the whole is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def shares_of_totals(trusted_expenses: DataFrame, trusted_revenues: DataFrame) -> DataFrame:
    """Each source name's totals and their shares of all expenses and all revenues."""
    totals = (
        ledger_amounts(trusted_expenses, trusted_revenues)
        .groupBy(NAME)
        .agg(F.sum("liquidado").cast(TOTAL_TYPE).alias(EXPENSE), F.sum("arrecadado").cast(TOTAL_TYPE).alias(REVENUE))
        .checkpoint(eager=True)
    )
    whole = totals.agg(F.sum(EXPENSE).alias("e"), F.sum(REVENUE).alias("r")).first()
    return totals.select(
        NAME,
        EXPENSE,
        _share(F.col(EXPENSE), F.lit(whole["e"])).alias("expense_share"),
        REVENUE,
        _share(F.col(REVENUE), F.lit(whole["r"])).alias("revenue_share"),
    )


def breakdown_by_description(trusted: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Lines, total and share of each description within its funding-source name."""
    parts = (
        trusted.groupBy(NAME, F.col(spec.description).alias("description"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(spec.amount).cast(TOTAL_TYPE).alias("total"))
        .checkpoint(eager=True)
    )
    sums = parts.groupBy(F.col(NAME).alias("__name")).agg(F.sum("total").alias("__whole"))
    return parts.join(sums, parts[NAME].eqNullSafe(sums["__name"])).select(
        F.lit(spec.ledger).alias("ledger"), NAME, "description", "lines", "total", _share(F.col("total"), F.col("__whole")).alias("share")
    )


# -- (spark, data_dir) entry points --------------------------------------------------


def consolidated_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense and revenue totals matched on the funding-source code instead of the name."""
    return consolidate_by_code(*_trusted_pair(spark, data_dir))


def source_share_of_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each funding source's share of all expenses and of all revenues."""
    return shares_of_totals(*_trusted_pair(spark, data_dir))


def source_breakdown_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each funding source's money is spent on and comes from."""
    expenses, revenues = _trusted_pair(spark, data_dir)
    return breakdown_by_description(expenses, EXPENSES).unionByName(breakdown_by_description(revenues, REVENUES))


def _consolidated(spark, data_dir, load_ts=DEFAULT_LOAD_TS):
    return consolidated_frame(spark, data_dir, load_ts)


def _trusted_pair(spark, data_dir, load_ts=DEFAULT_LOAD_TS):
    rate = load_rate(spark, data_dir)
    return (
        trusted_frame(spark, data_dir, EXPENSES, load_ts, rate),
        trusted_frame(spark, data_dir, REVENUES, load_ts, rate),
    )


def collapse_by_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated rows regrouped by source name."""
    return collapse_by_name(_consolidated(spark, data_dir))


def gross_margin_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus expense per source name found in both ledgers."""
    return with_margin(collapse_by_name(_consolidated(spark, data_dir))).select(NAME, MARGIN)


def consolidated_multi_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated table numbered by expense then revenue, descending, nulls first."""
    return multi_sort(_consolidated(spark, data_dir))


def top_revenue_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sources with the k highest revenue totals, ties kept."""
    return ranked_sources(_consolidated(spark, data_dir), REVENUE, k, descending=True)


def top_expense_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sources with the k highest expense totals, ties kept."""
    return ranked_sources(_consolidated(spark, data_dir), EXPENSE, k, descending=True)


def best_margin_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sources with the k best gross margins, ties kept."""
    return ranked_sources(_consolidated(spark, data_dir), MARGIN, k, descending=True)


def bottom_revenue_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sources with the k lowest revenue totals, zero included, ties kept."""
    return ranked_sources(_consolidated(spark, data_dir), REVENUE, k, descending=False)


def bottom_expense_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sources with the k lowest expense totals, ties kept."""
    return ranked_sources(_consolidated(spark, data_dir), EXPENSE, k, descending=False)


def worst_margin_sources(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sources with the k worst gross margins, ties kept."""
    return ranked_sources(_consolidated(spark, data_dir), MARGIN, k, descending=False)


def source_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard row per source name with the six dense ranks."""
    return source_rankings_table(_consolidated(spark, data_dir))


def mean_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean collected amount per revenue line and source name."""
    return mean_by_source(trusted_frame(spark, data_dir, REVENUES), REVENUES)


def mean_expense_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean settled amount per expense line and source name."""
    return mean_by_source(trusted_frame(spark, data_dir, EXPENSES), EXPENSES)


def source_drilldown(spark: SparkSession, data_dir: str, code: str = "001") -> DataFrame:
    """Consolidated totals of one source code."""
    return drilldown(_consolidated(spark, data_dir), code)


def source_totals_both_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source name of either ledger with both totals."""
    return both_ledgers(*_trusted_pair(spark, data_dir))


def unmatched_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source names the consolidation's inner join drops."""
    return unmatched(*_trusted_pair(spark, data_dir))


def leading_expense_lines(lines: DataFrame, rate, k: int) -> DataFrame:
    """The trusted expense lines that can hold one of the k largest amounts.

    Copies of lines are removed last, among the few rows left, so descriptions of other lines are never shuffled.
    """
    landed = clean_landed(lines, EXPENSES, rate, DEFAULT_LOAD_TS).where(F.col("liquidado").isNotNull())
    largest = leading_rows(landed.join(last_lines(lines), KEY, "left_anti"), "liquidado", k, descending=True, nulls_first=False)
    return trusted_rows(distinct_lines(largest), EXPENSES)


def top_expense_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The largest single expense lines in reais, ties kept."""
    lines = read_lines(spark, data_dir, EXPENSES)
    return largest_lines(leading_expense_lines(lines, load_rate(spark, data_dir), k), k)


def source_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted line counts per ledger and source name."""
    return line_counts(*_trusted_pair(spark, data_dir))


def approx_amount_quantiles_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of expense amounts per source name."""
    return approx_quantiles(trusted_frame(spark, data_dir, EXPENSES))


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct descriptions per ledger and source name."""
    return approx_distinct_descriptions_table(*_trusted_pair(spark, data_dir))


def conversion_rounding_drift(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Drift between per-line conversion and converting each source's dollar total once."""
    rate = load_rate(spark, data_dir)
    return rounding_drift(cleaned_frame(spark, data_dir, EXPENSES, load_ts, rate), rate)


def per_entity(trusted_expenses: DataFrame, trusted_revenues: DataFrame, files: DataFrame) -> DataFrame:
    """Consolidation by source name done separately for each reporting unit.

    Lines are first summed per file, so only one row per (file, source) meets
    the manifest; the per-unit totals are then summed from those.
    """
    units = files.select("file_id", "entity_code")
    e = (
        trusted_expenses.groupBy("file_id", "id_fonte_recurso", NAME)
        .agg(F.sum("liquidado").alias("__s"))
        .join(units, "file_id")
        .groupBy("entity_code", "id_fonte_recurso", NAME)
        .agg(F.sum("__s").cast(TOTAL_TYPE).alias(EXPENSE))
    )
    r = (
        trusted_revenues.groupBy("file_id", NAME)
        .agg(F.sum("arrecadado").alias("__s"))
        .join(units, "file_id")
        .groupBy("entity_code", NAME)
        .agg(F.sum("__s").cast(TOTAL_TYPE).alias(REVENUE))
    )
    return e.join(r, ["entity_code", NAME]).select("entity_code", "id_fonte_recurso", NAME, EXPENSE, REVENUE)


def consolidated_per_entity(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Expense and revenue totals by source name for each reporting unit."""
    rate = load_rate(spark, data_dir)
    return per_entity(
        trusted_frame(spark, data_dir, EXPENSES, load_ts, rate, keep_position=True),
        trusted_frame(spark, data_dir, REVENUES, load_ts, rate, keep_position=True),
        read_table(spark, data_dir, EXPORT_FILES),
    )


# -- DuckDB SQL stating what the reports return, over views named as the landing tables --

REPORT_CTES = pipeline_ctes() + """,
by_name AS (
    SELECT nome_fonte_recurso, sum(total_liquidado) AS total_liquidado, max(total_arrecadado) AS total_arrecadado,
           count(DISTINCT id_fonte_recurso) AS id_count
    FROM consolidated GROUP BY nome_fonte_recurso
),
measures AS (
    SELECT nome_fonte_recurso, total_liquidado, total_arrecadado, total_arrecadado - total_liquidado AS margem_bruta
    FROM by_name
)"""

COLLAPSE_BY_NAME_SQL = f"""WITH {REPORT_CTES}
SELECT nome_fonte_recurso, total_liquidado, total_arrecadado, id_count FROM by_name"""

GROSS_MARGIN_BY_SOURCE_SQL = f"WITH {REPORT_CTES}\nSELECT nome_fonte_recurso, margem_bruta FROM measures"

CONSOLIDATED_MULTI_SORT_SQL = f"""WITH {REPORT_CTES}
SELECT row_number() OVER (ORDER BY total_liquidado DESC NULLS FIRST, total_arrecadado DESC NULLS FIRST,
                          id_fonte_recurso ASC NULLS FIRST, nome_fonte_recurso ASC NULLS FIRST) AS position,
       id_fonte_recurso, nome_fonte_recurso, total_liquidado, total_arrecadado
FROM consolidated"""


def _ranked_sql(measure: str, descending: bool, k: int = 5) -> str:
    order = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    return f"""WITH {REPORT_CTES}
SELECT nome_fonte_recurso, {measure} FROM (
    SELECT nome_fonte_recurso, {measure}, dense_rank() OVER (ORDER BY {measure} {order}) AS rk FROM measures
) WHERE rk <= {k}"""


TOP_REVENUE_SOURCES_SQL = _ranked_sql(REVENUE, True)
TOP_EXPENSE_SOURCES_SQL = _ranked_sql(EXPENSE, True)
BEST_MARGIN_SOURCES_SQL = _ranked_sql(MARGIN, True)
BOTTOM_REVENUE_SOURCES_SQL = _ranked_sql(REVENUE, False)
BOTTOM_EXPENSE_SOURCES_SQL = _ranked_sql(EXPENSE, False)
WORST_MARGIN_SOURCES_SQL = _ranked_sql(MARGIN, False)

SOURCE_RANKINGS_SQL = f"""WITH {REPORT_CTES}
SELECT nome_fonte_recurso, total_liquidado, total_arrecadado, margem_bruta,
       CAST(dense_rank() OVER (ORDER BY total_arrecadado DESC NULLS LAST) AS INTEGER) AS rank_revenue_desc,
       CAST(dense_rank() OVER (ORDER BY total_liquidado DESC NULLS LAST) AS INTEGER) AS rank_expense_desc,
       CAST(dense_rank() OVER (ORDER BY margem_bruta DESC NULLS LAST) AS INTEGER) AS rank_margin_desc,
       CAST(dense_rank() OVER (ORDER BY total_arrecadado ASC NULLS FIRST) AS INTEGER) AS rank_revenue_asc,
       CAST(dense_rank() OVER (ORDER BY total_liquidado ASC NULLS FIRST) AS INTEGER) AS rank_expense_asc,
       CAST(dense_rank() OVER (ORDER BY margem_bruta ASC NULLS FIRST) AS INTEGER) AS rank_margin_asc
FROM measures"""


def _mean_sql(spec: LedgerSpec) -> str:
    return f"""WITH {REPORT_CTES}
SELECT nome_fonte_recurso,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) END
           AS {spec.mean}
FROM (SELECT nome_fonte_recurso, CAST(sum({spec.amount}) * 100 AS HUGEINT) AS s, count({spec.amount}) AS n
      FROM trusted_{spec.ledger} GROUP BY nome_fonte_recurso)"""


MEAN_REVENUE_BY_SOURCE_SQL = _mean_sql(REVENUES)
MEAN_EXPENSE_BY_SOURCE_SQL = _mean_sql(EXPENSES)

SOURCE_DRILLDOWN_SQL = f"""WITH {REPORT_CTES}
SELECT id_fonte_recurso, nome_fonte_recurso, total_liquidado, total_arrecadado FROM consolidated
WHERE id_fonte_recurso = '001'"""

BOTH_LEDGERS_CTE = """,
expense_by_name AS (
    SELECT nome_fonte_recurso, sum(liquidado) AS total_liquidado, count(*) AS expense_lines
    FROM trusted_despesas WHERE nome_fonte_recurso IS NOT NULL GROUP BY nome_fonte_recurso
),
revenue_by_name AS (
    SELECT nome_fonte_recurso, sum(arrecadado) AS total_arrecadado, count(*) AS revenue_lines
    FROM trusted_receitas WHERE nome_fonte_recurso IS NOT NULL GROUP BY nome_fonte_recurso
),
both_ledgers AS (
    SELECT nome_fonte_recurso, total_liquidado, total_arrecadado,
           coalesce(expense_lines, 0) AS expense_lines, coalesce(revenue_lines, 0) AS revenue_lines
    FROM expense_by_name FULL OUTER JOIN revenue_by_name USING (nome_fonte_recurso)
)"""

SOURCE_TOTALS_BOTH_LEDGERS_SQL = f"WITH {REPORT_CTES}{BOTH_LEDGERS_CTE}\nSELECT * FROM both_ledgers"

UNMATCHED_SOURCES_SQL = f"""WITH {REPORT_CTES}{BOTH_LEDGERS_CTE}
SELECT nome_fonte_recurso, 'despesas' AS ledger, total_liquidado AS total FROM both_ledgers WHERE revenue_lines = 0
UNION ALL
SELECT nome_fonte_recurso, 'receitas' AS ledger, total_arrecadado AS total FROM both_ledgers WHERE expense_lines = 0"""

TOP_EXPENSE_LINES_SQL = f"""WITH {REPORT_CTES}
SELECT id_fonte_recurso, nome_fonte_recurso, despesa, liquidado, rank FROM (
    SELECT *, CAST(dense_rank() OVER (ORDER BY liquidado DESC) AS INTEGER) AS rank
    FROM trusted_despesas WHERE liquidado IS NOT NULL
) WHERE rank <= 10"""

SOURCE_LINE_COUNTS_SQL = f"""WITH {REPORT_CTES}
SELECT 'despesas' AS ledger, nome_fonte_recurso, count(*) AS lines, count(liquidado) AS amounts,
       count(*) FILTER (WHERE liquidado = 0) AS zero_amounts
FROM trusted_despesas GROUP BY nome_fonte_recurso
UNION ALL
SELECT 'receitas', nome_fonte_recurso, count(*), count(arrecadado), count(*) FILTER (WHERE arrecadado = 0)
FROM trusted_receitas GROUP BY nome_fonte_recurso"""

CONVERSION_ROUNDING_DRIFT_SQL = f"""WITH {REPORT_CTES},
usd_rate AS (SELECT rate FROM rates WHERE pair = 'USD-BRL' AND quote_date = DATE '2022-06-22'),
sums AS (
    SELECT id_fonte_recurso, nome_fonte_recurso, CAST(sum(usd) AS DECIMAL(38,6)) AS usd_total,
           sum(liquidado) AS per_line_total
    FROM trusted_despesas GROUP BY id_fonte_recurso, nome_fonte_recurso
)
SELECT id_fonte_recurso, nome_fonte_recurso, usd_total, per_line_total,
       round(usd_total * (SELECT rate FROM usd_rate), 2) AS once_total,
       per_line_total - round(usd_total * (SELECT rate FROM usd_rate), 2) AS drift
FROM sums"""

CONSOLIDATED_PER_ENTITY_SQL = f"""WITH {REPORT_CTES},
e AS (
    SELECT f.entity_code, t.id_fonte_recurso, t.nome_fonte_recurso, sum(t.liquidado) AS total_liquidado
    FROM trusted_despesas t JOIN export_files f USING (file_id)
    GROUP BY f.entity_code, t.id_fonte_recurso, t.nome_fonte_recurso
),
r AS (
    SELECT f.entity_code, t.nome_fonte_recurso, sum(t.arrecadado) AS total_arrecadado
    FROM trusted_receitas t JOIN export_files f USING (file_id)
    GROUP BY f.entity_code, t.nome_fonte_recurso
)
SELECT entity_code, id_fonte_recurso, nome_fonte_recurso, total_liquidado, total_arrecadado
FROM e JOIN r USING (entity_code, nome_fonte_recurso)"""

_AMOUNTS_CTE = """amounts AS (
    SELECT id_fonte_recurso, nome_fonte_recurso, liquidado, NULL AS arrecadado, 'despesas' AS ledger FROM trusted_despesas
    UNION ALL
    SELECT id_fonte_recurso, nome_fonte_recurso, NULL, arrecadado, 'receitas' FROM trusted_receitas
)"""

CONSOLIDATED_BY_CODE_SQL = f"""WITH {pipeline_ctes()}, {_AMOUNTS_CTE}
SELECT id_fonte_recurso,
       coalesce(list_sort(list(DISTINCT nome_fonte_recurso) FILTER (WHERE nome_fonte_recurso IS NOT NULL)), []) AS names,
       sum(liquidado) AS total_liquidado, sum(arrecadado) AS total_arrecadado
FROM amounts WHERE id_fonte_recurso IS NOT NULL
GROUP BY id_fonte_recurso HAVING count(DISTINCT ledger) = 2"""

SOURCE_SHARE_OF_TOTALS_SQL = f"""WITH {pipeline_ctes()}, {_AMOUNTS_CTE}
SELECT nome_fonte_recurso, sum(liquidado) AS total_liquidado,
       CAST(sum(liquidado) AS DOUBLE) / nullif(CAST((SELECT sum(liquidado) FROM amounts) AS DOUBLE), 0) AS expense_share,
       sum(arrecadado) AS total_arrecadado,
       CAST(sum(arrecadado) AS DOUBLE) / nullif(CAST((SELECT sum(arrecadado) FROM amounts) AS DOUBLE), 0) AS revenue_share
FROM amounts GROUP BY nome_fonte_recurso"""

SOURCE_BREAKDOWN_BY_DESCRIPTION_SQL = f"""WITH {pipeline_ctes()}, described AS (
    SELECT 'despesas' AS ledger, nome_fonte_recurso, despesa AS description, liquidado AS amount FROM trusted_despesas
    UNION ALL
    SELECT 'receitas', nome_fonte_recurso, receita, arrecadado FROM trusted_receitas
), parts AS (
    SELECT ledger, nome_fonte_recurso, description, count(*) AS lines, sum(amount) AS total FROM described GROUP BY ALL
)
SELECT *, CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY ledger, nome_fonte_recurso) AS DOUBLE), 0) AS share
FROM parts"""
