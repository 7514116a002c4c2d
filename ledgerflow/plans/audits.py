"""Data-quality audits of the landing tables and the layers built from them.

Every audit scans the line tables once per ledger and aggregates before any
join, so per-file and per-source figures meet the small manifest rather than
the lines themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import INVALID, USD_TYPE, VALID, amount_status, convert, parse_amount, strip_white_space
from ledgerflow.functions.labels import REPLACEMENT_CHARACTER, has_replacement_character, split_label
from ledgerflow.operators.lines import (
    KEY,
    distinct_lines,
    exclusion_reason,
    is_total_row,
    last_lines,
    raw_lines_where,
)
from ledgerflow.plans.raw import WHITE_SPACE_CLASS, raw_ctes
from ledgerflow.plans.trusted import amount_status_sql, amount_usd_sql, load_rate, pipeline_ctes
from ledgerflow.sources.tables import EXPENSES, EXPORT_FILES, LEDGERS, REVENUES, LedgerSpec, read_lines, read_table

SIX = "decimal(28,6)"


def _by_ledger(spark: SparkSession, data_dir: str, build) -> DataFrame:
    """Union of ``build(lines, spec)`` over both ledgers."""
    frames = [build(read_lines(spark, data_dir, spec), spec) for spec in LEDGERS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- cell and line audits ----------------------------------------------------------------


def replacement_cells(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Cells holding U+FFFD, one row per (line, column); a single scan per ledger.

    Lines without a damaged cell are filtered out before the cells are
    exploded, and copies are collapsed only among the damaged cells.
    """
    damaged = F.lit(False)
    for c in spec.text_columns:
        damaged = damaged | F.coalesce(has_replacement_character(F.col(c)), F.lit(False))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in spec.text_columns])
    return (
        lines.where(damaged)
        .select(*KEY, F.inline(cells))
        .where(F.col("value").contains(REPLACEMENT_CHARACTER))
        .dropDuplicates([*KEY, "column_name"])
        .select(F.lit(spec.ledger).alias("ledger"), *KEY, "column_name", "value")
    )


def head_lines(lines: DataFrame, n: int) -> DataFrame:
    """First n distinct lines in (file_id, line_no) order.

    Every file holds at least one line, so the first n lines lie in the n
    smallest file ids. Those ids are found from per-task distinct file ids
    (one small row per file and task), and only their lines' keys are
    deduplicated and sorted; the top-n keys then select the lines read in
    full. Both broadcast sides hold at most n rows.
    """
    first_files = lines.select("file_id").distinct().orderBy("file_id").limit(n)
    candidates = lines.join(F.broadcast(first_files), "file_id", "left_semi")
    first_keys = candidates.select(*KEY).distinct().orderBy(*KEY).limit(n)
    return distinct_lines(candidates.join(F.broadcast(first_keys), KEY, "left_semi")).orderBy(*KEY)


def tail_lines(lines: DataFrame, n: int) -> DataFrame:
    """Each file's n lines with the highest line_no.

    Copies of a line share a dense rank, so they need not be removed first, and
    Spark applies the per-file limit before the shuffle: a large file sends at
    most n keys, with their copies, per task.
    """
    last = lines.select(*KEY).withColumn(
        "__rank", F.dense_rank().over(Window.partitionBy("file_id").orderBy(F.col("line_no").desc()))
    ).where(F.col("__rank") <= n).drop("__rank")
    return distinct_lines(lines.join(last, KEY, "left_semi"))


def footer_rows(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """The last line of every file, the one the raw load drops by position."""
    last = distinct_lines(lines.join(last_lines(lines), KEY, "left_semi"))
    return last.select(
        F.lit(spec.ledger).alias("ledger"),
        *KEY,
        "fonte_recursos",
        F.col(spec.description).alias("description"),
        F.col(spec.amount).alias("amount_text"),
    )


def excluded_rows(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Raw lines the trusted jobs drop as totals or for a missing description."""
    desc = F.col(spec.description)
    return raw_lines_where(lines, is_total_row(desc)).select(
        F.lit(spec.ledger).alias("ledger"),
        *KEY,
        desc.alias("description"),
        F.col(spec.amount).alias("amount_text"),
        exclusion_reason(desc).alias("reason"),
    )


def parse_failures(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Raw, non-total lines whose amount text is not a number."""
    amount = F.col(spec.amount)
    failing = ~is_total_row(F.col(spec.description)) & (amount_status(amount) == INVALID)
    return raw_lines_where(lines, failing).select(
        F.lit(spec.ledger).alias("ledger"), *KEY, "fonte_recursos", amount.alias("amount_text")
    )


def repeated_lines(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """(file_id, line_no) stored more than once, with the number of copies."""
    return (
        lines.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(spec.ledger).alias("ledger"), *KEY, "copies")
    )


def content_digest(columns: list[str]):
    """A 64-bit digest of a line's text cells; where nulls sit is part of it."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def same_content(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Groups of two or more lines of one file with identical text cells (nulls equal).

    Two phases keep the wide shuffle small. Lines are first grouped by file
    and a digest of their cells, which moves a key and a number per line;
    only lines whose digest repeats in their file are candidates. Equal cells
    give equal digests, so no group is missed, and the candidates are then
    grouped exactly on their cells, which drops any digest collision.
    """
    cells = spec.text_columns
    digested = lines.withColumn("__digest", content_digest(cells))
    narrow = digested.select(*KEY, "__digest")
    candidates = (
        distinct_lines(narrow)
        .join(last_lines(lines), KEY, "left_anti")
        .groupBy("file_id", "__digest")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= 2)
        .select("file_id", "__digest")
    )
    chosen = digested.join(candidates, ["file_id", "__digest"], "left_semi")
    # The footer is each file's last line among all its lines, not among the candidates.
    return (
        distinct_lines(chosen)
        .join(last_lines(lines), KEY, "left_anti")
        .groupBy("file_id", *cells)
        .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("line_count"))
        .where(F.col("line_count") >= 2)
        .select(F.lit(spec.ledger).alias("ledger"), "file_id", "first_line", "line_count")
    )


def control_totals(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Each file's closing amount against the exact sum of its detail lines, in dollars.

    Copies of a line are identical, so each line is reduced to its subtotal
    flag, parse status and parsed amount before copies are collapsed.
    """
    amount = F.col(spec.amount)
    parsed = distinct_lines(
        lines.select(
            *KEY,
            is_total_row(F.col(spec.description)).alias("__total"),
            amount_status(amount).alias("__status"),
            parse_amount(amount).alias("__usd"),
        )
    )
    last = last_lines(lines)
    status = F.col("__status")
    detail = (
        parsed.join(last, KEY, "left_anti")
        .where(~F.col("__total"))
        .groupBy("file_id")
        .agg(
            F.sum(F.when(status == VALID, F.col("__usd"))).cast(SIX).alias("detail_sum"),
            F.count_if(status == INVALID).alias("invalid_count"),
        )
    )
    footer = parsed.join(last, KEY, "left_semi").select("file_id", F.col("__usd").cast(SIX).alias("footer_amount"))
    detail_sum = F.coalesce(F.col("detail_sum"), F.lit(0).cast(SIX))
    return footer.join(detail, "file_id", "left").select(
        F.lit(spec.ledger).alias("ledger"),
        "file_id",
        "footer_amount",
        detail_sum.alias("detail_sum"),
        (F.col("footer_amount") - detail_sum).cast(SIX).alias("difference"),
        F.coalesce(F.col("invalid_count"), F.lit(0)).cast("bigint").alias("invalid_count"),
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw label with its code, name and line counts in both ledgers."""
    counts = {}
    for spec in LEDGERS:
        lines = read_lines(spark, data_dir, spec)
        # Only the key and the label travel through the copy collapse.
        labelled = lines.select(*KEY, "fonte_recursos")
        raw = distinct_lines(labelled).join(last_lines(lines), KEY, "left_anti")
        counts[spec.ledger] = (
            raw.where(F.col("fonte_recursos").isNotNull())
            .groupBy("fonte_recursos")
            .agg(F.count(F.lit(1)).alias(f"{spec.ledger}_n"))
        )
    both = counts[EXPENSES.ledger].join(counts[REVENUES.ledger], "fonte_recursos", "full")
    code, name = split_label(F.col("fonte_recursos"))
    return both.select(
        "fonte_recursos",
        code.alias("id_fonte_recurso"),
        name.alias("nome_fonte_recurso"),
        F.coalesce(F.col("despesas_n"), F.lit(0)).alias("expense_line_count"),
        F.coalesce(F.col("receitas_n"), F.lit(0)).alias("revenue_line_count"),
    )


# -- manifest audits -----------------------------------------------------------------------


def file_ids_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (file_id, ledger) of the line tables; one small row per file."""
    return _by_ledger(spark, data_dir, lambda lines, spec: lines.select("file_id").distinct().withColumn("ledger", F.lit(spec.ledger)))


def manifest_problems(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Lines of unknown or wrong-ledger files, and registered files without lines."""
    registered = files.select("file_id", F.col("ledger").alias("registered_ledger"))
    from_lines = landed.join(registered, "file_id", "left").where(
        F.col("registered_ledger").isNull() | (F.col("registered_ledger") != F.col("ledger"))
    ).select(
        "file_id",
        "ledger",
        F.when(F.col("registered_ledger").isNull(), F.lit("unregistered")).otherwise(F.lit("wrong_ledger")).alias("issue"),
    )
    empty = files.join(landed, ["file_id", "ledger"], "left_anti").select("file_id", "ledger", F.lit("no_lines").alias("issue"))
    return from_lines.unionByName(empty)


def file_summary(spark: SparkSession, data_dir: str, files: DataFrame) -> DataFrame:
    """One quality row per registered export file, counted from its ledger's line table."""

    def per_file(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
        landed = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("landed_rows"))
        damaged = F.greatest(*[F.coalesce(has_replacement_character(F.col(c)), F.lit(False)).cast("int") for c in spec.text_columns])
        total = is_total_row(F.col(spec.description))
        invalid = ~total & (amount_status(F.col(spec.amount)) == INVALID)
        # Copies are identical: reduce each line to three flags before collapsing them.
        flags = distinct_lines(
            lines.select(*KEY, damaged.alias("__fffd"), total.alias("__total"), invalid.alias("__invalid"))
        )
        per_line = flags.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("__fffd").alias("fffd_lines"))
        raw_counts = flags.join(last_lines(lines), KEY, "left_anti").groupBy("file_id").agg(
            F.count_if("__total").alias("total_lines"), F.count_if("__invalid").alias("invalid_amounts")
        )
        return (
            landed.join(per_line, "file_id")
            .join(raw_counts, "file_id", "left")
            .withColumn("ledger", F.lit(spec.ledger))
        )

    counts = _by_ledger(spark, data_dir, per_file)
    zero = F.lit(0).cast("bigint")
    return files.join(counts, ["file_id", "ledger"], "left").select(
        "file_id",
        "ledger",
        "entity_code",
        "declared_encoding",
        F.coalesce("landed_rows", zero).alias("landed_rows"),
        F.coalesce("lines", zero).alias("lines"),
        F.greatest(F.coalesce("lines", zero) - 1, zero).alias("raw_lines"),
        F.coalesce("total_lines", zero).alias("total_lines"),
        F.coalesce("invalid_amounts", zero).alias("invalid_amounts"),
        F.coalesce("fffd_lines", zero).cast("bigint").alias("fffd_lines"),
    )


def row_reconciliation(spark: SparkSession, data_dir: str, rate) -> DataFrame:
    """Row counts per ledger from landing through raw to trusted.

    Copies of a line are identical, so each line becomes one row of flags, and one aggregation counts them all.
    """

    def counts(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
        text = F.col(spec.amount)
        unreadable = (amount_status(text) == INVALID) | (parse_amount(text).isNotNull() & convert(parse_amount(text), rate).isNull())
        flags = lines.select(*KEY, is_total_row(F.col(spec.description)).alias("total"), unreadable.alias("bad"))
        each = flags.groupBy(*KEY).agg(F.count("*").alias("copies"), F.first("total").alias("total"), F.first("bad").alias("bad"))
        marked = each.join(last_lines(lines).withColumn("last", F.lit(True)), KEY, "left")
        raw, detail = F.col("last").isNull(), F.col("last").isNull() & ~F.col("total")
        out = marked.agg(
            F.sum("copies").alias("landed_rows"), F.count("*").alias("lines"), F.count("last").alias("footers"),
            F.count_if(raw).alias("raw_rows"), F.count_if(raw & F.col("total")).alias("total_rows"),
            F.count_if(detail & F.col("bad")).alias("quarantined"), F.count_if(detail & ~F.col("bad")).alias("trusted_rows"),
        )
        return out.select(F.lit(spec.ledger).alias("ledger"), F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"), *out.columns[1:])

    return _by_ledger(spark, data_dir, counts)


# An amount's digits, ungrouped or in groups of three, and its fraction; first with Brazilian, then with US marks.
BRAZILIAN_AMOUNT = r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?"
US_AMOUNT = r"-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?"


def misread(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Detail lines whose amount is valid but not in Brazilian format.

    Every ``.`` of an amount is deleted when it is read, so ``12.5`` becomes 125 and ``1,234.56`` becomes
    1.23456. ``read_as`` is that number, ``us_amount`` the one that the text means in US format, if it is.
    """
    text = F.col(spec.amount)
    bare = strip_white_space(text)
    wrong = (amount_status(text) == VALID) & ~bare.rlike(f"^(?:{BRAZILIAN_AMOUNT})$")
    us = F.when(bare.rlike(f"^(?:{US_AMOUNT})$"), F.replace(bare, F.lit(","), F.lit("")).try_cast(USD_TYPE))
    found = raw_lines_where(lines, ~is_total_row(F.col(spec.description)) & wrong)
    return found.select(
        F.lit(spec.ledger).alias("ledger"), *KEY, text.alias("amount_text"),
        parse_amount(text).cast(SIX).alias("read_as"), us.cast(SIX).alias("us_amount"),
    )


def single_ledger_entities(files: DataFrame) -> DataFrame:
    """Reporting units with files of exactly one ledger."""
    return (
        files.groupBy("entity_code")
        .agg(F.count_distinct("ledger").alias("__ledgers"), F.min("ledger").alias("ledger"), F.count(F.lit(1)).alias("files"))
        .where(F.col("__ledgers") == 1)
        .select("entity_code", "ledger", "files")
    )


def late_files(files: DataFrame, max_delay: dt.timedelta) -> DataFrame:
    """Files uploaded more than ``max_delay`` after they were exported."""
    micros = F.unix_micros("uploaded_at") - F.unix_micros("exported_at")
    return files.where(micros > int(max_delay / dt.timedelta(microseconds=1))).select(
        "file_id",
        "ledger",
        "entity_code",
        "exported_at",
        "uploaded_at",
        F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


# -- (spark, data_dir) entry points ----------------------------------------------------------


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of both ledgers that hold U+FFFD."""
    return _by_ledger(spark, data_dir, replacement_cells)


def export_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First n expense lines in upload and file order."""
    return head_lines(read_lines(spark, data_dir, EXPENSES), n)


def export_tail(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Last n lines of every expense export file."""
    return tail_lines(read_lines(spark, data_dir, EXPENSES), n)


def footer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line the raw load drops from each file."""
    return _by_ledger(spark, data_dir, footer_rows)


def excluded_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the trusted jobs drop as totals or for a missing description."""
    return _by_ledger(spark, data_dir, excluded_rows)


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose amount text the trusted jobs quarantine."""
    return _by_ledger(spark, data_dir, parse_failures)


def misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts that the trusted jobs accept although they aren't in Brazilian format, with what they were meant to be."""
    return _by_ledger(spark, data_dir, misread)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ingested more than once."""
    return _by_ledger(spark, data_dir, repeated_lines)


def same_content_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of one file with identical cells at different positions."""
    return _by_ledger(spark, data_dir, same_content)


def footer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing total of each export against the sum of its lines."""
    return _by_ledger(spark, data_dir, control_totals)


def source_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of raw funding-source labels split into code and name."""
    return label_dictionary(spark, data_dir)


def manifest_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a matching registered file and files without lines."""
    return manifest_problems(read_table(spark, data_dir, EXPORT_FILES), file_ids_by_ledger(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality row per registered export file."""
    return file_summary(spark, data_dir, read_table(spark, data_dir, EXPORT_FILES))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per ledger from landing through raw to trusted."""
    return row_reconciliation(spark, data_dir, load_rate(spark, data_dir))


def entity_ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting units that landed only one of the two ledgers."""
    return single_ledger_entities(read_table(spark, data_dir, EXPORT_FILES))


def late_export_report(spark: SparkSession, data_dir: str, max_delay: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Export files that landed more than max_delay after they were produced."""
    return late_files(read_table(spark, data_dir, EXPORT_FILES), max_delay)


# -- DuckDB SQL stating what the audits return, over views named as the landing tables --

_BOTH_RAW = f"{raw_ctes(EXPENSES)},{raw_ctes(REVENUES)}"


def _union(build) -> str:
    return "\nUNION ALL\n".join(build(spec) for spec in LEDGERS)


def _encoding_select(spec: LedgerSpec) -> str:
    cols = ", ".join(spec.text_columns)
    return f"""SELECT '{spec.ledger}' AS ledger, file_id, line_no, column_name, value FROM (
    UNPIVOT (SELECT DISTINCT file_id, line_no, {cols} FROM {spec.lines_table})
    ON {cols} INTO NAME column_name VALUE value
) WHERE strpos(value, '{REPLACEMENT_CHARACTER}') > 0"""


ENCODING_AUDIT_SQL = _union(_encoding_select)

EXPORT_HEAD_SQL = "SELECT * FROM (SELECT DISTINCT * FROM expense_lines) ORDER BY file_id, line_no LIMIT 20"

EXPORT_TAIL_SQL = """SELECT * FROM (SELECT DISTINCT * FROM expense_lines)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) <= 3"""

FOOTER_AUDIT_SQL = f"WITH {_BOTH_RAW}\n" + _union(
    lambda s: f"""SELECT '{s.ledger}' AS ledger, l.file_id, l.line_no, l.fonte_recursos, l.{s.description} AS description,
       l.{s.amount} AS amount_text
FROM lines_{s.ledger} l JOIN last_{s.ledger} f USING (file_id, line_no)"""
)

EXCLUDED_TOTAL_ROWS_SQL = f"WITH {_BOTH_RAW}\n" + _union(
    lambda s: f"""SELECT '{s.ledger}' AS ledger, file_id, line_no, {s.description} AS description, {s.amount} AS amount_text,
       CASE WHEN {s.description} IS NULL THEN 'null_description' ELSE 'total' END AS reason
FROM raw_{s.ledger} WHERE {s.description} IS NULL OR strpos({s.description}, 'TOTAL') > 0"""
)

AMOUNT_PARSE_FAILURES_SQL = f"WITH {_BOTH_RAW}\n" + _union(
    lambda s: f"""SELECT '{s.ledger}' AS ledger, file_id, line_no, fonte_recursos, {s.amount} AS amount_text
FROM raw_{s.ledger}
WHERE {s.description} IS NOT NULL AND strpos({s.description}, 'TOTAL') = 0 AND ({amount_status_sql(s.amount)}) = 'invalid'"""
)

REPEATED_LINE_REPORT_SQL = _union(
    lambda s: f"""SELECT '{s.ledger}' AS ledger, file_id, line_no, count(*) AS copies
FROM {s.lines_table} GROUP BY file_id, line_no HAVING count(*) > 1"""
)

SAME_CONTENT_LINES_SQL = f"WITH {_BOTH_RAW}\n" + _union(
    lambda s: f"""SELECT '{s.ledger}' AS ledger, file_id, min(line_no) AS first_line, count(*) AS line_count
FROM raw_{s.ledger} GROUP BY file_id, {", ".join(s.text_columns)} HAVING count(*) >= 2"""
)

FOOTER_CONTROL_TOTALS_SQL = f"WITH {_BOTH_RAW}\n" + _union(
    lambda s: f"""SELECT '{s.ledger}' AS ledger, f.file_id,
       CAST({amount_usd_sql("l." + s.amount)} AS DECIMAL(28,6)) AS footer_amount,
       CAST(coalesce(d.detail_sum, 0) AS DECIMAL(28,6)) AS detail_sum,
       CAST({amount_usd_sql("l." + s.amount)} - coalesce(d.detail_sum, 0) AS DECIMAL(28,6)) AS difference,
       coalesce(d.invalid_count, 0) AS invalid_count
FROM last_{s.ledger} f
JOIN lines_{s.ledger} l USING (file_id, line_no)
LEFT JOIN (
    SELECT file_id,
           sum(CASE WHEN ({amount_status_sql(s.amount)}) = 'valid' THEN {amount_usd_sql(s.amount)} END) AS detail_sum,
           count(*) FILTER (WHERE ({amount_status_sql(s.amount)}) = 'invalid') AS invalid_count
    FROM raw_{s.ledger}
    WHERE {s.description} IS NOT NULL AND strpos({s.description}, 'TOTAL') = 0
    GROUP BY file_id
) d USING (file_id)"""
)

SOURCE_LABEL_SPLIT_SQL = f"""WITH {_BOTH_RAW},
e AS (SELECT fonte_recursos, count(*) AS n FROM raw_despesas WHERE fonte_recursos IS NOT NULL GROUP BY ALL),
r AS (SELECT fonte_recursos, count(*) AS n FROM raw_receitas WHERE fonte_recursos IS NOT NULL GROUP BY ALL)
SELECT fonte_recursos,
       CASE WHEN strpos(fonte_recursos, ' - ') > 0 THEN left(fonte_recursos, strpos(fonte_recursos, ' - ') - 1)
            ELSE fonte_recursos END AS id_fonte_recurso,
       CASE WHEN strpos(fonte_recursos, ' - ') > 0 THEN substr(fonte_recursos, strpos(fonte_recursos, ' - ') + 3) END
           AS nome_fonte_recurso,
       coalesce(e.n, 0) AS expense_line_count, coalesce(r.n, 0) AS revenue_line_count
FROM e FULL OUTER JOIN r USING (fonte_recursos)"""

ENTITY_LEDGER_COVERAGE_SQL = """SELECT entity_code, min(ledger) AS ledger, count(*) AS files
FROM export_files GROUP BY entity_code HAVING count(DISTINCT ledger) = 1"""

LATE_EXPORT_REPORT_SQL = """SELECT file_id, ledger, entity_code, exported_at, uploaded_at,
       CAST(floor((epoch_us(uploaded_at) - epoch_us(exported_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM export_files WHERE epoch_us(uploaded_at) - epoch_us(exported_at) > CAST(604800000000 AS BIGINT)"""

MANIFEST_LINE_CHECK_SQL = """WITH landed AS (
    SELECT DISTINCT file_id, 'despesas' AS ledger FROM expense_lines
    UNION ALL SELECT DISTINCT file_id, 'receitas' FROM revenue_lines
)
SELECT l.file_id, l.ledger, CASE WHEN f.file_id IS NULL THEN 'unregistered' ELSE 'wrong_ledger' END AS issue
FROM landed l LEFT JOIN export_files f USING (file_id)
WHERE f.file_id IS NULL OR f.ledger <> l.ledger
UNION ALL
SELECT f.file_id, f.ledger, 'no_lines' FROM export_files f
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.file_id = f.file_id AND l.ledger = f.ledger)"""


def _file_counts_select(s: LedgerSpec) -> str:
    damaged = " OR ".join(f"coalesce(strpos({c}, '{REPLACEMENT_CHARACTER}') > 0, false)" for c in s.text_columns)
    return f"""SELECT '{s.ledger}' AS ledger, c.file_id, c.landed_rows, d.lines, d.fffd_lines,
       coalesce(r.total_lines, 0) AS total_lines, coalesce(r.invalid_amounts, 0) AS invalid_amounts
FROM (SELECT file_id, count(*) AS landed_rows FROM {s.lines_table} GROUP BY file_id) c
JOIN (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE {damaged}) AS fffd_lines
      FROM lines_{s.ledger} GROUP BY file_id) d USING (file_id)
LEFT JOIN (
    SELECT file_id,
           count(*) FILTER (WHERE {s.description} IS NULL OR strpos({s.description}, 'TOTAL') > 0) AS total_lines,
           count(*) FILTER (WHERE {s.description} IS NOT NULL AND strpos({s.description}, 'TOTAL') = 0
                            AND ({amount_status_sql(s.amount)}) = 'invalid') AS invalid_amounts
    FROM raw_{s.ledger} GROUP BY file_id
) r USING (file_id)"""


EXPORT_FILE_SUMMARY_SQL = f"""WITH {_BOTH_RAW},
counts AS ({_union(_file_counts_select)})
SELECT f.file_id, f.ledger, f.entity_code, f.declared_encoding,
       coalesce(c.landed_rows, 0) AS landed_rows, coalesce(c.lines, 0) AS lines,
       greatest(coalesce(c.lines, 0) - 1, 0) AS raw_lines, coalesce(c.total_lines, 0) AS total_lines,
       coalesce(c.invalid_amounts, 0) AS invalid_amounts, coalesce(c.fffd_lines, 0) AS fffd_lines
FROM export_files f LEFT JOIN counts c USING (file_id, ledger)"""

LAYER_ROW_COUNTS_SQL = f"WITH {pipeline_ctes()}\n" + _union(
    lambda s: f"""SELECT '{s.ledger}' AS ledger,
       (SELECT count(*) FROM {s.lines_table}) AS landed_rows,
       (SELECT count(*) FROM lines_{s.ledger}) AS lines,
       (SELECT count(DISTINCT file_id) FROM {s.lines_table}) AS footers,
       (SELECT count(*) FROM raw_{s.ledger}) AS raw_rows,
       (SELECT count(*) FROM raw_{s.ledger} WHERE {s.description} IS NULL OR strpos({s.description}, 'TOTAL') > 0)
           AS total_rows,
       (SELECT count(*) FROM typed_{s.ledger} WHERE status = 'invalid') AS quarantined,
       (SELECT count(*) FROM trusted_{s.ledger}) AS trusted_rows"""
)

MISREAD_AMOUNTS_SQL = f"WITH {_BOTH_RAW},\n" + ",\n".join(
    f"""details_{s.ledger} AS (
    SELECT '{s.ledger}' AS ledger, file_id, line_no, {s.amount} AS amount_text, {amount_usd_sql(s.amount)} AS read_as,
           regexp_replace({s.amount}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS bare
    FROM raw_{s.ledger}
    WHERE {s.description} IS NOT NULL AND strpos({s.description}, 'TOTAL') = 0 AND ({amount_status_sql(s.amount)}) = 'valid')"""
    for s in LEDGERS
) + "\n" + _union(
    lambda s: rf"""SELECT ledger, file_id, line_no, amount_text, CAST(read_as AS DECIMAL(28,6)) AS read_as,
       CASE WHEN regexp_full_match(bare, '{US_AMOUNT}') THEN TRY_CAST(replace(bare, ',', '') AS DECIMAL(28,6)) END AS us_amount
FROM details_{s.ledger} WHERE NOT regexp_full_match(bare, '{BRAZILIAN_AMOUNT}')"""
)
