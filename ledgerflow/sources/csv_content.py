"""Ledger lines from whole CSV exports held as bytes, one row per file.

Records and cells are cut with regular expressions inside Spark, so a cell in
double quotes may hold commas, line breaks and doubled quotes. A file that is
not a well-formed export of its ledger is rejected whole, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import LEDGERS, LedgerSpec

# A cell: quoted text with doubled quotes inside, or text up to the next comma or line break.
CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\n]*+)'
RECORD = rf"{CELL}(?:,{CELL})*+\r?(?:\n|\z)"

UNKNOWN_LEDGER = "unknown_ledger"
BROKEN_QUOTES = "broken_quotes"
WRONG_HEADER = "wrong_header"
EXTRA_CELLS = "extra_cells"


def _cells(record: Column) -> Column:
    # Every cell is found behind a comma, so an empty first cell counts too.
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CELL})"), F.lit(1))


def _text(cell: Column) -> Column:
    """Text of a cell, quotes removed."""
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"'), inner).otherwise(cell)


def parse_exports(csv_files: DataFrame) -> DataFrame:
    """Records of each file as arrays of cells, header first, with the file's ``reason`` for rejection.

    ``csv_files`` has file_id, ledger and content (ISO-8859-1 bytes; null
    counts as empty). ``reason`` is null for an accepted file. Records end
    with LF or CRLF and empty lines are skipped.
    """
    text = F.coalesce(F.decode("content", "ISO-8859-1"), F.lit(""))
    found = csv_files.select("file_id", "ledger", text.alias("text")).withColumn(
        "found", F.regexp_extract_all("text", F.lit(RECORD), F.lit(0))
    )
    # Text outside every record means a quote that is never closed or is followed by more text.
    whole = F.aggregate("found", F.lit(0), lambda n, r: n + F.length(r)) == F.length("text")
    lines = F.filter(F.transform("found", lambda r: F.regexp_replace(r, r"\r?\n?\z", "")), lambda r: r != "")
    parsed = found.select("file_id", "ledger", whole.alias("whole"), F.transform(lines, _cells).alias("records"))
    headers = F.create_map(*[x for s in LEDGERS for x in (F.lit(s.ledger), F.array(*[F.lit(h) for h in s.csv_header]))])
    header = F.try_element_at(headers, F.coalesce("ledger", F.lit("")))
    reason = (
        F.when(header.isNull(), F.lit(UNKNOWN_LEDGER))
        .when(~F.col("whole"), F.lit(BROKEN_QUOTES))
        .when(~F.transform(F.get("records", F.lit(0)), _text).eqNullSafe(header), F.lit(WRONG_HEADER))
        .when(F.exists("records", lambda r: F.size(r) > F.size(header)), F.lit(EXTRA_CELLS))
    )
    return parsed.select("file_id", "ledger", "records", reason.alias("reason"))


def export_lines(parsed: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Lines of a ledger's accepted files: file_id, line_no (1 for the first after the header) and the text cells."""
    accepted = parsed.where(F.col("reason").isNull() & (F.col("ledger") == spec.ledger))
    lines = accepted.select("file_id", F.posexplode("records").alias("line_no", "cells")).where(F.col("line_no") > 0)
    cells = [F.nullif(_text(F.get("cells", F.lit(i))), F.lit("")).alias(c) for i, c in enumerate(spec.text_columns)]
    return lines.select("file_id", F.col("line_no").cast("bigint").alias("line_no"), *cells)
