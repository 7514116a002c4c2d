"""Operators on scanned export lines keyed by ``(file_id, line_no)``.

Skew notes. One export file, one funding source or one group of re-ingested
copies may hold a large share of all lines, so nothing here shuffles lines by
file alone:

* copies are removed by an aggregation keyed on ``(file_id, line_no)``, which
  collapses copies on the map side before the shuffle;
* whole ledgers are not collapsed at all: :func:`split_repeated` first finds
  the files that hold copies from the two key columns, and only the lines of
  those files are shuffled with their texts;
* the footer of a file is found by ``max(line_no)`` per file, a partial
  aggregation whose output has one row per file;
* footers are removed by an anti-join on ``(file_id, line_no)`` with one key
  per file. The footer side is broadcast when its measured size is under the
  broadcast threshold; otherwise both sides are hash-partitioned on the pair
  of keys (a collapsed side already is), which spreads a large file over all
  tasks;
* copies are identical, so a filter or projection that reads only a line's
  own cells can run before the collapse (:func:`raw_lines_where`), and the
  collapse then shuffles only the matching lines and the columns kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["file_id", "line_no"]

# Marker of subtotal and total rows in a description; the test is case-sensitive.
TOTAL_MARKER = "TOTAL"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``; repeated rows of a line are exact copies."""
    return lines.dropDuplicates(KEY)


def last_lines(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no)`` of the last line of every file, the positional footer."""
    return lines.groupBy("file_id").agg(F.max("line_no").alias("line_no"))


def _counted_lines(lines: DataFrame) -> DataFrame:
    """For each file and 64 neighbouring line numbers: the ``last`` one, the ``lines`` with copies and the ``places`` taken."""
    # Every number of a group has a bit of its own. Lines without a number share one place.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_no").bitwiseAND(63).cast("int"))
    places = F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(1)).alias("places")
    return lines.groupBy("file_id", F.shiftright("line_no", 6)).agg(
        F.max("line_no").alias("last"), F.count(F.lit(1)).alias("lines"), places
    )


def distinct_line_counts(lines: DataFrame) -> DataFrame:
    """``(file_id, lines)``: how many lines each file has, copies once. No line's key is shuffled by itself."""
    return _counted_lines(lines).groupBy("file_id").agg(F.sum("places").alias("lines"))


def counted_files(lines: DataFrame) -> DataFrame:
    """One stored row per file: its ``_last`` line and whether any line is ``_repeated``."""
    copies = F.col("lines") > F.col("places")
    files = _counted_lines(lines).groupBy("file_id").agg(F.max("last").alias("_last"), F.max(copies).alias("_repeated"))
    return files.checkpoint(eager=True)


def split_repeated(lines: DataFrame, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The lines without footers, in two parts: those of files that hold every line once, and the others.

    Copies come in only with files ingested again, so most lines need no collapse. What is known of each file,
    :func:`counted_files` unless the caller has it already, is broadcast.
    """
    placed = lines.join(F.broadcast(counted_files(lines) if files is None else files), "file_id", "left")
    kept = placed.where(F.coalesce(F.col("line_no") < F.col("_last"), F.lit(True)))
    repeated = F.coalesce("_repeated", F.lit(True))
    return kept.where(~repeated).select(*lines.columns), kept.where(repeated).select(*lines.columns)


def positioned_raw_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Distinct lines without footers, keeping ``file_id`` and ``line_no``."""
    once, repeated = split_repeated(lines, files)
    return once.unionByName(distinct_lines(repeated))


def raw_lines_where(lines: DataFrame, condition: Column) -> DataFrame:
    """Raw lines (copies once, each file's last line dropped) that meet ``condition``.

    ``condition`` tests the line's own cells. Copies are identical, so the
    filter runs before copies are collapsed and only matching lines are
    shuffled; the footer is still found among all lines of the file.
    """
    return distinct_lines(lines.where(condition)).join(last_lines(lines), KEY, "left_anti")


def is_total_row(description: Column) -> Column:
    """True for a null description or one containing upper-case ``TOTAL``.

    ``Total de diárias`` and other mixed-case text are ordinary lines.
    """
    return description.isNull() | description.contains(TOTAL_MARKER)


def exclusion_reason(description: Column) -> Column:
    return F.when(description.isNull(), F.lit("null_description")).when(
        description.contains(TOTAL_MARKER), F.lit("total")
    )


def exclude_total_rows(df: DataFrame, description: str) -> DataFrame:
    return df.where(~is_total_row(F.col(description)))
