"""Scan of landed CSV exports into cells with their file and line position.

An export is comma-separated text with a header line. Rows are read in splits, in parallel, although
two things depend on everything before them in the file: a row's line number, and whether a line
break ends a row or belongs to a quoted cell.

1. Every line of text gets its split (``_metadata.file_path``, ``file_block_start``) and
   ``monotonically_increasing_id``, whose low 33 bits count lines inside a task in read order; the
   tagged lines are stored as Parquet, so the ids are read once and each step reads only its columns.
2. For each line two answers are kept: does a quoted cell reach over its end if the line starts
   outside quotes, and if it starts inside? Such answers can be chained, so each split is reduced to
   one pair, and chaining the pairs of a file tells how each split really starts.
3. Most splits start outside quotes and have no cell that reaches over a line end, so lines are rows,
   and their numbers follow from the split's first line. In the other splits lines are chained one by
   one and those of one row are joined, also across splits.

No step orders or groups the rows of a whole file in one task; only a single row's lines meet in one.
Tables with a row per split are broadcast to the lines: they are smaller than the file listing that a
scan keeps on the driver anyway, and the lines, each with its file's long path, need no shuffle.
Files are mapped to their ``file_id`` through the manifest's ``object_path`` on the per-split table,
which also holds each file's header.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import LedgerSpec

log = logging.getLogger(__name__)

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"


class UnregisteredFileError(ValueError):
    """A scanned file is missing from the manifest."""


class HeaderMismatchError(ValueError):
    """An export's header differs from the expected column names."""


class OpenQuoteError(ValueError):
    """An export ends inside a quoted cell."""


SPLIT = ["file_path", "block_start"]
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Cells that are closed, each with its comma, and then one that opens with a quote and stays open.
OPEN_CELL = r'^(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]|"")*+\z'
_CSV_OPTIONS = {
    "quote": '"', "escape": '"', "nullValue": "", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv_lines(spark: SparkSession, paths: str | list[str], encoding: str) -> DataFrame:
    """Every line of the files in ``line``, without its line feed, with its split and its number ``id`` in read order.

    Bytes that are no valid text in the encoding become U+FFFD.
    """
    # Spark lists each folder in a task of its own, which takes far longer to start than a folder takes to list.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        raw = spark.read.option("lineSep", "\n").text(paths)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    utf_8 = encoding.upper() == UTF_8
    return raw.select(
        (F.make_valid_utf8("value") if utf_8 else F.decode(F.col("value").cast("binary"), encoding)).alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("id"),
    )


def line_quoting(lines: DataFrame) -> DataFrame:
    """``lines`` with ``opens`` and ``stays``: does a cell reach over the line's end if it starts outside or inside quotes?"""
    line = F.col("line")
    quoted = line.contains('"')
    # The last quote of most lines follows other text and so closes its cell, which spares them the search below.
    before_last = F.substring(line, -2 - F.length(F.substring_index(line, '"', -1)), 1)
    unsettled = quoted & before_last.isin('"', ",", "")
    return lines.withColumns(
        {
            "opens": unsettled & line.rlike(OPEN_CELL),
            "stays": ~quoted | (unsettled & F.concat(F.lit('"'), line).rlike(OPEN_CELL)),
            "blank": line.isin("", "\r"),
        }
    )


def _inside_quotes(links: DataFrame, keys: list[str], order: str, at_start: Column) -> DataFrame:
    """``links`` with ``inside``: are quotes open before this link of a chain of ``opens`` and ``stays``?

    A link with two equal answers settles the state whatever it was; one with ``opens`` only reverses it. So the
    state is that of the last settling link, reversed as often as links since then say.
    """
    upto = Window.partitionBy(*keys).orderBy(order)
    reverses = (F.col("opens") & ~F.col("stays")).cast("int")
    settled = F.when(F.col("opens") == F.col("stays"), F.struct(F.col("opens").alias("state"), F.col("_turns").alias("turns")))
    last = F.last(settled, ignorenulls=True).over(upto.rowsBetween(Window.unboundedPreceding, -1))
    turns = F.col("_turns") - reverses - F.coalesce(F.col("_last.turns"), F.lit(0))
    state = F.coalesce(F.col("_last.state"), at_start)
    return (
        links.withColumn("_turns", F.sum(reverses).over(upto)).withColumn("_last", last)
        .withColumn("inside", state != (turns % 2 == 1)).drop("_turns", "_last")
    )


def _after(inside: Column) -> Column:
    return F.when(inside, F.col("stays")).otherwise(F.col("opens"))


def _splits(tagged: DataFrame) -> DataFrame:
    """One row per split: its lines, first line of text, and whether it starts and ends inside quotes."""
    splits = tagged.groupBy(*SPLIT).agg(
        F.count("*").alias("lines"), F.min("id").alias("first_id"),
        F.min(F.when(~F.col("blank"), F.col("id"))).alias("text_id"),
        F.max("opens").alias("any_open"), F.max("blank").alias("any_blank"), F.min("stays").alias("all_stay"),
    )
    first = tagged.select("id", F.col("line").alias("first")).join(F.broadcast(splits.select(F.col("text_id").alias("id"))), "id")
    splits = splits.join(first.withColumnRenamed("id", "text_id"), "text_id", "left").checkpoint(eager=True)
    # Where no line opens a cell, a split can only close one; elsewhere its lines are chained for both starts.
    links = tagged.where("opens or not stays").select(*SPLIT, "id", "opens", "stays")
    links = links.join(F.broadcast(splits.where("any_open").select(*SPLIT)), SPLIT)
    ends = None
    for name, start in (("opens", False), ("stays", True)):
        chained = _inside_quotes(links, SPLIT, "id", F.lit(start)).groupBy(*SPLIT)
        end = chained.agg(F.max_by(_after(F.col("inside")), "id").alias(f"chain_{name}"))
        ends = end if ends is None else ends.join(end, SPLIT)
    splits = splits.join(ends, SPLIT, "left").withColumns(
        {"opens": F.coalesce("chain_opens", F.lit(False)), "stays": F.coalesce("chain_stays", "all_stay")}
    )
    chained = _inside_quotes(splits, ["file_path"], "block_start", F.lit(False))
    return chained.select(
        *SPLIT, "lines", "first_id", "first", "inside", _after(F.col("inside")).alias("ends_inside"),
        (F.col("any_open") | F.col("any_blank") | F.col("inside")).alias("broken"),
    )


def _rows(tagged: DataFrame, splits: DataFrame) -> DataFrame:
    """``file_id, line_no, row``: the text of every row, numbered from 0 in its file."""
    whole, broken = splits.where("not broken"), splits.where("broken")
    # In broken splits a line starts a row unless quotes are open before it; blank lines between rows don't count.
    lines = _inside_quotes(tagged.join(F.broadcast(broken.select(*SPLIT, F.col("inside").alias("start"))), SPLIT), SPLIT, "id", F.col("start"))
    started = F.sum((~F.col("inside")).cast("long")).over(Window.partitionBy(*SPLIT).orderBy("id"))
    lines = lines.where("inside or not blank").select(*SPLIT, "id", "line", started.alias("started")).checkpoint(eager=True)
    counts = whole.select(*SPLIT, F.col("lines").alias("rows")).unionByName(lines.groupBy(*SPLIT).agg(F.max("started").alias("rows")))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    placed = splits.join(counts, SPLIT).withColumn("first_row", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    placed = placed.select(*SPLIT, "file_id", "broken", "first_id", "first_row").checkpoint(eager=True)
    plain = tagged.join(F.broadcast(placed.where("not broken")), SPLIT).select(
        "file_id", (F.col("first_row") + F.col("id") - F.col("first_id")).alias("line_no"), F.col("line").alias("row")
    )
    pieces = F.sort_array(F.collect_list(F.struct("block_start", "id", "line")))
    joined = (
        lines.join(F.broadcast(placed.where("broken")), SPLIT).groupBy("file_id", (F.col("first_row") + F.col("started") - 1).alias("line_no"))
        .agg(F.array_join(pieces["line"], "\n").alias("row"))
    )
    return plain.unionByName(joined)


def relative_path(file_path, root: str):
    """The part of a scanned file's path after the landing root.

    Spark reports paths percent-encoded, so they are decoded first; a plus sign stands for itself.
    """
    marker = root.rstrip("/").split(":", 1)[-1].rstrip("/") + "/"
    marker = marker.replace("//", "/")
    return F.substring_index(F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B"))), marker, -1)


def cells(row: Column, columns: list[str], mode: str) -> Column:
    """The cells of a row of CSV text, empty ones null; in mode ``FAILFAST`` other numbers of cells fail."""
    schema = StructType([StructField(c, StringType()) for c in columns]).toDDL()
    return F.from_csv(F.regexp_replace(row, "\r$", ""), schema, _CSV_OPTIONS | {"mode": mode})


def has_header(first: Column, spec: LedgerSpec) -> Column:
    """Does a file's first line name the expected columns (an empty name matches an empty cell) and no others?"""
    names = [*spec.csv_header, ""]
    found = cells(first, [f"name_{i}" for i in range(len(names))], "PERMISSIVE")
    checks = [F.coalesce(found[f"name_{i}"], F.lit("")) == F.lit(name) for i, name in enumerate(names)]
    return F.coalesce(reduce(Column.__and__, checks), F.lit(False))


def scan_exports(
    spark: SparkSession,
    paths: str | list[str],
    root: str,
    manifest: DataFrame,
    spec: LedgerSpec,
    encoding: str = LATIN_1,
    on_bad_header: str = "fail",
) -> DataFrame:
    """Every data line of the landed exports: file_id, line_no and the text cells.

    ``paths`` are the files or globs to read under ``root``; ``manifest`` maps ``object_path`` (relative to
    ``root``) to ``file_id``. Lines end in LF or CRLF, blank ones between rows don't count, and quoted cells
    may hold line breaks. Files whose header differs are rejected: the scan fails (``on_bad_header="fail"``)
    or leaves them out with a warning (``"skip"``). It also fails on a file that the manifest doesn't list or
    that ends inside a quoted cell, and on a row with more or fewer cells than the header.
    """
    tagged = LayerStore.fresh(spark, "csv-scan").overwrite(line_quoting(read_csv_lines(spark, paths, encoding)), "landing", "lines")
    files = manifest.where(F.col("ledger") == spec.ledger).select("file_id", "object_path")
    # Files meet the manifest and the expected header once each, on the small per-split table.
    last = Window.partitionBy("file_path").orderBy(F.desc("block_start"))
    cut_off = (F.row_number().over(last) == 1) & F.col("ends_inside")
    splits = _splits(tagged).withColumn("cut_off", cut_off).checkpoint(eager=True)
    header = F.min_by("first", F.when(F.col("first").isNotNull(), F.col("block_start")))
    first = splits.groupBy("file_path").agg(header.alias("header"), F.max("cut_off").alias("cut_off"))
    known = (
        first.withColumn("object_path", relative_path(F.col("file_path"), root)).join(files, "object_path", "left")
        .select("file_path", "file_id", "cut_off", has_header(F.col("header"), spec).alias("good")).checkpoint(eager=True)
    )
    for wrong, error, problem in (
        (F.col("file_id").isNull(), UnregisteredFileError, "scanned files are not in the manifest"),
        (~F.col("good"), HeaderMismatchError, "scanned files have an unexpected header"),
        (F.col("good") & F.col("cut_off"), OpenQuoteError, "scanned files end inside a quoted cell"),
    ):
        found = known.where(wrong).agg(F.count("*").alias("files"), F.min("file_path").alias("first")).first()
        if found.files:
            message = f"{found.files} {problem}, the first is {found.first}"
            if error is not HeaderMismatchError or on_bad_header == "fail":
                raise error(message)
            log.warning("%s; skipped", message)
    good = known.where("good").select("file_path", "file_id")
    rows = _rows(tagged, splits.join(good, "file_path"))
    parsed = rows.where("line_no > 0").withColumn("cells", cells(F.col("row"), spec.text_columns, "FAILFAST"))
    return parsed.select("file_id", F.col("line_no").cast("bigint"), *[F.col("cells")[c].alias(c) for c in spec.text_columns])
