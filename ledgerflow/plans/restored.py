"""Layers rebuilt with the accented letters that wrongly decoded export files lost.

Such a file holds U+FFFD where a letter outside ASCII stood, so its funding sources have names of their own and
miss the totals they belong to. The same words mostly stand intact in other files: a damaged word is restored
if exactly one intact word fits it. Words are compared by their ASCII letters, which both have in common, so this
takes a join of the two vocabularies and not of the lines.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.lines import KEY
from ledgerflow.plans.raw import AUDIT_LAYER, DEFAULT_LOAD_TS, load_raw, raw_ctes
from ledgerflow.plans.refined import CONSOLIDATED, REFINED_LAYER, check_inputs, consolidate
from ledgerflow.plans.trusted import build_trusted, load_rate
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import EXPENSES, LEDGERS, REVENUES, LedgerSpec, read_lines

log = logging.getLogger(__name__)

LOST = "�"
NOT_ASCII = r"[^\x00-\x7F]"


def is_damaged(text: Column) -> Column:
    return F.coalesce(F.contains(text, F.lit(LOST)), F.lit(False))


def restored_words(words: DataFrame) -> DataFrame:
    """``damaged, restored`` for each damaged word that exactly one intact word fits.

    ``words`` has the distinct ``word`` of all texts. An intact word fits if it is as long, has a letter outside
    ASCII for each lost one and equals the damaged word elsewhere, case included.
    """
    shaped = words.where(F.col("word").rlike(NOT_ASCII)).withColumn("shape", F.regexp_replace("word", NOT_ASCII, LOST))
    damaged = shaped.where(is_damaged(F.col("word"))).withColumnRenamed("word", "damaged")
    intact = shaped.where(~is_damaged(F.col("word"))).withColumnRenamed("word", "intact")

    def same_letter(i: Column) -> Column:
        letter = F.substr("damaged", i, F.lit(1))
        return (letter == LOST) | (letter == F.substr("intact", i, F.lit(1)))

    # Words of one shape are equally long. Those that lost all letters outside ASCII fit any word of their shape.
    fits = (F.col("damaged") == F.col("shape")) | F.forall(F.sequence(F.lit(1), F.length("damaged")), same_letter)
    return (
        damaged.join(intact, "shape").where(fits)
        .groupBy("damaged").agg(F.min("intact").alias("restored"), F.max("intact").alias("last"))
        .where(F.col("restored") == F.col("last")).drop("last")
    )


def accented_words(texts: DataFrame) -> DataFrame:
    """The distinct words with a letter outside ASCII among the texts in ``text``.

    Most texts are different, as they hold numbers, but their words are few: so words are collected from the texts as
    they are read, and the texts themselves are not shuffled.
    """
    # Letters outside ASCII take more than one byte, which is quicker to see than to search for.
    accented = texts.where(F.octet_length("text") > F.length("text"))
    words = accented.select(F.explode(F.split("text", " ", -1)).alias("word"))
    return words.where(F.octet_length("word") > F.length("word")).distinct()


def restored_texts(texts: DataFrame) -> DataFrame:
    """``damaged_text, restored_text, open_words`` for each different damaged text in ``text``.

    Words are the parts between spaces; spaces and intact words stay as they are. ``open_words`` counts the words that
    are still damaged, repeats included.
    """
    # Stored, as damaged and intact words are read apart.
    words = accented_words(texts).checkpoint(eager=True)
    damaged = texts.where(is_damaged(F.col("text"))).select("text").distinct()
    placed = damaged.select("text", F.posexplode(F.split("text", " ", -1)).alias("place", "word"))
    word = F.coalesce("restored", "word")
    return (
        placed.join(restored_words(words), F.col("word") == F.col("damaged"), "left")
        .groupBy(F.col("text").alias("damaged_text"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", word.alias("word")))).alias("words"),
            F.count_if(is_damaged(word)).alias("open_words"),
        )
        .select("damaged_text", F.array_join("words.word", " ").alias("restored_text"), "open_words")
    )


def with_restored_text(raw: DataFrame, restored: DataFrame, columns: list[str]) -> DataFrame:
    """``raw`` with the damaged texts of the given columns replaced. Only damaged lines take part in the joins."""
    damaged = reduce(Column.__or__, [is_damaged(F.col(c)) for c in columns])
    mended = raw.where(damaged)
    for column in columns:
        texts = restored.select(F.col("damaged_text").alias("_damaged"), F.col("restored_text").alias("_restored"))
        mended = mended.join(texts, F.col(column) == F.col("_damaged"), "left").withColumn(
            column, F.coalesce("_restored", column)
        ).drop("_damaged", "_restored")
    return raw.where(~damaged).unionByName(mended)


def text_cells(raw: DataFrame, spec: LedgerSpec) -> DataFrame:
    """``ledger, file_id, line_no, column_name, text``: the source and the description of every line."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in ("fonte_recursos", spec.description)])
    return raw.select(F.lit(spec.ledger).alias("ledger"), *KEY, F.inline(cells))


def refresh_with_restored_text(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Rebuild all layers of a new store with restored texts; returns every damaged cell and what became of it.

    The raw tables keep the text as landed; the trusted tables and the consolidation are built from the restored text.
    The replaced texts are kept in the audit table ``restored_texts``. Unreadable amounts go to quarantine.
    """
    rate = load_rate(spark, data_dir)  # fails here, before anything is written
    lines = {spec.ledger: read_lines(spark, data_dir, spec) for spec in LEDGERS}
    check_inputs(lines)
    store = LayerStore.fresh(spark, "restored-text")
    raw = {spec.ledger: load_raw(store, lines[spec.ledger], spec, load_ts) for spec in LEDGERS}
    cells = reduce(DataFrame.unionByName, [text_cells(raw[spec.ledger], spec) for spec in LEDGERS])
    restored = store.overwrite(restored_texts(cells.select("text")), AUDIT_LAYER, "restored_texts")
    trusted = {
        spec.ledger: build_trusted(
            store, with_restored_text(raw[spec.ledger], restored, ["fonte_recursos", spec.description]), spec, rate
        )
        for spec in LEDGERS
    }
    store.overwrite(consolidate(trusted[EXPENSES.ledger], trusted[REVENUES.ledger]), REFINED_LAYER, CONSOLIDATED)
    still_open = restored.where("open_words > 0").count()
    if still_open:
        log.warning("%d damaged texts could not be restored in full; see %s", still_open, store.root)
    damaged = cells.where(is_damaged(F.col("text"))).withColumnRenamed("text", "damaged_text")
    return damaged.join(restored, "damaged_text").select(
        "ledger", *KEY, "column_name", "damaged_text", "restored_text", "open_words"
    )


def _cells_sql(spec: LedgerSpec) -> str:
    return "\n    UNION ALL ".join(
        f"SELECT '{spec.ledger}' AS ledger, file_id, line_no, '{c}' AS column_name, {c} AS cell FROM raw_{spec.ledger}"
        for c in ("fonte_recursos", spec.description)
    )


# DuckDB SQL stating what the job returns, over views named as the landing tables.
REFRESH_WITH_RESTORED_TEXT_SQL = f"""WITH {raw_ctes(EXPENSES)},{raw_ctes(REVENUES)},
cells AS (
    {_cells_sql(EXPENSES)}
    UNION ALL {_cells_sql(REVENUES)}
),
words AS (SELECT DISTINCT unnest(string_split(cell, ' ')) AS word FROM cells),
fixes AS (
    SELECT d.word AS damaged, min(i.word) AS restored
    FROM words d JOIN words i ON length(d.word) = length(i.word)
        AND regexp_replace(d.word, '[^\\x00-\\x7F]', '{LOST}', 'g') = regexp_replace(i.word, '[^\\x00-\\x7F]', '{LOST}', 'g')
    WHERE contains(d.word, '{LOST}') AND NOT contains(i.word, '{LOST}')
        AND len(list_filter(range(1, length(d.word) + 1), lambda k: d.word[k] <> '{LOST}' AND d.word[k] <> i.word[k])) = 0
    GROUP BY d.word HAVING count(*) = 1
),
parts AS (
    SELECT * EXCLUDE cell, cell AS damaged_text, unnest(string_split(cell, ' ')) AS word,
           generate_subscripts(string_split(cell, ' '), 1) AS place
    FROM cells WHERE contains(cell, '{LOST}')
)
SELECT ledger, file_id, line_no, column_name, damaged_text,
       string_agg(coalesce(restored, word), ' ' ORDER BY place) AS restored_text,
       count(*) FILTER (contains(coalesce(restored, word), '{LOST}')) AS open_words
FROM parts LEFT JOIN fixes ON damaged = word
GROUP BY ledger, file_id, line_no, column_name, damaged_text"""
