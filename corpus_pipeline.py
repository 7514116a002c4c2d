"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the columns
of ``docs``; columns other than those of ``documents`` come back as they were, whatever their names.

Null texts count as empty: the first stage treats them like other texts without words, and the mix
takes no text without words. Rows that repeat an id and its text are documents of their own up to the
near copies, where they count as one. No documents give no sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import grade_model, near_copies, packing, site_lines, source_mix
from ledgerflow.llm.staging import staged, table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with all columns but those of ``documents`` renamed meanwhile, so that none meets one it adds."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        hidden = {c: f"other_column_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(hidden), sf_dir)
        return kept.withColumnsRenamed({new: old for old, new in hidden.items()})

    return run_stage


@keeping_columns
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model expects to be rated poor."""
    model = grade_model.train(docs, grade_model.label_grades(table(spark, sf_dir, "labels")), grades=3)
    return grade_model.graded(docs, model).where(grade_model.acceptable()).select(docs.columns)


@keeping_columns
def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a large share of a source's documents carry."""
    return site_lines.drop_boilerplate(docs).select(docs.columns)


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    mixed = source_mix.mix(source_mix.sized_documents(docs)).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of at most 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_good_texts),
    ("boilerplate", drop_boilerplate_lines),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the result of each."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
