"""Helpers shared by the corpus operators: staged tables and models fitted on a bounded sample."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.layers import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path no other run uses, under the cluster's shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read from there.

    Later reads don't repeat the work behind ``df``, load only the columns they
    use, and survive the loss of any executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, strata: Column, per_stratum: int, most_strata: int) -> DataFrame:
    """Texts of at most ``per_stratum`` labelled documents of each stratum, always the same ones.

    ``labels`` has one row per ``doc_id``; ``strata`` is computed on it and takes the
    values 0 to ``most_strata`` - 1. The ids are chosen by hash from the label table
    alone, so only the texts of the chosen documents are read into the sample; of
    documents sharing an id, one is taken.
    """
    marked = labels.where(F.col("doc_id").isNotNull()).withColumn("stratum", strata)
    chosen = None
    for s in range(most_strata):
        part = marked.where(F.col("stratum") == s).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_stratum)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most per_stratum * most_strata ids, so the broadcast side is bounded.
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "stratum").agg(F.min("text").alias("text"))


def fit_on_sample(sample: DataFrame, fit: Callable[[pd.DataFrame], Any]) -> Any:
    """The result of ``fit`` on all rows of a bounded sample, run in one task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        frame = pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(columns=columns)
        yield pd.DataFrame({"model": [pickle.dumps(fit(frame))]})

    columns = sample.columns
    made = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(made.model) if made else fit(pd.DataFrame(columns=columns))  # no rows, no task
