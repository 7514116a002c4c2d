"""The corpus pipeline on small tables: every stage on odd and on empty documents, and all of them in a row."""

from __future__ import annotations

import pytest

import corpus_pipeline

EXTRA = ("size", "reach", "copies", "target", "dropped_lines", "class_id", "score")


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_stages_keep_other_columns(spark, odd, rows):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(60 if rows == "odd" else 0)
    for name in EXTRA:  # columns of the user's own, named like some that the stages add
        docs = docs.selectExpr("*", f"concat('{name} of ', doc_id) AS {name}")
    before = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        for r in kept.collect():
            assert [r[c] for c in ("lang", "source", *EXTRA)] == [before[r.doc_id][c] for c in ("lang", "source", *EXTRA)]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert {r.doc_id for r in packed.collect()} == set(before)


def test_run_packs_what_the_stages_keep(spark, small):
    packed = corpus_pipeline.run(spark, small).toPandas()
    known = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert len(packed) and set(packed["doc_id"]) <= known
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
