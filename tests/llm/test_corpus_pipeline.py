from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select(
        "doc_id", "text", "lang", "source", "n_chars")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 4
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_take_empty_tables(spark, sf01):
    empty = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf01).collect() == []
