"""The stages from raw documents to token files, one after another on the stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelbeat import tables
from reelbeat.llm.common import stored
from reelbeat.llm.mixing import mix_documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_keeps_rows_of_the_one_before(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = tables.load(spark, folder, "documents")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left and left <= ids
        ids = left
    mixed = [r["doc_id"] for r in docs.orderBy(*corpus_pipeline.FILE_ORDER).collect()]
    name, last = corpus_pipeline.STAGES[-1]
    written = last(spark, docs, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in written] == mixed != sorted(mixed)


def test_mixed_order_survives_other_column_names(spark):
    rows = [(i, "a b c", f"s{i % 2}", 0, 0.0, i) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, round int, finish_time double, mixed_id long")
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.where(F.col("doc_id") != F.col("mixed_id")).count() == 0 and mixed.count() > 30
