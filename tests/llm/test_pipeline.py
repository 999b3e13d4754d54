"""The stages hand on whole documents, and the token files keep their mix."""

from __future__ import annotations

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def test_stages_on_a_corpus(spark, sf_small, scratch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(pipeline.STAGES[:-1]):
        stage(spark, docs, sf_small).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0
    index = pipeline.token_output(spark, docs, sf_small)
    mixed = [r.doc_id for r in docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    assert [r.doc_id for r in index.orderBy("part", "at").collect()] == mixed


def test_run_gives_the_index(spark, sf_small):
    index = pipeline.run(spark, sf_small)
    assert index.where(F.col("n_tokens") < 1).count() == 0 and index.count() > 0
