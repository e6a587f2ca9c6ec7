"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_one_of_each_group(spark, data_dir):
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert found.columns == ["doc_id", "lang", "source", "tokens", "n_tokens"]
    assert found.count() == found.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < found.count() < docs.count()
    texts = docs.join(found, "doc_id", "left_semi")
    assert texts.select("text").distinct().count() == texts.count()
