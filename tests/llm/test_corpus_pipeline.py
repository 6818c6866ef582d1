"""The corpus pipeline end to end, on a small corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    result = corpus_pipeline.run(spark, medium)
    kept = result.count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert result.where("n_tokens != size(ids)").count() == 0
    masked = corpus_pipeline.mask_secrets(spark, docs, medium)
    assert masked.columns == docs.columns and masked.count() == docs.count()


def test_stages_return_columns_named_like_results_unchanged(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("*", "7 score", "'x' hits", "doc_id n_words", "'y' Items")
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.drop_benchmark_leaks):
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.where("score != 7 or hits != 'x' or n_words != doc_id or Items != 'y'").count() == 0
