"""Prepares a text corpus for training: quality, near copies, benchmark leaks, secrets, tokens.

Each stage works on all documents that the one before it kept. Its result is written to shared
storage and read again, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import bpe, common, decontamination, jaccard_join, quality_classifier, secret_scan
from commerce_marts.session import checkpoint_root
from commerce_marts.sources.tables import read_table


def _put_aside(docs: DataFrame, *results: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns that are named like results renamed, and all columns as they were."""
    aside = {c: f"__own_{c}" for c in docs.columns if c.lower() in results}
    return docs.withColumnsRenamed(aside), [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts. Without any label all are accepted."""
    model = quality_classifier.learn_quality(docs, read_table(spark, base, "labels"))
    docs, own = _put_aside(docs, "score")
    return quality_classifier.score_quality(docs, model).where("score >= 0.5").select(own)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Rows that repeat
    an id and its text stay once; rows without an id stay."""
    groups = jaccard_join.similar_documents(docs)
    if not groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").isEmpty():
        docs = docs.where("doc_id is null").unionByName(
            docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    docs, own = _put_aside(docs, "hits", "items", "n_words")
    return decontamination.find_contamination(docs, read_table(spark, base, "benchmark")).where("size(hits) = 0").select(own)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths set anew."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    vocabulary = bpe.Vocabulary(common.tokenizer_file("byte_bpe_50k.json"))
    return bpe.encode(docs, vocabulary, keep_text=False).select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, base, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
