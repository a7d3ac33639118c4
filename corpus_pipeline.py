"""Prepare a document table for training: one stage after the other, each on what the one before kept.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm import byte_bpe, decontamination, exact_copies, jaccard_join, language_id
from promokit.llm.tables import free_name, read_corpus
from promokit.session import shared_dir


def identified_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language is recognised; the languages are learned from the labelled ones."""
    name = free_name(docs, "identified")
    found = language_id.identify(docs, language_id.fit_languages(docs), out_col=name)
    return found.filter(F.col(name).accepted).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not contaminated with passages of the benchmark."""
    name = free_name(docs, "passages")
    marked = decontamination.mark_passages(docs, read_corpus(spark, base_dir, "benchmark"), out_col=name)
    return marked.filter(~decontamination.contaminated(name)).select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        exact.alias("decodes_exactly"))


STAGES = [
    ("language_id", identified_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("byte_bpe", tokenised),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents, each stage's result written to shared storage first."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, "corpus", name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
