"""Corpus jobs over a folder holding `documents`, `labels` and `embeddings` as Parquet.

Each function takes a session and the folder and returns one row per
document (or per piece of a document, or per search result) with the job's findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    alignment,
    credentials,
    exact_dedup,
    licenses,
    line_quality,
    manifest,
    mixing,
    ngram_join,
    packing,
    quality_rules,
    repeats,
    toxicity,
    vector_search,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Marks of some documents: doc_id, quality and toxic, 0 or 1."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from its lines."""
    return line_quality.quality_scores(documents(spark, folder), labels(spark, folder))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.rule_ledger(documents(spark, folder))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.POLICIES["v1"])).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["v2"]).alias("kept"),
        "failed_rules",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_scan(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix_sources(documents(spark, folder)).drop("epochs")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document and how many of them look live."""
    return credentials.secret_scan(documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(documents(spark, folder), labels(spark, folder))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return ngram_join.near_copies(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return packing.pack_documents(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur elsewhere too."""
    return repeats.without_repeats(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in the corpus's Merkle tree, and a check that changes are noticed."""
    return manifest.corpus_manifest(documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align_tokenizers(documents(spark, folder))
