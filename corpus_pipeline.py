"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where `docs` are the documents the
stage before it kept and `folder` holds the corpus tables, and returns a
DataFrame.  Every result is stored as Parquet on the shared folder and read
again, so a lost executor costs one stage at most.  All stages but the last
return documents in the columns they came in.

Each stage returns an empty table for an empty one; nulls, empty texts,
repeated rows and further columns are treated as its operator states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import exact_dedup, line_quality, mixing, ngram_join, packing
from orderlens.session import new_work_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return line_quality.good_documents(docs, labels)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of every group of texts that are equal but for white space."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of every group of documents linked by sharing most of their 5-word n-grams."""
    return ngram_join.without_near_copies(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from every source up to its share of the words, some of them twice."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
