"""Splitting documents by ids without a shuffle of all texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.llm.exact_dedup import without_copies
from orderlens.llm.text import split_by_ids, without_rows


@pytest.mark.parametrize("every", [1, 7, 5000])
def test_split_finds_all_ids_and_few_others(spark, every):
    docs = spark.range(0, 5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("__n"))
    ids = docs.where(F.col("doc_id") % every == 3).select("doc_id")
    maybe, others = split_by_ids(docs, ids)
    found, rest = ({r["doc_id"] for r in part.collect()} for part in (maybe, others))
    wanted = {r["doc_id"] for r in ids.collect()}
    assert wanted <= found and len(found) <= len(wanted) + 20 and found | rest == set(range(5000)) and not found & rest
    left = without_rows(docs, ids)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(range(5000)) - wanted)


def test_copies_and_repeated_rows_go(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "c"), (3, "c"), (3, "c"), (4, None), (5, " "), (6, "d"), (7, "ab"), (7, "ab")]
    got = without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, "a b"), (3, "c"), (5, " "), (6, "d")]
