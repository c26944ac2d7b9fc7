"""Streaming jobs: chunked arrival in shuffled order, a stop and restart, late rows.

Each test splits the real source tables into several Parquet files and feeds
them in two rounds, items partly before their orders; the final result must
equal the batch job over the whole tables, and a restart with no new input
must change nothing.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens import runners
from orderlens.sources.raw import RawTables
from tests.helpers import _same, _sort_key


def land_chunks(spark, df, folder, parts, seed, rounds):
    """Write ``df`` as ``parts`` files into ``folder``, yielding after each round."""
    shuffled = df.withColumn("_chunk", (F.abs(F.xxhash64(F.lit(seed), *df.columns)) % parts).cast("int"))
    os.makedirs(folder, exist_ok=True)
    for r, chunk_ids in enumerate(rounds):
        for c in chunk_ids:
            part = shuffled.where(F.col("_chunk") == c).drop("_chunk")
            part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{c}")
            for f in os.listdir(f"{folder}/_tmp_{c}"):
                if f.endswith(".parquet"):
                    os.rename(f"{folder}/_tmp_{c}/{f}", f"{folder}/chunk_{r}_{c}.parquet")


def same_rows(got, want):
    g = sorted([tuple(r) for r in got], key=_sort_key)
    w = sorted([tuple(r) for r in want], key=_sort_key)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)


def test_monthly_revenue_stream_restart_and_late_rows(spark, odd, scratch):
    from orderlens.streaming.monthly import read_monthly_revenue, start_monthly_revenue_stream

    raw = RawTables(spark, odd)
    orders_dir, items_dir = f"{scratch}/orders", f"{scratch}/items"
    # Round one: most items but only part of the orders; round two: the rest.
    land_chunks(spark, raw.order_items, items_dir, 4, 1, [[0, 1, 2]])
    land_chunks(spark, raw.shop_orders, orders_dir, 4, 2, [[0, 1]])

    def run():
        q = start_monthly_revenue_stream(
            spark, orders_dir, items_dir, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
        )
        q.awaitTermination()

    run()
    land_chunks(spark, raw.order_items, items_dir, 4, 1, [[3]])
    land_chunks(spark, raw.shop_orders, orders_dir, 4, 2, [[2, 3]])
    run()
    want = runners.monthly_revenue(spark, odd).collect()
    same_rows(read_monthly_revenue(spark, f"{scratch}/out").collect(), want)
    run()
    same_rows(read_monthly_revenue(spark, f"{scratch}/out").collect(), want)


def test_customer_retention_stream_moves_people_between_types(spark, odd, scratch):
    from orderlens.streaming.retention import read_customer_retention, start_customer_retention_stream

    raw = RawTables(spark, odd)
    orders_dir, cust_dir = f"{scratch}/orders", f"{scratch}/customers"
    land_chunks(spark, raw.shop_orders, orders_dir, 4, 3, [[0, 2]])
    land_chunks(spark, raw.shop_customers, cust_dir, 3, 4, [[1]])

    def run():
        start_customer_retention_stream(
            spark, orders_dir, cust_dir, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
        ).awaitTermination()

    run()
    land_chunks(spark, raw.shop_orders, orders_dir, 4, 3, [[1, 3]])
    land_chunks(spark, raw.shop_customers, cust_dir, 3, 4, [[0, 2]])
    run()
    run()
    want = runners.customer_retention(spark, odd).collect()
    same_rows(read_customer_retention(spark, f"{scratch}/out").collect(), want)


def test_review_scores_stream_takes_late_reviews(spark, odd, scratch):
    from orderlens.streaming.reviews import (
        compact_review_scores,
        read_review_scores,
        start_review_scores_stream,
    )

    raw = RawTables(spark, odd)
    orders_dir, rev_dir = f"{scratch}/orders", f"{scratch}/reviews"
    land_chunks(spark, raw.shop_orders, orders_dir, 2, 5, [[0]])
    land_chunks(spark, raw.order_reviews, rev_dir, 3, 6, [[0, 1]])

    def run():
        start_review_scores_stream(
            spark, orders_dir, rev_dir, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1
        ).awaitTermination()

    run()
    assert compact_review_scores(spark, f"{scratch}/out") is not None
    land_chunks(spark, raw.shop_orders, orders_dir, 2, 5, [[1]])
    land_chunks(spark, raw.order_reviews, rev_dir, 3, 6, [[2]])
    run()
    run()
    want = runners.order_review_scores(spark, odd).collect()
    same_rows(read_review_scores(spark, f"{scratch}/out").collect(), want)
    compact_review_scores(spark, f"{scratch}/out")
    same_rows(read_review_scores(spark, f"{scratch}/out").collect(), want)


def test_damaged_review_log_raises(spark, tmp_path):
    from orderlens.streaming.reviews import read_review_scores

    assert read_review_scores(spark, str(tmp_path)).count() == 0
    folder = tmp_path / "changes" / "batch=0"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("cut off")  # made up for the test
    with pytest.raises(Exception, match="(?i)parquet|footer|schema"):
        read_review_scores(spark, str(tmp_path)).collect()


def test_incremental_ingest_completes_early_items(spark, odd, scratch):
    from orderlens.streaming.ingest import read_order_item_facts, start_ingest

    raw = RawTables(spark, odd)
    orders_dir, items_dir = f"{scratch}/orders", f"{scratch}/items"
    land_chunks(spark, raw.order_items, items_dir, 3, 7, [[0, 1]])
    land_chunks(spark, raw.shop_orders, orders_dir, 3, 8, [[2]])

    def run():
        for q in start_ingest(spark, orders_dir, items_dir, f"{scratch}/out", f"{scratch}/ckpt", 1):
            q.awaitTermination()

    run()
    early = read_order_item_facts(spark, f"{scratch}/out")
    assert early.where(F.col("is_delivered").isNull()).count() > 0
    land_chunks(spark, raw.order_items, items_dir, 3, 7, [[2]])
    land_chunks(spark, raw.shop_orders, orders_dir, 3, 8, [[0, 1]])
    run()
    run()
    facts = runners.fact_order_items(spark, odd)
    flags = runners.fact_orders(spark, odd).select("order_id", "is_delivered")
    want = facts.join(flags, "order_id", "left").collect()
    same_rows(read_order_item_facts(spark, f"{scratch}/out").collect(), want)
