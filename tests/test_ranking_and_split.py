"""Distributed tiles and ranks, the stratified split and class weights."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlens.operators.ranking import approximate_tiles, exact_tiles
from orderlens.operators.sampling import class_weights, stratified_split
from orderlens.plans.analytics import rfm_segment


def ntile(n: int, k: int) -> list[int]:
    q, m = divmod(n, k)
    sizes = [q + 1] * m + [q] * (k - m)
    return [t + 1 for t, size in enumerate(sizes) for _ in range(size)]


def test_equal_values_split_by_id(spark):
    df = spark.createDataFrame([(f"p{i:02d}", 5) for i in range(10)], "id string, v int")
    got = sorted(r["t"] for r in exact_tiles(df, "v", "id", "t").collect())
    assert [got.count(t) for t in (1, 2, 3, 4)] == [3, 3, 2, 2]
    small = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    assert sorted(r["t"] for r in exact_tiles(small, "v", "id", "t").collect()) == [1, 2, 3]


def test_exact_tiles_match_brute_force_at_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(f"id{rnd.randrange(10**6):06d}-{i}", rnd.choice([None, 1, 2, 2, 3, 50])) for i in range(997)]
    df = spark.createDataFrame(rows, "id string, v int")
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    expected = dict(zip([r[0] for r in order], ntile(len(rows), 4)))
    for parts in (1, 3, 16):
        got = exact_tiles(df.repartition(parts), "v", "id", "t", descending=True).collect()
        assert {r["id"]: r["t"] for r in got} == expected


def test_approximate_tiles_are_exact_for_small_inputs_and_close_for_large(spark):
    rnd = random.Random(3)
    rows = [(f"c{i:06d}", rnd.choice([1, 1, 1, 1, 2, 3])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id string, v long")
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    exact = dict(zip([r[0] for r in order], ntile(len(rows), 4)))
    full = approximate_tiles(df, "v", "id", "t", marks=5_000).collect()
    assert {r["id"]: r["t"] for r in full} == exact
    sampled = {r["id"]: r["t"] for r in approximate_tiles(df, "v", "id", "t", marks=100).collect()}
    bounds = [1250, 2500, 3750]
    for pos, (ident, _) in enumerate(order, start=1):
        if sampled[ident] != exact[ident]:
            assert abs(sampled[ident] - exact[ident]) == 1
            assert min(abs(pos - b) for b in bounds) <= 0.01 * len(rows)


def test_segment_labels(spark):
    df = spark.createDataFrame([(t,) for t in (3, 4, 5, 6, 7, 9, 10, 12)], "t int")
    got = [r[0] for r in df.select(rfm_segment(F.col("t"))).collect()]
    assert got == ["Lost", "Lost", "At Risk", "At Risk", "Loyal", "Loyal", "Champion", "Champion"]


def test_stratified_split_sizes_and_weights(spark):
    # 970 churned and 30 returned rows.
    rows = [(f"u{i:04d}", "Cat", "SP", 1 if i < 970 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "unique_customer_id string, category string, seller_state string, churned int")
    key = ["unique_customer_id", "category", "seller_state"]
    split = stratified_split(df, "churned", key)
    counts = {(r["churned"], r["split"]): r["count"] for r in split.groupBy("churned", "split").count().collect()}
    assert counts == {(1, "test"): 194, (1, "train"): 776, (0, "test"): 6, (0, "train"): 24}
    again = stratified_split(df.repartition(7), "churned", key)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    other = stratified_split(df, "churned", key, seed=7)
    assert sorted(map(tuple, split.collect())) != sorted(map(tuple, other.collect()))
    w = {r["churned"]: (r["train_rows"], r["weight"]) for r in class_weights(split.where("split = 'train'"), "churned").collect()}
    assert w[1] == (776, 800 / 1552) and w[0] == (24, 800 / 48)
