"""Exact, repeatable stratified splits and balanced class weights.

``randomSplit`` and ``sampleBy`` are approximate and their choice depends on
partitioning.  Here each row gets a seeded 64-bit hash of its key; within
each class the rows with the smallest hashes (ties by key) form the test
set, and exactly ``round_half_up(fraction * n_class)`` of them are taken.
The choice depends only on the seed and the row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import rank_by
from orderlens.session import cut_lineage

_PPM = 1_000_000


def _half_up_share(n, fraction: float):
    """round_half_up(fraction * n) in integers (fraction to six decimals)."""
    num = n * int(round(fraction * _PPM)) * 2 + _PPM
    return F.call_function("div", num, F.lit(2 * _PPM).cast("long"))


def stratified_split(
    df: DataFrame,
    label: str,
    key: list[str],
    test_fraction: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split_col`` = ``test`` or ``train``, stratified by ``label``.

    Only (label, hash, key) is sorted, with the distributed global rank, so a
    class holding most rows is never gathered in one task.  The last test row
    of each class then tells the split of every stored row; keys are unique.
    """
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(k) for k in key])
    hashed = cut_lineage(df.withColumn("_h", h))
    order = [F.asc(label), F.asc("_h")] + [F.asc_nulls_first(k) for k in key]
    ranked = rank_by(hashed.select(label, "_h", *key), order, "_grank")
    before = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        ranked.groupBy(label)
        .agg(F.count(F.lit(1)).alias("_class_n"))
        .select(
            label,
            _half_up_share(F.col("_class_n"), test_fraction).alias("_class_test"),
            F.coalesce(F.sum("_class_n").over(before), F.lit(0)).alias("_class_offset"),
        )
    )
    in_class = F.col("_grank") - F.col("_class_offset")
    place = F.struct("_h", *key)
    last_test = (
        ranked.join(F.broadcast(sizes), label)
        .where(in_class == F.col("_class_test"))
        .select(label, place.alias("_last"))
    )  # one row per class at most
    is_test = F.coalesce(place <= F.col("_last"), F.lit(False))
    return (
        hashed.join(F.broadcast(last_test), label, "left")
        .withColumn(split_col, F.when(is_test, "test").otherwise("train"))
        .drop("_h", "_last")
    )


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Balanced weights: all rows / (classes present * rows of the class)."""
    everything = Window.partitionBy()
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    return counts.select(
        label,
        "train_rows",
        (
            F.sum("train_rows").over(everything).cast("double")
            / (F.count(F.lit(1)).over(everything) * F.col("train_rows"))
        ).alias("weight"),
    )
