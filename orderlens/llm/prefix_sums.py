"""Running totals within groups, where one group may hold most of the rows.

A window over a whole group runs in one task.  Here a group's rows carry a
hash-random sort key, whose leading bits cut the group into key ranges of
about equal size.  Totals per range give each range its starting value, and
only the rows of one range meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    group: str,
    value: Column,
    order: Column,
    ties: list[Column],
    out: str,
    range_bits: int = 10,
) -> DataFrame:
    """Add `out`: the sum of `value` over the rows before this one in its group.

    `group` must hold no nulls.  Rows are ordered by the hash-random long
    `order`, then by `ties`.  A group is cut into 2**range_bits key ranges.
    `df` is read twice, so it must be stored or cheap to recompute.
    """
    keyed = df.withColumns(
        {
            "__order": order,
            "__value": value.cast("long"),
            "__range": F.shiftright(order, 64 - range_bits).cast("int"),
        }
    )
    totals = keyed.groupBy(group, "__range").agg(F.sum("__value").alias("__total"))
    earlier = (
        Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = totals.select(
        F.col(group).alias("__start_group"),
        F.col("__range").alias("__start_range"),
        F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"),
    )
    in_range = (
        Window.partitionBy(group, "__range")
        .orderBy("__order", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = keyed.withColumn("__before", F.coalesce(F.sum("__value").over(in_range), F.lit(0)))
    joined = local.join(
        starts,
        (F.col(group) == F.col("__start_group")) & (F.col("__range") == F.col("__start_range")),
    )
    return joined.withColumn(out, F.col("__start") + F.col("__before")).drop(
        "__order", "__value", "__range", "__start", "__before", "__start_group", "__start_range"
    )
