"""Repeat buying by the month of the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import ratio_pct_half_up
from orderlens.plans.base import delivered_orders, person_lookup, sorted_small


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People of each first-purchase month who buy in each later month.

    A person is reduced to the set of months they bought in, which is small
    however many orders they have; cohort and activity both follow from it.
    """
    bought = delivered_orders(orders).where(F.col("purchase_date").isNotNull())
    people = (
        bought.select("customer_id", F.trunc("purchase_date", "month").alias("month"))
        .join(person_lookup(customers), "customer_id")
        .groupBy("unique_customer_id")
        .agg(F.collect_set("month").alias("months"))
    )
    active = people.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")  # both are first days
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Everybody buys in their first month, so its count is the size of the cohort.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return sorted_small(
        counts.select(
            "cohort_month",
            "months_since",
            size.alias("cohort_size"),
            "active_customers",
            ratio_pct_half_up("active_customers", size).alias("retention_pct"),
        ),
        "cohort_month",
        "months_since",
    )
