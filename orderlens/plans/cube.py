"""Revenue and buyers by any mix of month, customer state and category, kept up to date cheaply.

The store holds one row per month, state and category and batch of orders: item
count, exact revenue and a theta sketch of the buyers.  Sketches merge without
counting anyone twice, so a new batch adds its own small summary and no order is
read again.  Every coarser total is made from these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import money
from orderlens.plans.analytics import category_items
from orderlens.plans.base import cleaned_customers, delivered_orders

DIMENSIONS = ("month", "customer_state", "category")
SKETCH_BITS = 14  # exact up to 16,384 buyers, then off by about 0.8%


def cube_summary(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """month, customer_state, category, items, revenue and a sketch of the buyers, from delivered priced items."""
    months = delivered_orders(orders).where(F.col("purchase_date").isNotNull()).select(
        F.col("order_id").alias("dated_order"), F.trunc("purchase_date", "month").alias("month")
    )
    people = cleaned_customers(customers).select(
        "customer_id", "unique_customer_id", F.col("state").alias("customer_state")
    )
    sold = category_items(orders, items, products, translations).join(months, F.col("order_id") == F.col("dated_order"))
    return (
        sold.join(people, "customer_id")
        .groupBy(*DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").cast("decimal(28,2)").alias("revenue"),
            F.theta_sketch_agg("unique_customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def add_to_cube(summary: DataFrame, path: str, batch: str) -> None:
    """Store the summary of a batch of new orders; storing a batch again replaces it."""
    summary.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """Items, revenue and buyers for each of the eight subsets of the dimensions.

    ``grouped_by`` names the dimensions of a row, or ``total``; the others are null.
    """
    stored = spark.read.parquet(path)
    grouped = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]
    totals = stored.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *grouped).alias("grouped_by"),
        F.sum("items").alias("items"),
        money(F.sum("revenue")).alias("total_revenue"),
        F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers"),
    )
    return totals.where("items > 0").select(
        F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")).alias("grouped_by"),
        *DIMENSIONS,
        "items",
        "total_revenue",
        F.theta_sketch_estimate("buyers").cast("double").alias("approx_buyers"),
    )
