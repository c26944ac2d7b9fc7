"""BI extracts and dashboard measures.

* ``orders_master``: one row per delivered order with person, address,
  calendar attributes and order totals.
* ``customer_summary``: orders, spend, first/last purchase and buyer type
  per person and address.
* ``executive_kpis`` and ``revenue_by_state``: dashboard headline figures.

The category extract is ``orderlens.plans.analytics.category_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import mean_half_up, money, ratio_pct_half_up
from orderlens.operators.star import calendar_columns
from orderlens.plans.analytics import buyer_type
from orderlens.plans.base import cleaned_customers, delivered_order_totals, sorted_small

CUSTOMER_TYPES = ("One-time", "Returning", "Loyal")


def delivered_orders_with_customers(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Delivered orders with items, joined to their cleaned customer row (inner)."""
    per_order = delivered_order_totals(orders, items)
    if "has_customer" in per_order.columns:
        return per_order.where("has_customer")
    return per_order.join(cleaned_customers(customers), "customer_id")


def orders_master(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivered order with items, a customer row and a purchase date.

    Calendar attributes are derived from the purchase date directly; they are
    the same values the date dimension holds, without a join against it.
    """
    base = delivered_orders_with_customers(orders, customers, items).where(
        F.col("purchase_date").isNotNull()
    )
    return base.select(
        "order_id",
        "purchase_date",
        "order_status",
        F.lit(True).alias("is_delivered"),
        "unique_customer_id",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        *calendar_columns("purchase_date"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.col("freight").cast("decimal(28,2)").alias("freight"),
        F.col("item_count").cast("long").alias("item_count"),
    )


def customer_summary(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per (person, city, state): orders, spend, first and last purchase, buyer type.

    A person who ordered from two addresses has two rows.
    """
    base = delivered_orders_with_customers(orders, customers, items)
    agg = base.groupBy("unique_customer_id", "city", "state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("spent"),
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
    )
    return agg.select(
        "unique_customer_id",
        "city",
        "state",
        "total_orders",
        money("spent").alias("total_spent"),
        "first_order_date",
        "last_order_date",
        buyer_type(F.col("total_orders"), CUSTOMER_TYPES).alias("customer_type"),
    )


def executive_kpis(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, orders, people, one-time-buyer rate and revenue per order.

    People are counted by a per-person aggregate followed by one global
    aggregate, so there is no distinct count over all orders.
    """
    master = orders_master(orders, customers, items)
    per_person = master.groupBy("unique_customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")
    )
    totals = per_person.agg(
        F.sum("revenue").alias("revenue"),
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(F.col("n") == 1, 1)).alias("one_time"),
    )
    return totals.select(
        money(F.coalesce("revenue", F.lit(0))).alias("total_revenue"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"),
        F.col("people").alias("total_customers"),
        ratio_pct_half_up(F.col("one_time"), F.col("people")).alias("one_time_buyer_pct"),
        mean_half_up(F.col("revenue"), F.col("orders")).alias("revenue_per_order"),
    )


def revenue_by_state(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered revenue and orders per normalised customer state."""
    master = orders_master(orders, customers, items)
    return (
        master.groupBy("customer_state")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("total_orders"))
        .select("customer_state", money("revenue").alias("total_revenue"), "total_orders")
        .transform(lambda df: sorted_small(df, F.desc("total_revenue"), "customer_state"))
    )
