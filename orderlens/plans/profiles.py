"""One row per person for retention campaigns: address, value and churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.star import dim_customers
from orderlens.plans.base import delivered_order_totals


def latest_addresses(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """City and state of each person's latest delivered order with priced items.

    Orders without a readable purchase time count as earliest; of orders
    placed at the same time, the largest order id counts.
    """
    placed = delivered_order_totals(orders, items).select("order_id", "customer_id", "purchase_timestamp")
    addressed = placed.join(dim_customers(customers), "customer_id")
    latest = F.max_by(F.struct("city", "state"), F.struct("purchase_timestamp", "order_id"))
    return addressed.groupBy("unique_customer_id").agg(latest.alias("a")).select(
        F.col("unique_customer_id").alias("_person"), "a.city", "a.state"
    )


def customer_profile(
    segments: DataFrame, orders: DataFrame, customers: DataFrame, items: DataFrame, scores: DataFrame
) -> DataFrame:
    """Every person of ``segments`` (RFM) with their latest address and highest churn probability."""
    risk = scores.groupBy(F.col("unique_customer_id").alias("_scored")).agg(
        F.max("churn_probability").alias("churn_probability")
    )
    person = F.col("unique_customer_id")
    return (
        segments.join(latest_addresses(orders, customers, items), person.eqNullSafe(F.col("_person")), "left")
        .join(risk, person.eqNullSafe(F.col("_scored")), "left")
        .select(
            "unique_customer_id", "city", "state", "recency_days", "frequency", "monetary",
            "rfm_segment", "churn_probability",
        )
    )
