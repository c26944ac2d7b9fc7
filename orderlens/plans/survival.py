"""How soon people buy again, fair to those who had little time to do so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.base import delivered_orders, latest_purchase_date, person_lookup, sorted_small


def return_dates(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person the dates of their first and second delivered order: unique_customer_id, first_date, returned.

    ``returned`` is null without a second one.  A person is reduced to their
    buying days, at most one per calendar day.
    """
    bought = delivered_orders(orders).where(F.col("purchase_date").isNotNull())
    days = (
        bought.select("customer_id", "purchase_date")
        .join(person_lookup(customers), "customer_id")
        .groupBy("unique_customer_id", "purchase_date")
        .agg(F.count(F.lit(1)).alias("orders"))
        .groupBy("unique_customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("purchase_date", "orders"))).alias("days"))
    )
    first, second = F.col("days")[0], F.get("days", F.lit(1))["purchase_date"]
    return days.select(
        "unique_customer_id",
        first["purchase_date"].alias("first_date"),
        F.when(first["orders"] > 1, first["purchase_date"]).otherwise(second).alias("returned"),
    )


def repeat_purchase_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of people who buy again within a number of days.

    Each person is followed from their first delivered order to their second, or
    to the end of the data if there is none.  Someone whose observation ends
    early counts as at risk until then and not after, so recent buyers do not
    pass for lost ones.  One row per number of days after which someone returned.

    The curve has one row per number of days, so the windows see a small table.
    """
    end = F.coalesce("returned", latest_purchase_date(orders).scalar())
    followed = return_dates(orders, customers).select(
        F.datediff(end, "first_date").alias("days"), F.col("returned").isNotNull().cast("int").alias("again")
    )
    ended = followed.groupBy("days").agg(F.count(F.lit(1)).alias("people"), F.sum("again").alias("bought_again"))
    later = Window.orderBy(F.desc("days"))  # one row per number of days
    earlier = Window.orderBy("days")
    stay = 1 - F.col("bought_again") / F.col("at_risk")
    # Adding logarithms multiplies the shares that stay away; nobody left makes the product 0.
    curve = (
        ended.withColumn("at_risk", F.sum("people").over(later))
        .where("bought_again > 0")
        .withColumn("_log", F.sum(F.when(stay > 0, F.ln(stay)).otherwise(0.0)).over(earlier))
        .withColumn("_none", F.min(stay).over(earlier) <= 0)
    )
    return sorted_small(
        curve.select(
            "days",
            "at_risk",
            "bought_again",
            F.when(F.col("_none"), 1.0).otherwise(1 - F.exp("_log")).alias("repurchase_share"),
        ),
        "days",
    )
