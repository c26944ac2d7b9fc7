"""Where people lived when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import parse_timestamp
from orderlens.operators.timelines import running_total, with_previous
from orderlens.plans.base import cleaned_customers
from orderlens.session import cut_lineage


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The periods in which each person used each address, from all their orders.

    Consecutive orders with the same city and state form a period, which lasts
    until the next one begins; the last has no end.  Returning to an earlier
    address starts a new period.  Orders of the same second follow their ids.
    """
    placed = (
        orders.select(
            "order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("at")
        )
        .where(F.col("at").isNotNull())
        .join(cleaned_customers(customers).select("customer_id", "unique_customer_id", "city", "state"), "customer_id")
        .where(F.col("unique_customer_id").isNotNull())
        .drop("customer_id")
    )
    order = ("order_id",)
    led = with_previous(cut_lineage(placed), "unique_customer_id", "at", order, ["city", "state"], "before")
    same = (
        F.col("before").isNotNull()
        & F.col("city").eqNullSafe(F.col("before.city"))
        & F.col("state").eqNullSafe(F.col("before.state"))
    )
    marked = cut_lineage(led.withColumn("moved", (~same).cast("int")).drop("before"))
    numbered = running_total(marked, "unique_customer_id", "at", "moved", "period", order)
    # An order that starts a period also ends the one before it.
    own = F.struct(F.col("period"), F.col("at").alias("start"), F.lit(None).cast("timestamp_ntz").alias("end"))
    ended = F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast("timestamp_ntz").alias("start"), F.col("at").alias("end"))
    parts = numbered.withColumn(
        "part", F.explode(F.when((F.col("moved") == 1) & (F.col("period") > 1), F.array(own, ended)).otherwise(F.array(own)))
    )
    address = F.max(F.when(F.col("part.start").isNotNull(), F.struct("city", "state")))
    return (
        parts.groupBy("unique_customer_id", F.col("part.period").cast("int").alias("period"))
        .agg(
            address.alias("address"),
            F.min("part.start").alias("valid_from"),
            F.max("part.end").alias("valid_to"),
            F.count("part.start").alias("orders"),
        )
        .select("unique_customer_id", "period", "address.city", "address.state", "valid_from", "valid_to", "orders")
    )
