"""How busy sellers are when a new order comes in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import parse_timestamp
from orderlens.operators.clean import DELIVERED
from orderlens.operators.timelines import running_total
from orderlens.plans.base import priced_items
from orderlens.session import cut_lineage


def seller_backlog(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller and delivered order, the seller's other orders not yet handed to the carrier.

    An order is open from its purchase, included, to its hand-over, excluded.
    Every order is one event that opens it and one that closes it; the events of a
    seller added up in order of time give the open orders at any moment.  ``late``
    tells whether the order arrived after the promised date.
    """
    purchase, handed = parse_timestamp("order_purchase_timestamp"), parse_timestamp("order_delivered_carrier_date")
    arrived, promised = parse_timestamp("order_delivered_customer_date"), parse_timestamp("order_estimated_delivery_date")
    timed = (
        orders.where(F.col("order_status") == DELIVERED)
        .select(
            "order_id",
            purchase.alias("purchase_timestamp"),
            F.when(handed > purchase, handed).alias("handed_over"),
            (F.to_date(arrived) > F.to_date(promised)).alias("late"),
        )
        .where(F.col("purchase_timestamp").isNotNull())
    )
    sold = priced_items(items).select("order_id", "seller_id").distinct()
    is_open = F.col("handed_over").isNotNull()
    opening = F.struct(F.col("purchase_timestamp").alias("at"), is_open.cast("int").alias("change"), F.lit(True).alias("is_order"))
    closing = F.struct(F.col("handed_over").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("is_order"))
    events = cut_lineage(
        timed.join(sold, "order_id")
        .withColumn("event", F.explode(F.array(opening, closing)))
        .select("seller_id", "order_id", "late", "event.*")
        .where(F.col("at").isNotNull())
    )
    counted = running_total(events, "seller_id", "at", "change", "open").where("is_order")
    return counted.select(
        "seller_id",
        "order_id",
        F.col("at").alias("purchase_timestamp"),
        (F.col("open") - F.col("change")).cast("long").alias("open_orders"),
        "late",
    )
