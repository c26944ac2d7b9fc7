"""The star schema: four dimensions and two facts built from cleaned sources.

Tables keep the warehouse column names and types of
``orderlens.sources.schemas.WAREHOUSE_SCHEMAS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.clean import (
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_products,
    clean_sellers,
    delivered_flag,
)
from orderlens.functions.times import parse_timestamp


def dim_customers(customers: DataFrame) -> DataFrame:
    return clean_customers(customers)


def dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    p = clean_products(products, translations)
    return p.select(
        "product_id",
        "category_english",
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    s = clean_sellers(sellers)
    return s.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def calendar_columns(date_col: str = "date") -> list:
    """Calendar attributes of a date column: year, month, names, quarter, weekend."""
    d = F.col(date_col)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("weekday"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def purchase_dates(orders: DataFrame) -> DataFrame:
    """The parsed purchase date of every order (nulls kept)."""
    return orders.select(
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date")
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last parseable purchase date.

    The bounds come from a global min/max aggregate (one row); the days are
    generated with ``sequence`` and exploded, so the calendar never touches
    the order rows again.
    """
    bounds = purchase_dates(orders).agg(
        F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select("date", *calendar_columns("date"))


def fact_orders(orders: DataFrame) -> DataFrame:
    """Orders of every status with purchase timestamp, date and the delivered flag."""
    purchase = parse_timestamp("order_purchase_timestamp")
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date(purchase).alias("purchase_date"),
        purchase.alias("purchase_timestamp"),
        parse_timestamp("order_delivered_customer_date").alias("order_delivered_customer_date"),
        parse_timestamp("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
        delivered_flag().alias("is_delivered"),
    )


def fact_order_items(items: DataFrame) -> DataFrame:
    """Priced item rows; ``freight_value`` is ``freight``, ``order_item_id`` is ``quantity``.

    ``quantity`` is the item's sequence number within its order, not a unit
    count, so it is counted and never summed.
    """
    return clean_order_items(items).select(
        "order_id",
        "product_id",
        "seller_id",
        "price",
        F.col("freight_value").alias("freight"),
        F.col("order_item_id").alias("quantity"),
    )


__all__ = [
    "calendar_columns",
    "clean_orders",
    "dim_customers",
    "dim_date",
    "dim_products",
    "dim_sellers",
    "fact_order_items",
    "fact_orders",
]
