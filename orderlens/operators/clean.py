"""Cleaning of the raw sources.

Each function is a pure, lazy ``DataFrame -> DataFrame`` step.  None drops
rows except ``clean_order_items``, which keeps only priced items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import category_label, title_strip, upper_strip
from orderlens.functions.times import parse_timestamp

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

DELIVERED = "delivered"


def delivered_flag(status: str = "order_status"):
    """True exactly when the status is ``delivered`` (case and spaces count); never null."""
    return F.coalesce(F.col(status) == F.lit(DELIVERED), F.lit(False))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five order timestamps and flag delivered orders; keeps every row."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        delivered_flag().alias("is_delivered"),
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Rename customer columns; title-case and strip the city, upper-case and strip the state."""
    return customers.select(
        "customer_id",
        F.col("customer_unique_id").alias("unique_customer_id"),
        F.col("customer_zip_code_prefix").alias("zip_code"),
        title_strip("customer_city").alias("city"),
        upper_strip("customer_state").alias("state"),
    )


PRODUCT_INT_MEASURES = ("product_name_lenght", "product_description_lenght", "product_photos_qty")
PRODUCT_DOUBLE_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def clean_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Attach the English category label and zero-fill the seven product measures.

    Labels are made once per translation, before the join.  A repeated
    translation key yields one product row per match, which the primary-key
    check later rejects.
    """
    t = translations.select(
        F.col("product_category_name").alias("_cat"),
        category_label("product_category_name_english").alias("_label"),
    )
    joined = products.join(t, products["product_category_name"] == t["_cat"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce("_label", F.lit("Unknown")).alias("category_english"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in PRODUCT_INT_MEASURES],
        *[
            F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
            for c in PRODUCT_DOUBLE_MEASURES
        ],
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Keep items priced above zero (null and 0.00 drop); parse the shipping limit."""
    return items.where(F.col("price") > 0).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        "price",
        "freight_value",
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Title-case and strip the seller city; upper-case and strip the state."""
    return sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        title_strip("seller_city").alias("seller_city"),
        upper_strip("seller_state").alias("seller_state"),
    )
