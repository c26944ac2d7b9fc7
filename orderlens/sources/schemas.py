"""Declared schemas of the nine raw sources and of the six warehouse tables.

Raw sources are bound to these schemas by column name, never by position.
Ids, zip prefixes and timestamps stay text (leading zeros kept, bad
timestamps kept for the cleaning step to null out); money is decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
I = IntegerType()
D = DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

TS = TimestampNTZType()

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_customers": _schema(
        ("customer_id", S), ("unique_customer_id", S), ("zip_code", S), ("city", S), ("state", S)
    ),
    "dim_products": _schema(
        ("product_id", S),
        ("category_english", S),
        ("weight_g", D),
        ("length_cm", D),
        ("height_cm", D),
        ("width_cm", D),
    ),
    "dim_sellers": _schema(("seller_id", S), ("zip_code", S), ("city", S), ("state", S)),
    "dim_date": _schema(
        ("date", DateType()),
        ("year", I),
        ("month", I),
        ("month_name", S),
        ("quarter", I),
        ("weekday", S),
        ("is_weekend", BooleanType()),
    ),
    "fact_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("purchase_date", DateType()),
        ("purchase_timestamp", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
        ("is_delivered", BooleanType()),
    ),
    "fact_order_items": _schema(
        ("order_id", S),
        ("product_id", S),
        ("seller_id", S),
        ("price", MONEY),
        ("freight", MONEY),
        ("quantity", I),
    ),
}

WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)
