"""Churn features: each person's first delivered order and what it looked like.

The label is 1 ("churned") when the person has exactly one delivered order.
The grain is (person, category, seller state) of the first order, so a
mixed basket yields several rows with partial totals; downstream steps keep
that grain.  The label has no time horizon, so recent first-time buyers
count as churned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import ratio_pct_half_up
from orderlens.operators.star import dim_products, dim_sellers
from orderlens.plans.base import delivered_orders, person_lookup, priced_items, sorted_small

DEFAULT_REVIEW_SCORE = 3.0

FEATURE_COLUMNS = (
    "total_price",
    "total_freight",
    "item_count",
    "delivery_days",
    "days_early_or_late",
    "review_score",
    "category_encoded",
    "seller_state_encoded",
)

FEATURE_KEY = ("unique_customer_id", "category", "seller_state")


#: The raw sources that ``churn_features`` reads, in the order of its parameters.
FEATURE_SOURCES = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "products",
    "category_translation",
    "sellers",
    "order_reviews",
)


def first_order_details(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's first delivered order with its timestamps, and their order count.

    First means earliest purchase date, then earliest purchase time, then the
    smallest order id; undated orders come last.  One aggregation with a
    struct minimum, which Spark combines map-side, so a very active person
    never gathers all their orders in one place; the delivery timestamps
    ride along in the struct, so the orders are read once.
    """
    d = delivered_orders(orders).join(person_lookup(customers), "customer_id")
    first = F.min(
        F.struct(
            F.col("purchase_date").isNull().alias("undated"),
            F.col("purchase_date").alias("purchase_date"),
            F.col("purchase_timestamp").alias("purchase_timestamp"),
            F.col("order_id").alias("order_id"),
            F.col("delivered_at").alias("delivered_at"),
            F.col("estimated_at").alias("estimated_at"),
        )
    )
    per = d.groupBy("unique_customer_id").agg(
        first.alias("f"), F.count(F.lit(1)).alias("total_orders")
    )
    return per.select(
        "unique_customer_id",
        F.col("f.order_id").alias("order_id"),
        F.col("f.purchase_date").alias("purchase_date"),
        "total_orders",
        F.col("f.purchase_timestamp").alias("purchase_timestamp"),
        F.col("f.delivered_at").alias("delivered_at"),
        F.col("f.estimated_at").alias("estimated_at"),
    )


def first_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's first delivered order and their count of delivered orders."""
    return first_order_details(orders, customers).select(
        "unique_customer_id", "order_id", "purchase_date", "total_orders"
    )


def order_review_scores(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean non-null review score per order; 3.0 when it has none.

    Reviews are reduced to one row per order before the join.
    """
    per_order = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"))
    )
    return orders.select("order_id").join(per_order, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("score"), F.lit(DEFAULT_REVIEW_SCORE)).alias("review_score"),
    )


def churn_features(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """First-order basket, delivery and review features with the churn label.

    Items meet products and sellers first and first orders last: the join
    on ``order_id`` leaves the rows hash-partitioned by ``order_id``, which
    already satisfies the basket aggregation (every key but category and
    state follows from the order) and the review join, so neither shuffles
    again.  Orders with a missing or negative delivery time are dropped
    after the first order is chosen: such a person disappears rather than
    falling back to a later order.
    """
    first = first_order_details(orders, customers)
    cats = dim_products(products, translations).select("product_id", F.col("category_english").alias("category"))
    states = dim_sellers(sellers).select("seller_id", F.col("state").alias("seller_state"))
    basket = (
        priced_items(items)
        .join(cats, "product_id")
        .join(states, "seller_id")
        .join(first, "order_id")
    )
    grouped = basket.groupBy("order_id", "category", "seller_state").agg(
        F.first("unique_customer_id").alias("unique_customer_id"),
        F.first("purchase_date").alias("purchase_date"),
        F.first("total_orders").alias("total_orders"),
        F.first("purchase_timestamp").alias("purchase_timestamp"),
        F.first("delivered_at").alias("delivered_at"),
        F.first("estimated_at").alias("estimated_at"),
        F.sum("price").alias("price"),
        F.sum("freight").alias("freight"),
        F.count(F.lit(1)).alias("item_count"),
    )
    scores = reviews.where(F.col("review_score").isNotNull()).groupBy("order_id").agg(
        F.avg("review_score").alias("score")
    )
    delivery_days = F.datediff(F.col("delivered_at"), F.col("purchase_timestamp"))
    out = (
        grouped.withColumn("delivery_days", delivery_days)
        .where(F.col("delivery_days") >= 0)
        .join(scores, "order_id", "left")
    )
    return out.select(
        "unique_customer_id",
        "order_id",
        "purchase_date",
        "total_orders",
        F.when(F.col("total_orders") == 1, 1).otherwise(0).cast("int").alias("churned"),
        F.col("price").cast("double").alias("total_price"),
        F.col("freight").cast("double").alias("total_freight"),
        "item_count",
        "category",
        "seller_state",
        F.col("delivery_days").cast("int"),
        F.datediff(F.col("estimated_at"), F.col("delivered_at")).cast("int").alias("days_early_or_late"),
        F.coalesce(F.col("score"), F.lit(DEFAULT_REVIEW_SCORE)).alias("review_score"),
    )


def churn_rate(features: DataFrame) -> DataFrame:
    """Feature-row count and the share labelled churned (percent, half up)."""
    agg = features.agg(F.count(F.lit(1)).alias("feature_rows"), F.sum("churned").alias("churned"))
    return agg.select(
        "feature_rows",
        ratio_pct_half_up(F.coalesce("churned", F.lit(0)), F.col("feature_rows")).alias(
            "churn_rate_pct"
        ),
    )


def churn_breakdown(features: DataFrame) -> DataFrame:
    """People who churned after their first order versus returned, with shares."""
    people = features.groupBy("unique_customer_id").agg(F.max("churned").alias("churned"))
    counts = people.groupBy(
        F.when(F.col("churned") == 1, "Churned").otherwise("Returned").alias("outcome")
    ).agg(F.count(F.lit(1)).alias("people"))
    with_total = counts.withColumn("_total", F.sum("people").over(Window.partitionBy()))
    return with_total.select(
        "outcome", "people", ratio_pct_half_up(F.col("people"), F.col("_total")).alias("percentage")
    ).transform(lambda df: sorted_small(df, "outcome"))


def _codes(values: DataFrame, col: str, out: str) -> DataFrame:
    """0-based position of each distinct value in binary text order.

    The distinct values of a category or state column are few (a lookup
    table), so numbering them in one small window is cheap.
    """
    w = Window.orderBy(F.col(col))
    return values.select(col).distinct().select(
        col, (F.row_number().over(w) - 1).cast("int").alias(out)
    )


def encoded_features(features: DataFrame) -> DataFrame:
    """Feature rows with their category and state codes (a missing value encodes as ``unknown``).

    Codes come from one-row-per-value tables joined back to the rows; Spark
    broadcasts them when their measured size allows, which it does for
    vocabularies of this kind.
    """
    f = features.withColumn("category_key", F.coalesce("category", F.lit("unknown"))).withColumn(
        "seller_state_key", F.coalesce("seller_state", F.lit("unknown"))
    )
    # One pass finds the (category, state) pairs; both code tables come
    # from that small result.
    pairs = f.select("category_key", "seller_state_key").distinct()
    cat_codes = _codes(pairs, "category_key", "category_encoded")
    state_codes = _codes(pairs, "seller_state_key", "seller_state_encoded")
    return f.join(cat_codes, "category_key").join(state_codes, "seller_state_key")


def label_encode(features: DataFrame) -> DataFrame:
    """Integer codes for category and seller state, 0..k-1 in sorted order.

    Category and state are shown as encoded: a missing value is ``unknown``.
    """
    return encoded_features(features).select(
        "unique_customer_id",
        F.col("category_key").alias("category"),
        F.col("seller_state_key").alias("seller_state"),
        "category_encoded",
        "seller_state_encoded",
    )


def feature_values(df: DataFrame) -> list:
    """The eight model features in order; an unknown freight or days_early_or_late counts as 0."""
    values = [
        F.col("total_price"),
        F.coalesce("total_freight", F.lit(0)),
        F.col("item_count"),
        F.col("delivery_days"),
        F.coalesce(F.col("days_early_or_late"), F.lit(0)),
        F.col("review_score"),
        F.col("category_encoded"),
        F.col("seller_state_encoded"),
    ]
    return [v.cast("double") for v in values]


def feature_matrix(features: DataFrame) -> DataFrame:
    """Eight numeric features in model order, as ``array<double>``, with the label."""
    e = encoded_features(features)
    return e.select(
        "unique_customer_id",
        "category",
        "seller_state",
        F.array(*feature_values(e)).alias("features"),
        "churned",
    )
