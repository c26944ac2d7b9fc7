"""How well orders are delivered, and over which distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import mean_half_up, ratio_pct_half_up
from orderlens.operators.clean import clean_customers, clean_sellers
from orderlens.plans.base import delivered_orders, priced_items, sorted_small

EARTH_RADIUS_KM = 6371.0


def delivery_performance(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """On-time share and mean delivery days per purchase month and seller state.

    An order counts once in each state it has items from.  Orders without
    both dates, or delivered before the purchase, aren't counted.  The items
    are reduced to one row per order and seller before any join.
    """
    delivered_on = F.to_date("delivered_at")
    days = F.datediff(delivered_on, "purchase_date")
    dated = delivered_orders(orders).where(days >= 0)
    sold_from = (
        priced_items(items)
        .select("order_id", "seller_id")
        .distinct()
        .join(clean_sellers(sellers).select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    on_time = delivered_on <= F.to_date("estimated_at")
    monthly = (
        dated.select(
            "order_id",
            F.year("purchase_date").alias("year"),
            F.month("purchase_date").alias("month"),
            days.alias("days"),
            on_time.alias("on_time"),
        )
        .join(sold_from, "order_id")
        .groupBy("year", "month", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("days").alias("_days"),
            F.count("on_time").alias("_estimated"),
            F.count_if("on_time").alias("_on_time"),
        )
    )
    return sorted_small(
        monthly.select(
            "year",
            "month",
            "seller_state",
            "orders",
            mean_half_up("_days", "orders").alias("avg_delivery_days"),
            ratio_pct_half_up("_on_time", "_estimated").alias("on_time_pct"),
        ),
        "year",
        "month",
        "seller_state",
    )


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix, over rows that have both."""
    lat, lng = "geolocation_lat", "geolocation_lng"
    return (
        geolocation.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
        .agg(F.avg(lat).alias("lat"), F.avg(lng).alias("lng"))
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance of two points on a sphere of the earth's radius (haversine formula)."""
    up = F.sin(F.radians(lat2 - lat1) / 2)
    across = F.sin(F.radians(lng2 - lng1) / 2)
    h = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def shipping_routes(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Items, mean distance and mean freight per route from seller state to customer state.

    Items are added up per pair of zip prefixes before the prefixes are
    located, so distances are computed once per pair.
    """
    keys = ["seller_zip", "seller_state", "customer_zip", "customer_state"]
    pairs = (
        priced_items(items)
        .join(
            clean_sellers(sellers).select(
                "seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"), "seller_state"
            ),
            "seller_id",
        )
        .join(delivered_orders(orders).select("order_id", "customer_id"), "order_id")
        .join(
            clean_customers(customers).select(
                "customer_id", F.col("zip_code").alias("customer_zip"), F.col("state").alias("customer_state")
            ),
            "customer_id",
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("freight").alias("freight"),
            F.count("freight").alias("freights"),
        )
    )
    centres = zip_centres(geolocation)
    located = pairs.join(centres.toDF("seller_zip", "lat1", "lng1"), "seller_zip", "left").join(
        centres.toDF("customer_zip", "lat2", "lng2"), "customer_zip", "left"
    )
    km = great_circle_km(F.col("lat1"), F.col("lng1"), F.col("lat2"), F.col("lng2"))
    routes = (
        located.withColumn("km", km)
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("items").alias("items"),
            F.coalesce(F.sum(F.when(F.col("km").isNotNull(), F.col("items"))), F.lit(0)).alias("located_items"),
            F.sum(F.col("km") * F.col("items")).alias("_km"),
            F.sum("freight").alias("_freight"),
            F.sum("freights").alias("_freights"),
        )
    )
    return sorted_small(
        routes.select(
            "seller_state",
            "customer_state",
            "items",
            "located_items",
            F.round(F.try_divide("_km", "located_items"), 1).alias("avg_distance_km"),
            mean_half_up("_freight", "_freights").alias("avg_freight"),
        ),
        "seller_state",
        "customer_state",
    )
