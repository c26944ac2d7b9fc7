"""Order-grain building blocks shared by the analyses and extracts.

Every analysis counts delivered orders only: status exactly ``delivered``.
Items are priced order items (price > 0), repeated rows each counted.  Item
rows are reduced to one row per order before any join, so later joins and
aggregations run at order grain; the aggregation's hash partitioning on
``order_id`` is reused by the join that follows, saving a shuffle.

Orders, items, customers and products may come from the raw exports or from the
warehouse tables built from them; the functions here read either.  Jobs that run
several analyses join orders, items, products and customers once, with ``joined_orders``, and
pass the result as the orders: no analysis then joins them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import parse_timestamp
from orderlens.operators.clean import DELIVERED, clean_customers
from orderlens.operators.star import dim_products, purchase_dates


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered raw orders with parsed timestamps and purchase date.

    The status predicate is written on the raw column so it reaches the
    Parquet scan as a pushed filter.
    """
    if "item_count" in orders.columns:  # joined_orders
        return orders.where("is_delivered")
    if "is_delivered" in orders.columns:  # fact_orders
        return orders.where("is_delivered").select(
            "order_id",
            "customer_id",
            "order_status",
            "purchase_timestamp",
            "purchase_date",
            F.col("order_delivered_customer_date").alias("delivered_at"),
            F.col("order_estimated_delivery_date").alias("estimated_at"),
        )
    purchase = parse_timestamp("order_purchase_timestamp")
    return orders.where(F.col("order_status") == DELIVERED).select(
        "order_id",
        "customer_id",
        "order_status",
        purchase.alias("purchase_timestamp"),
        F.to_date(purchase).alias("purchase_date"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_at"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_at"),
    )


def latest_purchase_date(orders: DataFrame) -> DataFrame:
    """The latest purchase date of any order of any status, as the one row and column `last_date`."""
    dates = orders if "purchase_date" in orders.columns else purchase_dates(orders)
    return dates.agg(F.max("purchase_date").alias("last_date"))


def priced_items(items: DataFrame) -> DataFrame:
    """Item rows priced above zero, with the columns the analyses use."""
    freight = "freight" if "freight" in items.columns else "freight_value"
    return items.where(F.col("price") > 0).select(
        "order_id", "product_id", "seller_id", "price", F.col(freight).alias("freight")
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """One row per order with priced items: exact revenue and freight sums, item rows."""
    return (
        priced_items(items)
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("revenue"),
            F.sum("freight").alias("freight"),
            F.count(F.lit(1)).alias("item_count"),
        )
    )


def person_lookup(customers: DataFrame) -> DataFrame:
    """Per-order customer id to the person behind it."""
    person = "unique_customer_id" if "unique_customer_id" in customers.columns else "customer_unique_id"
    return customers.select("customer_id", F.col(person).alias("unique_customer_id"))


def with_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that have a customer row, with the person behind it."""
    if "has_customer" in orders.columns:
        return orders.where("has_customer")
    return orders.join(person_lookup(customers), "customer_id")


def cleaned_customers(customers: DataFrame) -> DataFrame:
    """customer_id, unique_customer_id, zip_code, city and state in their normal form."""
    return customers if "unique_customer_id" in customers.columns else clean_customers(customers)


def product_categories(products: DataFrame, translations: DataFrame | None = None) -> DataFrame:
    """product_id and category_english; a repeated translation gives a product several rows."""
    found = products if "category_english" in products.columns else dim_products(products, translations)
    return found.select("product_id", "category_english")


def delivered_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders that have priced items, with their totals."""
    if "item_count" in orders.columns:
        return delivered_orders(orders).where(F.col("item_count").isNotNull())
    return delivered_orders(orders).join(order_item_totals(items), "order_id")


def joined_orders(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order of ``fact_orders`` with its item totals and its customer, null where it has none.

    ``categories`` lists the totals of each of its product categories.  The ids of
    orders, customers and products must be unique, as they are in the warehouse.
    """
    by_category = (
        priced_items(items)
        .join(product_categories(products), "product_id", "left")
        .repartition("order_id")  # serves both aggregations and the join with orders
        .groupBy("order_id", F.col("category_english").alias("category"))
        .agg(
            F.sum("price").alias("revenue"),
            F.sum("freight").alias("freight"),
            F.count(F.lit(1)).alias("items"),
            F.count("freight").alias("freights"),
        )
    )
    totals = by_category.groupBy("order_id").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("freight").cast("decimal(28,2)").alias("freight"),
        F.sum("items").alias("item_count"),
        F.collect_list(F.struct("category", "revenue", "freight", "items", "freights")).alias("categories"),
    )
    people = cleaned_customers(customers).select(
        "customer_id", "unique_customer_id", "city", "state", F.lit(True).alias("has_customer")
    )
    return (
        orders.select("order_id", "customer_id", "order_status", "purchase_date", "is_delivered")
        .join(totals, "order_id", "left")
        .join(people, "customer_id", "left")
    )


def month_name(year: str = "year", month: str = "month"):
    """Full English month name of a (year, month) pair."""
    return F.date_format(F.make_date(F.col(year), F.col(month), F.lit(1)), "MMMM")


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Sort a small final result (months, categories, states, buyer types).

    The result is bounded by a small domain, so it is gathered into one
    partition and sorted there; this avoids the key-sampling job and range
    shuffle of a global ``orderBy``.  The shuffle before the sort keeps the
    final aggregation parallel.  Never use it on person- or order-grain results.
    """
    return df.repartition(1).sortWithinPartitions(*order)
