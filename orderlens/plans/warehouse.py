"""The load job: clean the raw sources, validate keys, replace the star schema.

``star_schema`` builds the six tables lazily.  ``primary_key_check`` and
``foreign_key_check`` list violations.  ``warehouse_refresh`` runs both
checks before writing anything and publishes the six tables as one
snapshot only when both are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import star
from orderlens.operators.quality import key_problems, orphan_keys, row_counts, union_all
from orderlens.sources.warehouse import read_warehouse, write_snapshot


class WarehouseValidationError(RuntimeError):
    """Key checks found violations; nothing was written."""


def star_schema(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    sellers: DataFrame,
) -> dict[str, DataFrame]:
    return {
        "dim_customers": star.dim_customers(customers),
        "dim_products": star.dim_products(products, translations),
        "dim_sellers": star.dim_sellers(sellers),
        "dim_date": star.dim_date(orders),
        "fact_orders": star.fact_orders(orders),
        "fact_order_items": star.fact_order_items(items),
    }


def primary_key_check(
    customers: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Null or repeated keys of the five keyed tables, as they would be loaded."""
    return union_all(
        [
            key_problems(customers, "customer_id", "dim_customers"),
            key_problems(orders, "order_id", "fact_orders"),
            key_problems(sellers, "seller_id", "dim_sellers"),
            key_problems(star.dim_date(orders), "date", "dim_date"),
            key_problems(star.dim_products(products, translations), "product_id", "dim_products"),
        ]
    )


def foreign_key_check(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Orphan foreign keys of the four relationships; null foreign keys pass."""
    priced = items.where(F.col("price") > 0)
    return union_all(
        [
            orphan_keys(orders, "customer_id", customers, "customer_id", "orders.customer_id"),
            orphan_keys(priced, "order_id", orders, "order_id", "items.order_id"),
            orphan_keys(priced, "product_id", products, "product_id", "items.product_id"),
            orphan_keys(priced, "seller_id", sellers, "seller_id", "items.seller_id"),
        ]
    )


def load_verification(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each warehouse table."""
    return row_counts(tables)


def check_keys(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    sellers: DataFrame,
) -> None:
    """Raise ``WarehouseValidationError`` when a key check reports a violation.

    Its message counts them per table and relation.
    """
    pk = primary_key_check(customers, orders, products, translations, sellers)
    fk = foreign_key_check(customers, orders, items, products, sellers)
    problems = pk.select(
        F.concat_ws(" ", "table_name", "problem").alias("place"), "key_value"
    ).unionByName(fk.select(F.concat_ws(" ", "relation", F.lit("orphan")).alias("place"), "key_value"))
    found = problems.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.min("key_value").alias("key"))
    violations = [f"{r['place']}: {r['n']} keys, such as {r['key']}" for r in found.orderBy("place").collect()]
    if violations:
        raise WarehouseValidationError("key violations: " + "; ".join(violations))


def warehouse_refresh(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    sellers: DataFrame,
    root: str,
) -> DataFrame:
    """Validate, then replace the whole warehouse under ``root``.

    Raises ``WarehouseValidationError`` (writing nothing) when a key check
    reports a violation.  Returns the row counts of the published tables, read
    back from storage.
    """
    sources = customers, orders, items, products, translations, sellers
    check_keys(*sources)
    write_snapshot(spark, root, star_schema(*sources))
    return row_counts(read_warehouse(spark, root))
