"""Incremental ingest of orders and items into the order-item fact.

Two append-only streams land priced items and order delivery flags in
Parquet tables through Spark's file sink, whose commit log makes each file
visible exactly once even across restarts.  The fact view joins them at
read time, so an item that arrived before its order shows ``is_delivered``
null until the order lands and the right flag afterwards, with no rewrite
of earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.clean import delivered_flag
from orderlens.streaming.tables import read_stream, stream_path, trigger_options


def start_ingest(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    output_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    items = read_stream(spark, items_path, "order_items", max_files_per_trigger)
    orders = read_stream(spark, orders_path, "shop_orders", max_files_per_trigger)
    item_rows = items.where(F.col("price") > 0).select(
        "order_id",
        "product_id",
        "seller_id",
        "price",
        F.col("freight_value").alias("freight"),
        F.col("order_item_id").alias("quantity"),
    )
    order_rows = orders.select("order_id", delivered_flag().alias("is_delivered"))
    queries = []
    for name, df in (("items", item_rows), ("orders", order_rows)):
        queries.append(
            df.writeStream.format("parquet")
            .option("path", f"{output_root}/{name}")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(**trigger_options(available_now))
            .start()
        )
    return queries


def read_order_item_facts(spark: SparkSession, output_root: str) -> DataFrame:
    items = spark.read.parquet(f"{output_root}/items")
    orders = spark.read.parquet(f"{output_root}/orders")
    return items.join(orders, "order_id", "left").select(
        "order_id", "product_id", "seller_id", "price", "freight", "quantity", "is_delivered"
    )


def orders_incremental_ingest(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    for q in start_ingest(
        spark,
        stream_path(source_dir, "shop_orders", spark),
        stream_path(source_dir, "order_items", spark),
        f"{work_dir}/tables",
        f"{work_dir}/checkpoint",
    ):
        q.awaitTermination()
    return read_order_item_facts(spark, f"{work_dir}/tables")
