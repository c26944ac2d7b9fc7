"""Monthly revenue kept current while orders and items stream in.

Delivered, dated orders and priced items are unioned into one stream and
aggregated by built-in functions per order id, so the state store holds a
few sums per order, whichever side arrives first and however late.  The
changed totals of each batch are logged (``orderlens.streaming.changes``).
A read joins the newest item totals with their orders and sums them up as
the batch ``monthly_revenue`` does, so both give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.analytics import revenue_by_month
from orderlens.plans.base import delivered_orders, priced_items
from orderlens.streaming.changes import newest_totals, start_change_log
from orderlens.streaming.tables import read_stream, stream_path

#: Item rows carry neither customer nor date, so they have a group of their own per order.
KEYS = ["order_id", "customer_id", "purchase_date"]
_EMPTY = (
    "order_id string, customer_id string, purchase_date date, order_rows long, "
    "revenue decimal(28,2), freight decimal(28,2), item_count long"
)


def order_and_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Streaming totals: rows per delivered order, and item sums per order id."""
    o = delivered_orders(orders).where(F.col("purchase_date").isNotNull())
    rows = o.select(*KEYS, F.lit(1).alias("is_order")).unionByName(
        priced_items(items).select("order_id", "price", "freight", F.lit(0).alias("is_order")),
        allowMissingColumns=True,
    )
    return rows.groupBy(*KEYS).agg(
        F.sum("is_order").alias("order_rows"),
        F.sum("price").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.count("price").alias("item_count"),
    )


def start_monthly_revenue_stream(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the query; with ``available_now`` it stops after consuming all input."""
    totals = order_and_item_totals(
        read_stream(spark, orders_path, "shop_orders", max_files_per_trigger),
        read_stream(spark, items_path, "order_items", max_files_per_trigger),
    )
    return start_change_log(totals, output_root, checkpoint, available_now)


def read_monthly_revenue(spark: SparkSession, output_root: str) -> DataFrame:
    """The current monthly revenue table, in the batch job's columns."""
    totals = newest_totals(spark, output_root, KEYS)
    if totals is None:
        totals = spark.createDataFrame([], _EMPTY)
    items = totals.where(F.col("item_count") > 0).select("order_id", "revenue", "freight", "item_count")
    orders = totals.where(F.col("order_rows") > 0).select(
        *KEYS, F.explode(F.sequence(F.lit(1), F.col("order_rows").cast("int"))).alias("copy")
    )
    return revenue_by_month(orders.join(items, "order_id"))


def monthly_revenue_stream(
    spark: SparkSession, source_dir: str, work_dir: str
) -> DataFrame:
    """Run the stream over a source folder until all input is consumed; return the table."""
    q = start_monthly_revenue_stream(
        spark,
        stream_path(source_dir, "shop_orders", spark),
        stream_path(source_dir, "order_items", spark),
        f"{work_dir}/table",
        f"{work_dir}/checkpoint",
    )
    q.awaitTermination()
    return read_monthly_revenue(spark, f"{work_dir}/table")
