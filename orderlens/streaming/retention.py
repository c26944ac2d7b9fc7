"""The one-time / returning / loyal split kept current as orders and customers stream in.

Delivered orders and customer rows are unioned into one stream and counted
by built-in functions per per-order customer id, so no state grows with a
person's orders.  The changed counts of each batch are logged
(``orderlens.streaming.changes``); a read joins them and counts orders per
person as the batch ``customer_retention`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.clean import DELIVERED
from orderlens.plans.analytics import buyer_type_shares
from orderlens.plans.base import person_lookup
from orderlens.streaming.changes import newest_totals, start_change_log
from orderlens.streaming.tables import read_stream, stream_path

#: Order rows carry no person, so they are counted apart from the customer rows that do.
KEYS = ["customer_id", "unique_customer_id"]
_EMPTY = "customer_id string, unique_customer_id string, order_rows long, person_rows long"


def order_and_person_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Streaming counts of delivered orders and of customer rows."""
    d = orders.where(F.col("order_status") == DELIVERED).select("customer_id", F.lit(1).alias("is_order"))
    c = person_lookup(customers).withColumn("is_order", F.lit(0))
    return (
        c.unionByName(d, allowMissingColumns=True)
        .groupBy(*KEYS)
        .agg(F.sum("is_order").alias("order_rows"), F.sum(1 - F.col("is_order")).alias("person_rows"))
    )


def start_customer_retention_stream(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    output_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    counts = order_and_person_counts(
        read_stream(spark, orders_path, "shop_orders", max_files_per_trigger),
        read_stream(spark, customers_path, "shop_customers", max_files_per_trigger),
    )
    return start_change_log(counts, output_root, checkpoint, available_now)


def read_customer_retention(spark: SparkSession, output_root: str) -> DataFrame:
    """The current split, in the batch job's columns."""
    counts = newest_totals(spark, output_root, KEYS)
    if counts is None:
        counts = spark.createDataFrame([], _EMPTY)
    orders = counts.where(F.col("order_rows") > 0).select("customer_id", "order_rows")
    persons = counts.where(F.col("person_rows") > 0).select(*KEYS, "person_rows")
    return buyer_type_shares(
        orders.join(persons, "customer_id")
        .groupBy("unique_customer_id")
        .agg(F.sum(F.col("order_rows") * F.col("person_rows")).alias("orders"))
    )


def customer_retention_stream(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    q = start_customer_retention_stream(
        spark,
        stream_path(source_dir, "shop_orders", spark),
        stream_path(source_dir, "shop_customers", spark),
        f"{work_dir}/table",
        f"{work_dir}/checkpoint",
    )
    q.awaitTermination()
    return read_customer_retention(spark, f"{work_dir}/table")
