"""Orders per clock hour, counted live for years.

Each micro-batch logs how many of its orders fall in each hour, and the sums of
the log are the current counts.  Nothing is kept in a state store, so the job's
state does not grow, and an order counts in its own hour however late it comes.
``compact_sales_by_hour`` folds the log into one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.times import parse_timestamp
from orderlens.streaming.changes import compact_changes, summed_changes
from orderlens.streaming.tables import read_stream, stream_path, trigger_options

KEYS = ["hour_start"]


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders of every status per clock hour of their purchase; unreadable times count nowhere."""
    hour = F.concat(F.substring("order_purchase_timestamp", 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    return (
        orders.where(parse_timestamp("order_purchase_timestamp").isNotNull())
        .groupBy(hour.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def start_sales_by_hour_stream(
    spark: SparkSession,
    orders_path: str,
    output_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count orders per hour as they arrive; a replayed batch replaces its own counts."""

    def log(batch: DataFrame, batch_id: int) -> None:
        orders_by_hour(batch).write.mode("overwrite").parquet(f"{output_root}/changes/batch={batch_id}")

    return (
        read_stream(spark, orders_path, "shop_orders", max_files_per_trigger)
        .select("order_purchase_timestamp")
        .writeStream.foreachBatch(log)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def compact_sales_by_hour(spark: SparkSession, output_root: str) -> int | None:
    """Fold the log into one row per hour; later reads start from it."""
    return compact_changes(spark, output_root, KEYS, summed_changes)


def read_sales_by_hour(spark: SparkSession, output_root: str) -> DataFrame:
    """The current number of orders per hour: hour_start, orders."""
    counts = summed_changes(spark, output_root, KEYS)
    if counts is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, orders bigint")
    return counts


def sales_by_hour_stream(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Run the stream over a source folder until all input is consumed; return the counts."""
    q = start_sales_by_hour_stream(
        spark, stream_path(source_dir, "shop_orders", spark), f"{work_dir}/table", f"{work_dir}/checkpoint"
    )
    q.awaitTermination()
    return read_sales_by_hour(spark, f"{work_dir}/table")
