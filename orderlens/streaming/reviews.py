"""Per-order mean review score kept current as orders and reviews stream in.

Orders and reviews are unioned into one stream and aggregated per order
(has the order arrived, sum and count of non-null scores) in update mode,
so Spark's state store holds one small row per order and a review written
months late simply updates its order.  The changed orders of each batch are
logged (``orderlens.streaming.changes``); the current table is the newest
change per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.churn_features import DEFAULT_REVIEW_SCORE
from orderlens.streaming.changes import compact_changes, newest_totals, start_change_log
from orderlens.streaming.tables import read_stream, stream_path


def review_totals(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    o = orders.select("order_id", F.lit(1).alias("is_order"), F.lit(None).cast("int").alias("score"))
    r = reviews.select("order_id", F.lit(0).alias("is_order"), F.col("review_score").alias("score"))
    return (
        o.unionByName(r)
        .groupBy("order_id")
        .agg(
            F.max("is_order").alias("has_order"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("score_n"),
        )
    )


def start_review_scores_stream(
    spark: SparkSession,
    orders_path: str,
    reviews_path: str,
    output_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    totals = review_totals(
        read_stream(spark, orders_path, "shop_orders", max_files_per_trigger),
        read_stream(spark, reviews_path, "order_reviews", max_files_per_trigger),
    )
    return start_change_log(totals, output_root, checkpoint, available_now)


def compact_review_scores(spark: SparkSession, output_root: str) -> int | None:
    """Fold the change log into a snapshot; later reads start from it."""
    return compact_changes(spark, output_root, ["order_id"])


def read_review_scores(spark: SparkSession, output_root: str) -> DataFrame:
    """Current score per arrived order: newest totals per order, 3.0 without scores."""
    latest = newest_totals(spark, output_root, ["order_id"])
    if latest is None:
        return spark.createDataFrame([], "order_id string, review_score double")
    return latest.where(F.col("has_order") == 1).select(
        "order_id",
        F.coalesce(
            F.col("score_sum").cast("double") / F.when(F.col("score_n") > 0, F.col("score_n")),
            F.lit(DEFAULT_REVIEW_SCORE),
        ).alias("review_score"),
    )


def review_scores_stream(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    q = start_review_scores_stream(
        spark,
        stream_path(source_dir, "shop_orders", spark),
        stream_path(source_dir, "order_reviews", spark),
        f"{work_dir}/table",
        f"{work_dir}/checkpoint",
    )
    q.awaitTermination()
    return read_review_scores(spark, f"{work_dir}/table")
