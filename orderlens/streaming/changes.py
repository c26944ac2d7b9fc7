"""Change logs of streaming aggregations, one folder per micro-batch.

Spark's state store keeps the running totals of every key.  Each batch
writes the totals that changed, rewritten whole if the batch is replayed; the
newest totals per key are the current state.  ``compact_changes`` folds the
log into a snapshot, so that reads scan the snapshot and later batches only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.warehouse import COMMITS, hadoop_fs
from orderlens.streaming.tables import trigger_options


def start_change_log(
    totals: DataFrame, output_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Log the totals of a streaming aggregation below ``output_root`` as they change."""

    def log(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_root}/changes/batch={batch_id}")

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(log)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def _snapshot(spark: SparkSession, output_root: str) -> int | None:
    """The batch up to which a published snapshot holds the state."""
    commits, fs = hadoop_fs(spark, f"{output_root}/snapshots/{COMMITS}")
    if not fs.exists(commits):
        return None
    return max((int(s.getPath().getName()) for s in fs.listStatus(commits)), default=None)


def _changes(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The change log, or None before the first batch; a damaged log raises."""
    path, fs = hadoop_fs(spark, f"{output_root}/changes")
    if not fs.exists(path):
        return None
    return spark.read.parquet(f"{output_root}/changes").withColumn("batch", F.col("batch").cast("long"))


def _logged(spark: SparkSession, output_root: str, upto: int | None) -> DataFrame | None:
    """The newest snapshot and the changes since, or None before the first batch."""
    rows = _changes(spark, output_root)
    if rows is None:
        return None
    snapshot = _snapshot(spark, output_root)
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    if snapshot is not None:
        stored = spark.read.parquet(f"{output_root}/snapshots/v={snapshot:012d}")
        rows = rows.where(F.col("batch") > snapshot).unionByName(
            stored.withColumn("batch", F.lit(snapshot).cast("long"))
        )
    return rows


def newest_totals(
    spark: SparkSession, output_root: str, keys: list[str], upto: int | None = None
) -> DataFrame | None:
    """The newest totals of every key, or None before the first batch.

    ``upto`` leaves out the changes of later batches.
    """
    rows = _logged(spark, output_root, upto)
    if rows is None:
        return None
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*")


def summed_changes(
    spark: SparkSession, output_root: str, keys: list[str], upto: int | None = None
) -> DataFrame | None:
    """Like ``newest_totals``, for logs whose batches hold what to add to each key."""
    rows = _logged(spark, output_root, upto)
    if rows is None:
        return None
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def compact_changes(
    spark: SparkSession, output_root: str, keys: list[str], current_state: Callable = newest_totals
) -> int | None:
    """Fold the change log into a snapshot and return the batch it covers.

    The snapshot is published by a marker named after that batch.  Change
    folders are kept; without any, None is returned.
    """
    changes = _changes(spark, output_root)
    newest = None if changes is None else changes.agg(F.max("batch")).first()[0]
    if newest is None or newest == _snapshot(spark, output_root):
        return newest
    current = current_state(spark, output_root, keys, upto=newest)
    current.write.mode("overwrite").parquet(f"{output_root}/snapshots/v={newest:012d}")
    marker, fs = hadoop_fs(spark, f"{output_root}/snapshots/{COMMITS}/{newest:012d}")
    fs.mkdirs(marker.getParent())
    fs.createNewFile(marker)
    return newest
