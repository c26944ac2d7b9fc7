"""Session helpers: shared work folders and lineage cuts.

Jobs that write intermediate data (checkpoints, stream state, exports made
for a caller that gave no path) put it below the folder named by the
session setting ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage every executor can reach; the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory when only that was set.
    Raises when neither is set, since writing to a local folder would lose
    data when an executor goes away.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
        current = sc.getCheckpointDir()
    return current


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/orderlens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and return it with short lineage.

    Used before steps that read the same rows more than once and must see
    identical data each time (for example after a nondeterministic
    expression such as ``monotonically_increasing_id``).  The data survives
    the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scale_settings(executor_cores_total: int, input_bytes: int | None = None) -> dict[str, str]:
    """Session settings these jobs are designed for on a large cluster.

    * Adaptive execution re-plans at runtime: joins whose measured side is
      small become broadcasts (a size-checked broadcast), oversized shuffle
      partitions of a skewed join key (a seller holding a tenth of all items)
      are split, and small partitions are merged.
    * Shuffle partitions start at about three per core, or about 200 MB of
      input each when ``input_bytes`` is given, whichever is larger; adaptive
      execution merges them down when the data is smaller.
    * Scans split files into 256 MB partitions.
    """
    by_cores = 3 * executor_cores_total
    by_size = (input_bytes // (200 * 1024 * 1024)) if input_bytes else 0
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(max(by_cores, by_size, 8)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
