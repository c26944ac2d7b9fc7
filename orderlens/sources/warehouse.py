"""A Parquet star-schema warehouse that is replaced as a whole.

Each refresh writes all six tables into a new snapshot folder; only when
every table is written does it publish the snapshot by creating a commit
marker under ``_commits``.  Readers open the snapshot named by the newest
marker.  A refresh that fails or is stopped part way publishes nothing, so
readers keep seeing the previous warehouse, and a rerun simply writes a new
snapshot with the same content.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.files import store_parquet
from orderlens.sources.schemas import WAREHOUSE_TABLES

COMMITS = "_commits"


def hadoop_fs(spark: SparkSession, path: str):
    """A Hadoop path and its file system, for metadata work on any storage (HDFS, S3, local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the published snapshot, or None when nothing was published yet."""
    commits, fs = hadoop_fs(spark, f"{root}/{COMMITS}")
    if not fs.exists(commits):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits))
    if not names:
        return None
    snapshot = names[-1].split("-", 1)[1]
    return f"{root}/{snapshot}"


def run_concurrently(actions: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from parallel threads; re-raise the first failure.

    Spark schedules jobs submitted from several threads of one session side
    by side, so small writes overlap large ones instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}


def write_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame], publish: bool = True) -> str:
    """Write every table into a new snapshot folder and publish it atomically.

    The tables are written concurrently; the commit marker is created only
    after all of them succeeded.  Without ``publish`` the caller creates it
    later, with ``publish_snapshot``.
    """
    snapshot = f"snapshot_{uuid.uuid4().hex}"

    def writer(name: str, df: DataFrame):
        return lambda: store_parquet(df, f"{root}/{snapshot}/{name}")

    run_concurrently({name: writer(name, df) for name, df in tables.items()})
    path = f"{root}/{snapshot}"
    if publish:
        publish_snapshot(spark, path)
    return path


def publish_snapshot(spark: SparkSession, path: str) -> None:
    """Make a written snapshot the current warehouse."""
    root, snapshot = path.rsplit("/", 1)
    marker, fs = hadoop_fs(spark, f"{root}/{COMMITS}/{int(time.time() * 1000):015d}-{snapshot}")
    fs.mkdirs(marker.getParent())
    fs.createNewFile(marker)


def read_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The six tables of one snapshot, published or not."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in WAREHOUSE_TABLES}


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables of the published snapshot."""
    snap = current_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return read_snapshot(spark, snap)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables as temporary views named after them, for SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
