"""File streams of the raw sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.raw import source_path
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.warehouse import hadoop_fs


def stream_path(source_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Path to stream a source from: its folder, or a glob matching exactly its file.

    A file stream watches a folder; a source stored as a single file is
    matched by a one-file glob instead.  Local paths are checked directly,
    others through the Hadoop file system of ``spark``.
    """
    path = source_path(source_dir, name)
    if spark is not None and "://" in path and not path.startswith("file:"):
        hpath, fs = hadoop_fs(spark, path)
        is_file = fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
    else:
        is_file = os.path.isfile(path.removeprefix("file:"))
    if is_file:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw source with its declared schema, bound by name."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trigger_options(available_now: bool) -> dict:
    """Trigger options: process what is there and stop, or keep running micro-batches."""
    return {"availableNow": True} if available_now else {"processingTime": "0 seconds"}
