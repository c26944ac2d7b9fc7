"""Reading the raw marketplace exports with declared schemas.

Each source is one Parquet file or folder (or a headed CSV export) named
after the source inside a source folder.  Columns are bound by name and cast
to the declared type; a missing source or column fails loudly instead of
producing an empty or misaligned result.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlens.sources.schemas import RAW_SCHEMAS

# Tokens that text exports use for a missing value.
CSV_NULL_TOKENS = ("NA",)


class SourceError(ValueError):
    """A raw source is missing or does not carry its declared columns."""


def bind_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceError(f"source {source!r} lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def _exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.removeprefix("file:"))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_source(
    spark: SparkSession, source_dir: str, name: str, fmt: str | None = None, strict: bool = False
) -> DataFrame:
    """Read one raw source with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; without it the Parquet source is read
    if there is one, else the CSV export.  Parquet columns are bound by name.
    A missing declared column always raises.  With ``strict`` the columns are
    also cast from the file's own types; without it the declared schema is
    handed to the reader directly.  CSV exports are always read
    strictly: by header as text, records may span lines (quoted newlines,
    CRLF, doubled quotes), and the tokens ``NA`` and empty fields become
    null before the cast.
    """
    if name not in RAW_SCHEMAS:
        raise SourceError(f"unknown source {name!r}")
    schema = RAW_SCHEMAS[name]
    if fmt is None:
        has_parquet = _exists(spark, source_path(source_dir, name))
        fmt = "csv" if not has_parquet and _exists(spark, source_path(source_dir, name, "csv")) else "parquet"
    path = source_path(source_dir, name, fmt)
    if not _exists(spark, path):
        raise SourceError(f"source {name!r} not found at {path}")
    if fmt == "parquet" and not strict:
        # The reader would fill an absent column with nulls, and the job would report zeros.
        missing = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
        if missing:
            raise SourceError(f"source {name!r} lacks columns {sorted(missing)}")
        return spark.read.schema(schema).parquet(path)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = read_text_csv(spark, path)
    else:
        raise SourceError(f"unsupported format {fmt!r}")
    return bind_schema(df, schema, name)


def records_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of a CSV export holds a line break: some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export as text columns with null tokens removed.

    A file whose records span lines must be read by one task.  Any other is read
    line by line, so that large files are split.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", records_span_lines(spark, path))
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cleaned = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(~c.isin(*CSV_NULL_TOKENS) & (c != ""), c)
        cleaned.append(c.alias(f.name))
    return df.select(*cleaned)


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw sources of one source folder."""

    spark: SparkSession
    source_dir: str
    fmt: str | None = None
    strict: bool = False

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_source(self.spark, self.source_dir, name, self.fmt, self.strict)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, self.fmt, self.strict)


def raw_dataset_shapes(spark: SparkSession, source_dir: str, fmt: str | None = None) -> DataFrame:
    """One row per raw source: ``table_name``, ``rows``, ``columns``.

    Every source is read with its declared schema, so a missing source or
    column raises.  Counts run as one Spark job over the union of the
    per-source counts.
    """
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        df = read_source(spark, source_dir, name, fmt, strict=True)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.col("rows"),
                F.lit(len(schema.fields)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
