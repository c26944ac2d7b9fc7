"""CSV results and stored tables.

CSV output is a folder of headed part files written by the executors in
parallel (no single-file funnel through one task), overwriting earlier
output.  Text with commas, quotes or newlines is quoted and quotes are
doubled, leading and trailing spaces are kept, and nulls are written as
empty fields, so a read-back with the original schema returns the same
values.  One limit of CSV itself remains: Spark's reader cannot tell empty
text from null, so empty text reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Nulls are written as empty fields and empty text as a quoted empty field.
_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""'}
_CSV_READ = {**_CSV_COMMON, "multiLine": "true", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing earlier output.

    ``single_file`` coalesces to one part file for small results that a
    desktop tool must open as one file; leave it off for large results.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the original types.

    Columns are read as text by header name and cast by name.
    """
    raw = spark.read.options(**_CSV_READ).option("inferSchema", "false").csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store_parquet(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at a new ``path`` and return the stored rows.

    Zstandard halves columns of hexadecimal ids, which Snappy leaves as they are.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as a named catalog table at ``path``, replacing any earlier copy.

    Returns the stored table read back through the catalog.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
