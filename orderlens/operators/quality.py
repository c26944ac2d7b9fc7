"""Data-quality checks: key violations, table shapes and row counts.

All checks are aggregations that Spark combines map-side: a key column is
reduced to (key, count) before anything else happens, so a repeated or hot
key never gathers its rows in one task, and anti-joins run on distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import ratio_pct_half_even


def key_problems(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null and repeated values of a primary key.

    Rows: ``table_name``, ``key_value`` (text; null for the null problem),
    ``problem`` (``null`` or ``repeated``), ``occurrences``.
    """
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    bad = counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        "key_value",
        F.when(F.col("key_value").isNull(), "null").otherwise("repeated").alias("problem"),
        "occurrences",
    )


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    """Non-null child key values with no equal parent key, with their child row counts."""
    counts = (
        child.where(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(pk).alias("key_value")).where(F.col("key_value").isNotNull())
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(relation).alias("relation"), "key_value", "child_rows"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, in one job."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``_h0`` and ``_h1``, that together stand for a whole row.

    Hashing skips nulls, so which columns are null is hashed as well.
    """
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_h{seed}") for seed in (0, 1)]


def audit_table(df: DataFrame, table_name: str) -> DataFrame:
    """Shape, null cells and repeated rows of one table.

    ``nulls`` counts null cells (and NaN in floating-point columns);
    ``null_pct`` is nulls over all cells times 100, rounded half to even to
    two places (null for an empty table); ``duplicates`` is rows minus
    distinct rows, with nulls comparing equal, so a row seen three times
    counts two.  Rows are first grouped by a 128-bit digest of all columns, so
    that no whole row is shuffled; two of a billion different rows share one with
    a chance below 1 in 10**20.  Spark combines the groups map-side, so heavily
    repeated rows never gather in one task.
    """
    from pyspark.sql.types import DoubleType, FloatType

    missing = [
        (F.col(f.name).isNull() | F.isnan(f.name))
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name).isNull()
        for f in df.schema.fields
    ]
    per_row_nulls = sum((m.cast("long") for m in missing), F.lit(0).cast("long"))
    n_cols = len(df.columns)
    groups = (
        df.select(*row_digest(df.columns), per_row_nulls.alias("_nulls"))
        .groupBy("_h0", "_h1")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_nulls").alias("_nulls"))
    )
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls"),
    )
    cells = F.col("rows") * n_cols
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long"),
        F.lit(n_cols).cast("int").alias("columns"),
        F.col("nulls").cast("long"),
        ratio_pct_half_even(F.col("nulls"), cells).alias("null_pct"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicates"),
    )
