"""Running totals and previous rows along the time of each key, where one key may hold most rows.

A window over a whole key runs in one task.  Here a key's rows are cut into
clock hours.  A small table with one row per key and hour carries what earlier
hours amount to, and only the rows of one hour of one key meet in a task.

The input is read twice, so it should be stored or cheap to recompute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = "_hour"


def clock_hour(time: str) -> Column:
    """Number of the clock hour that a time falls in, whatever the session's time zone."""
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def _with_earlier(rows: DataFrame, hours: DataFrame, key: str) -> DataFrame:
    """Attach each row's line of the table of hours; both are dealt by key and hour."""
    hours = hours.withColumnsRenamed({key: "_h_key", _HOUR: "_h_hour"})
    return rows.join(hours, (F.col(key) == F.col("_h_key")) & (F.col(_HOUR) == F.col("_h_hour"))).drop(
        "_h_key", "_h_hour", _HOUR
    )


def running_total(df: DataFrame, key: str, time: str, value: str, out: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one, itself included.

    Without ``ties`` all rows of the same time count; with them, rows of the same
    time are taken in the order of these columns.  ``key`` and ``time`` must not be null.
    """
    hourly = df.withColumn(_HOUR, clock_hour(time))
    before = Window.partitionBy(key).orderBy(_HOUR).rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        hourly.groupBy(key, _HOUR)
        .agg(F.sum(value).alias("_sum"))
        .select(key, _HOUR, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    in_hour = Window.partitionBy(key, _HOUR).orderBy(time, *ties)
    if ties:
        in_hour = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = hourly.withColumn("_in_hour", F.sum(value).over(in_hour))
    return (
        _with_earlier(counted, hours, key)
        .withColumn(out, F.col("_before") + F.col("_in_hour"))
        .drop("_before", "_in_hour")
    )


def with_previous(df: DataFrame, key: str, time: str, ties: tuple[str, ...], columns: list[str], out: str) -> DataFrame:
    """Add ``out``: the given columns of the key's row before this one as a struct, null for the first row."""
    hourly = df.withColumns({_HOUR: clock_hour(time), "_values": F.struct(*columns)})
    hours = (
        hourly.groupBy(key, _HOUR)
        .agg(F.max_by("_values", F.struct(time, *ties)).alias("_last"))
        .select(key, _HOUR, F.lag("_last").over(Window.partitionBy(key).orderBy(_HOUR)).alias("_earlier"))
    )
    in_hour = Window.partitionBy(key, _HOUR).orderBy(time, *ties)
    led = hourly.withColumn("_near", F.lag("_values").over(in_hour))
    return (
        _with_earlier(led, hours, key)
        .withColumn(out, F.coalesce("_near", "_earlier"))
        .drop("_near", "_earlier", "_values")
    )
