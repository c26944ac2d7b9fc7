"""Revenue of the next months per category, with bounds and a test on months held back."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.analytics import category_items
from orderlens.plans.base import delivered_orders, latest_purchase_date

SEASON = 12
AHEAD = 3
NORMAL_90 = 1.2816  # 80% of a normal distribution lie within so many deviations
_LEVEL, _TREND, _SEASON = (0.1, 0.3, 0.6, 0.9), (0.0, 0.1, 0.3), (0.0, 0.2, 0.5)
DAMPING = 0.95  # trends do not go on for ever


def category_months(
    orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Delivered revenue per category and purchase month, with the last complete month of the data."""
    months = delivered_orders(orders).where(F.col("purchase_date").isNotNull()).select(
        F.col("order_id").alias("dated_order"), F.trunc("purchase_date", "month").alias("month")
    )
    end = latest_purchase_date(orders).select(F.trunc(F.date_add("last_date", 1), "month").alias("end"))
    return (
        category_items(orders, items, products, translations)
        .join(months, F.col("order_id") == F.col("dated_order"))
        .groupBy("category", "month")
        .agg(F.sum("price").cast("double").alias("revenue"))
        .withColumn("last_month", F.add_months(end.scalar(), -1))
    )


def _smooth(y: np.ndarray, a: float, b: float, c: float, seasonal: bool) -> tuple[np.ndarray, np.ndarray]:
    """(errors one step ahead, forecasts of the next months) of exponential smoothing with a damped trend."""
    season = np.zeros(SEASON)
    level, trend = y[0], 0.0
    if seasonal:
        years = y[: len(y) // SEASON * SEASON].reshape(-1, SEASON)
        means = years.mean(1)
        trend = (means[-1] - means[0]) / (SEASON * (len(means) - 1))
        line = trend * (np.arange(SEASON) - (SEASON - 1) / 2)
        season = (years - means[:, None] - line).mean(0)
        level = means[0] + line[0] - trend
    errors = np.zeros(len(y))
    for t, value in enumerate(y):
        expected = level + DAMPING * trend
        errors[t] = value - expected - season[t % SEASON]
        trend = DAMPING * trend + a * b * errors[t]
        level = expected + a * errors[t]
        season[t % SEASON] += c * (1 - a) * errors[t]
    damped = np.cumsum(DAMPING ** np.arange(1, AHEAD + 1))
    return errors, level + damped * trend + season[(len(y) + np.arange(AHEAD)) % SEASON]


def forecast(history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(forecast, lower bound, upper bound) of the months after a monthly series.

    The season is learned from two full years or more.  The smoothing weights are
    those with the smallest errors on the series itself.  Without history all are 0.
    """
    if not len(history):
        return (np.zeros(AHEAD),) * 3
    seasonal = len(history) >= 2 * SEASON
    best = None
    for a, b, c in product(_LEVEL, _TREND, _SEASON if seasonal else (0.0,)):
        errors, ahead = _smooth(history, a, b, c, seasonal)
        spread = float(np.sqrt(np.mean(errors**2)))
        if best is None or spread < best[0]:
            best = spread, a, ahead
    spread, a, ahead = best
    ahead = np.maximum(ahead, 0)
    width = NORMAL_90 * spread * np.sqrt(1 + np.arange(AHEAD) * a**2)
    return ahead, np.maximum(ahead - width, 0), ahead + width


def _forecast_category(rows: pd.DataFrame) -> pd.DataFrame:
    """Forecast the last three complete months from those before, and the next three from all."""
    number = pd.DatetimeIndex(rows["month"]).year * 12 + pd.DatetimeIndex(rows["month"]).month - 1
    last = pd.Timestamp(rows["last_month"].iloc[0])
    last = last.year * 12 + last.month - 1
    revenue = dict(zip(number, rows["revenue"], strict=True))
    first = min(revenue)
    out = []
    for end in (last - AHEAD, last):
        history = np.array([revenue.get(m, 0.0) for m in range(first, end + 1)])
        for k, values in enumerate(zip(*forecast(history), strict=True), end + 1):
            month = pd.Timestamp(k // 12, k % 12 + 1, 1).date()
            out.append((rows["category"].iloc[0], month, *values, revenue.get(k, 0.0) if k <= last else None))
    names = ["category", "month", "forecast_revenue", "lower_bound", "upper_bound", "actual_revenue"]
    return pd.DataFrame(out, columns=names).astype({"actual_revenue": "float64"})


def revenue_forecast(months: DataFrame) -> DataFrame:
    """Six months per category: three held back, with their real revenue, and the next three.

    ``months`` is the result of ``category_months``.  Each category is one series
    of monthly totals, however many orders are behind it.  Bounds hold about 80%
    of the months.
    """
    schema = (
        "category string, month date, forecast_revenue double, lower_bound double, upper_bound double, "
        "actual_revenue double"
    )
    found = months.groupBy("category").applyInPandas(_forecast_category, schema)
    return found.withColumn("actual_revenue", F.nanvl("actual_revenue", F.lit(None).cast("double")))
