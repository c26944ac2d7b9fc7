"""Revenue forecasts of known series, and the churn model's test on later customers."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import runners
from orderlens.plans.churn_model import backtest_churn_model, roc_auc
from orderlens.plans.forecast import forecast

YEAR = np.array([5, 3, 8, 0, 40, 12, 7, 9, 1, 30, 90, 60.0])


@pytest.mark.parametrize("n", [1, 2, 11, 24, 30, 60])
def test_constant_revenue_goes_on(n):
    ahead, lower, upper = forecast(np.full(n, 70.0))
    assert np.allclose(ahead, 70, rtol=0.01) and (lower <= ahead).all() and (ahead <= upper).all()


@pytest.mark.parametrize("start", range(12))
@pytest.mark.parametrize("years", [3, 5])
def test_repeated_years_go_on(start, years):
    series = np.tile(np.roll(YEAR, -start), years + 1)
    for n in (12 * years, 12 * years + 5):
        assert np.allclose(forecast(series[:n])[0], series[n : n + 3], rtol=0.05)


def test_trends_go_on():
    series = 100 + 10.0 * np.arange(20)
    ahead = forecast(series)[0]
    assert (ahead > series[-1]).all() and (np.diff(ahead) > 0).all()
    assert (forecast(np.array([5.0, 0, 0, 0]))[1] >= 0).all() and not forecast(np.zeros(0))[0].any()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = runners.revenue_forecast(spark, source).collect()
    months = sorted({r["month"] for r in rows})
    categories = {r["category"] for r in runners.category_export(spark, source).collect()}
    assert len(months) == 6 and len(rows) == 6 * len(categories)
    for r in rows:
        assert 0 <= r["lower_bound"] <= r["forecast_revenue"] <= r["upper_bound"]
        assert (r["actual_revenue"] is None) == (r["month"] > months[2])


def _features(spark, rows):
    # Made-up first orders: people of category "loyal" return, others do not.
    return spark.createDataFrame(
        [(f"p{k}", "c-new" if k % 50 == 49 else c, "SP", d, 10.0 + k % 7, 1.0, 1, 5, 3, 4.0, 9) for k, (c, d) in enumerate(rows)],
        "unique_customer_id string, category string, seller_state string, purchase_date date, total_price double, "
        "total_freight double, item_count long, delivery_days int, days_early_or_late int, review_score double, churned int",
    )


def test_backtest_learns_from_older_customers_only(spark):
    end = date(2020, 12, 31)
    rows = [("loyal" if k % 3 else "once", end - timedelta(days=k % 600)) for k in range(1200)]
    features = _features(spark, rows)
    returned = F.when(F.col("category") == "loyal", F.date_add("purchase_date", 30 + F.pmod(F.crc32(F.col("unique_customer_id").cast("binary")), F.lit(50)).cast("int")))
    returns = features.select("unique_customer_id", returned.alias("returned"))
    last = spark.createDataFrame([(end,)], "last date")
    scores = backtest_churn_model(features, returns, last, 90)
    found = scores.agg(F.min("purchase_date"), F.max("purchase_date"), F.count("churn_probability"), F.count("*")).first()
    assert found[:2] == (end - timedelta(days=179), end - timedelta(days=90)) and found[2] == found[3] == 180
    assert roc_auc(scores).first()["auc"] > 0.95
    alone = backtest_churn_model(features, returns.withColumn("returned", F.lit(None).cast("date")), last, 90)
    assert {r["churn_probability"] for r in alone.collect()} == {1.0}
    early = features.where(F.col("purchase_date") > end - timedelta(days=200))
    assert {r["churn_probability"] for r in backtest_churn_model(early, returns, last, 90).collect()} == {None}


def test_backtest_job_reports_its_curve(spark, sf001, scratch):
    scores = runners.churn_backtest(spark, sf001, scratch)
    assert scores.where("churn_probability between 0 and 1").count() == scores.count() > 0
    assert 0 <= float(spark.read.option("header", True).csv(f"{scratch}/roc_auc").first()["auc"]) <= 1
