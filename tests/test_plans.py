"""Physical plans: filters reach the scan, no Python UDFs, no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from orderlens import runners


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BATCH_JOBS = [
    "monthly_revenue",
    "customer_retention",
    "rfm_metrics",
    "category_performance",
    "category_export",
    "orders_master",
    "customer_summary",
    "executive_kpis",
    "revenue_by_state",
    "revenue_reconciliation",
    "category_price_quantiles",
    "first_orders",
    "order_review_scores",
    "churn_features",
    "label_encode",
    "feature_matrix",
    "primary_key_check",
    "foreign_key_check",
    "data_quality_audit",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(runners, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_status_and_price_filters_reach_the_scan(spark, sf0001):
    text = plan_text(runners.monthly_revenue(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in text
    assert "GreaterThan(price,0" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(runners.monthly_revenue(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("order_approved_at" not in s and "shipping_limit_date" not in s for s in schemas)


def test_exact_tiles_use_no_window_over_all_people(spark, sf0001):
    text = plan_text(runners.rfm_segments(spark, sf0001))
    assert "ntile" not in text.lower()
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    # The only windows number the per-partition size tables (one row per shuffle partition).
    assert windows and all("_part" in w or "_size" in w for w in windows)


@pytest.mark.parametrize("name", ["monthly_revenue", "category_performance", "category_export", "revenue_reconciliation"])
def test_distinct_counts_need_no_expand(spark, sf0001, name):
    # Item rows are reduced to order grain first, so at most one distinct
    # count remains and Spark does not duplicate rows with Expand.
    assert "Expand" not in plan_text(getattr(runners, name)(spark, sf0001))
