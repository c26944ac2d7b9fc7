"""The analyses and extracts equal independent DuckDB SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from orderlens import runners
from orderlens.plans import check_sql
from tests.helpers import assert_same_rows

CASES = [
    ("monthly_revenue", runners.monthly_revenue, check_sql.MONTHLY_REVENUE_SQL),
    ("monthly_revenue_growth", runners.monthly_revenue_growth, check_sql.MONTHLY_REVENUE_GROWTH_SQL),
    ("customer_retention", runners.customer_retention, check_sql.CUSTOMER_RETENTION_SQL),
    ("rfm_metrics", runners.rfm_metrics, check_sql.RFM_METRICS_SQL),
    ("rfm_segments", runners.rfm_segments, check_sql.RFM_SEGMENTS_SQL),
    ("category_performance", runners.category_performance, check_sql.CATEGORY_PERFORMANCE_SQL),
    ("category_export", runners.category_export, check_sql.CATEGORY_EXPORT_SQL),
    ("orders_master", runners.orders_master, check_sql.ORDERS_MASTER_SQL),
    ("customer_summary", runners.customer_summary, check_sql.CUSTOMER_SUMMARY_SQL),
    ("executive_kpis", runners.executive_kpis, check_sql.EXECUTIVE_KPIS_SQL),
    ("revenue_by_state", runners.revenue_by_state, check_sql.REVENUE_BY_STATE_SQL),
    ("revenue_reconciliation", runners.revenue_reconciliation, check_sql.REVENUE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_data(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, name, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0
