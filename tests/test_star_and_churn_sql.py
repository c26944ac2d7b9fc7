"""Cleaning, star schema, key checks and churn features equal independent DuckDB SQL."""

from __future__ import annotations

import pytest

from orderlens import runners
from orderlens.plans import check_sql
from tests.helpers import assert_same_rows

CASES = [
    ("clean_orders", runners.clean_orders, check_sql.CLEAN_ORDERS_SQL),
    ("clean_customers", runners.clean_customers, check_sql.CLEAN_CUSTOMERS_SQL),
    ("clean_products", runners.clean_products, check_sql.CLEAN_PRODUCTS_SQL),
    ("clean_order_items", runners.clean_order_items, check_sql.CLEAN_ORDER_ITEMS_SQL),
    ("clean_sellers", runners.clean_sellers, check_sql.CLEAN_SELLERS_SQL),
    ("dim_customers", runners.dim_customers, check_sql.DIM_CUSTOMERS_SQL),
    ("dim_products", runners.dim_products, check_sql.DIM_PRODUCTS_SQL),
    ("dim_sellers", runners.dim_sellers, check_sql.DIM_SELLERS_SQL),
    ("dim_date", runners.dim_date, check_sql.DIM_DATE_SQL),
    ("fact_orders", runners.fact_orders, check_sql.FACT_ORDERS_SQL),
    ("fact_order_items", runners.fact_order_items, check_sql.FACT_ORDER_ITEMS_SQL),
    ("primary_key_check", runners.primary_key_check, check_sql.PRIMARY_KEY_CHECK_SQL),
    ("foreign_key_check", runners.foreign_key_check, check_sql.FOREIGN_KEY_CHECK_SQL),
    ("load_verification", runners.load_verification, check_sql.LOAD_VERIFICATION_SQL),
    ("raw_dataset_load", runners.raw_dataset_load, check_sql.RAW_DATASET_LOAD_SQL),
    ("data_quality_audit", runners.data_quality_audit, check_sql.DATA_QUALITY_AUDIT_SQL),
    ("first_orders", runners.first_orders, check_sql.FIRST_ORDERS_SQL),
    ("order_review_scores", runners.order_review_scores, check_sql.ORDER_REVIEW_SCORES_SQL),
    ("churn_features", runners.churn_features, check_sql.CHURN_FEATURES_SQL),
    ("churn_rate", runners.churn_rate, check_sql.CHURN_RATE_SQL),
    ("churn_breakdown", runners.churn_breakdown, check_sql.CHURN_BREAKDOWN_SQL),
    ("label_encode", runners.label_encode, check_sql.LABEL_ENCODE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_data(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_odd_data_has_planted_key_problems(spark, odd):
    problems = runners.primary_key_check(spark, odd).collect()
    assert {r["table_name"] for r in problems} == {"dim_products"}
