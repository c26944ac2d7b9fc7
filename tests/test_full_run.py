"""The whole run from CSV exports: right results, exact text, and nothing changed by a failed run."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from orderlens import runners
from orderlens.operators import star
from orderlens.operators.quality import audit_table
from orderlens.plans import check_sql
from orderlens.plans.base import joined_orders
from orderlens.plans.jobs import bi_extracts, core_analyses
from orderlens.plans.warehouse import WarehouseValidationError
from orderlens.sources.files import store_parquet, write_csv
from orderlens.sources.raw import RawTables, SourceError, read_source, records_span_lines
from orderlens.sources.schemas import RAW_TABLES
from orderlens.sources.warehouse import current_snapshot, read_warehouse
from tests.helpers import duck_rows
from tests.test_plans import plan_text

SQL = {
    "monthly_revenue": check_sql.MONTHLY_REVENUE_SQL,
    "customer_retention": check_sql.CUSTOMER_RETENTION_SQL,
    "rfm_segments": check_sql.RFM_SEGMENTS_SQL,
    "category_performance": check_sql.CATEGORY_PERFORMANCE_SQL,
    "orders_master": check_sql.ORDERS_MASTER_SQL,
    "category_export": check_sql.CATEGORY_EXPORT_SQL,
    "customer_summary": check_sql.CUSTOMER_SUMMARY_SQL,
}


def export(spark, source, folder, **changed):
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        write_csv(changed.get(name, lambda d: d)(df), f"{folder}/{name}.csv")
    return folder


def numbers(rows):
    def plain(v):
        if str(v).lower() in ("true", "false"):
            return str(v).lower()
        try:
            return round(float(v), 6)
        except (TypeError, ValueError):
            return None if v in (None, "") else str(v).lower()

    return sorted((tuple(map(plain, r)) for r in rows), key=str)


def test_results_equal_sql_and_a_failed_run_changes_nothing(spark, sf0001, scratch):
    out = f"{scratch}/out"
    counts = {r[0]: r[1] for r in runners.csv_full_run(spark, export(spark, sf0001, f"{scratch}/csv"), out).collect()}
    assert len(counts) == 14 and counts["data_quality_audit"] == 9
    tables = read_warehouse(spark, f"{out}/warehouse")
    assert all(tables[name].count() == counts[name] for name in tables)
    for name, sql in SQL.items():
        stored = spark.read.option("header", True).csv(f"{out}/{name}").collect()
        assert numbers(stored) == numbers(duck_rows(sf0001, sql)[1]), name
        assert len(stored) == counts[name]

    before = current_snapshot(spark, f"{out}/warehouse"), os.stat(f"{out}/monthly_revenue").st_mtime_ns
    broken = {
        "order": {"shop_orders": lambda d: d.union(d.limit(1))},  # a repeated key
        "column": {"geolocation": lambda d: d.drop("geolocation_lat")},
    }
    for name, change in broken.items():
        with pytest.raises((WarehouseValidationError, SourceError)):
            runners.csv_full_run(spark, export(spark, sf0001, f"{scratch}/{name}", **change), out)
        assert before == (current_snapshot(spark, f"{out}/warehouse"), os.stat(f"{out}/monthly_revenue").st_mtime_ns)


def test_text_of_exports_survives(spark, scratch):
    # Made-up values that CSV readers tend to change.
    texts = ["01234", ' padded "quoted" ', "a,b;c", "ends with \\", "NA ", "na", "'", "ção"]
    rows = [(f"{k}", t, t, t, t) for k, t in enumerate(texts)] + [("x", "", "NA", None, "SP")]
    names = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    write_csv(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), f"{scratch}/shop_customers.csv")
    got = {r[0]: tuple(r)[1:] for r in read_source(spark, scratch, "shop_customers", "csv").collect()}
    assert got == {f"{k}": (t,) * 4 for k, t in enumerate(texts)} | {"x": (None, None, None, "SP")}

    assert not records_span_lines(spark, f"{scratch}/shop_customers.csv")  # so large files can be split

    message = 'two\nlines,\r\n\r\nwith "quotes"; and \U0001f600'
    review = spark.createDataFrame([("r", "o", 5, "t", message, "d", "a")], spark.createDataFrame(
        [], "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string").schema)
    write_csv(review, f"{scratch}/order_reviews.csv")
    assert read_source(spark, scratch, "order_reviews", "csv").select(F.col("review_comment_message")).first()[0] == message
    assert records_span_lines(spark, f"{scratch}/order_reviews.csv")


def test_audit_shuffles_digests_and_counts_repeated_rows_exactly(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("b", "b", float("nan")), ("b", "b", float("nan"))]
    df = spark.createDataFrame(rows + [(None, None, None)] * 3, "x string, y string, z double")
    audit = audit_table(df, "t")
    assert [str(v) for v in audit.first()] == ["t", "8", "3", "14", "58.33", "4"]
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_text(audit))
    assert keys and not any(re.search(r"\b[xyz]#", key) for key in keys)


def test_analyses_of_joined_orders_join_nothing_again(spark, sf0001, scratch):
    raw = RawTables(spark, sf0001)
    orders, customers = star.fact_orders(raw.shop_orders), star.dim_customers(raw.shop_customers)
    items, products = star.fact_order_items(raw.order_items), star.dim_products(raw.products, raw.category_translation)
    joined = store_parquet(joined_orders(orders, customers, items, products), f"{scratch}/joined")
    for make in (core_analyses, bi_extracts):
        apart = make(orders, customers, items, products)
        for name, df in make(joined, customers, items, products).items():
            assert numbers(df.collect()) == numbers(apart[name].collect()), name
            assert not re.search(r"keys \[\d+\]: \[(order|customer|product)_id#", plan_text(df)), name
