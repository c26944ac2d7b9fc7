"""Sources, CSV round trips, the warehouse load job and the batch exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens import runners
from orderlens.plans import jobs, warehouse
from orderlens.sources.files import read_csv, write_csv
from orderlens.sources.raw import RawTables, SourceError, raw_dataset_shapes, read_source
from orderlens.sources.warehouse import current_snapshot, read_warehouse
from orderlens.sources.schemas import RAW_TABLES


def test_csv_round_trip_keeps_hostile_text(spark, scratch):
    # Made-up review text for the test: commas, quotes, CRLF, semicolons, emoji.
    rows = [
        ("a,b", 'say "hi"', "line1\r\nline2", 1),
        ("", None, "ok; fine 👍", 2),
        ("00007", "NA", "  padded  ", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, n int")
    path = f"{scratch}/out"
    write_csv(df, path)
    write_csv(df, path)  # overwrite, not append
    back = read_csv(spark, path, df.schema)
    # Empty text cannot be told from null in CSV and reads back as null.
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_raw_csv_source_reads_multiline_and_null_tokens(spark, scratch):
    src = f"{scratch}/src/sellers.csv"
    os.makedirs(src)
    # Made-up seller export: a quoted newline, a doubled quote, an NA token and a zip with leading zeros.
    with open(f"{src}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
        fh.write('s1,00007,"sao\npaulo",SP\n')
        fh.write('s2,01001,"d""oeste",NA\n')
        fh.write("s3,,,\n")
    got = read_source(spark, f"{scratch}/src", "sellers", fmt="csv").orderBy("seller_id").collect()
    assert [tuple(r) for r in got] == [
        ("s1", "00007", "sao\npaulo", "SP"),
        ("s2", "01001", 'd"oeste', None),
        ("s3", None, None, None),
    ]


def test_missing_source_or_column_fails(spark, odd, scratch):
    with pytest.raises(SourceError):
        raw_dataset_shapes(spark, scratch)
    partial = f"{scratch}/partial"
    os.makedirs(partial)
    for name in RAW_TABLES:
        df = read_source(spark, odd, name)
        if name == "sellers":
            df = df.drop("seller_state")
        df.write.parquet(f"{partial}/{name}.parquet")
    with pytest.raises(SourceError):
        raw_dataset_shapes(spark, partial).collect()


def test_warehouse_refresh_is_whole_or_nothing(spark, sf001, odd, scratch):
    root = f"{scratch}/wh"
    r = RawTables(spark, sf001, strict=True)
    args = (r.shop_customers, r.shop_orders, r.order_items, r.products, r.category_translation, r.sellers)
    counts = {x["table_name"]: x["row_count"] for x in warehouse.warehouse_refresh(spark, *args, root).collect()}
    first = current_snapshot(spark, root)
    assert counts["fact_orders"] == 4000 and counts["dim_customers"] == 4000
    before = {n: df.count() for n, df in read_warehouse(spark, root).items()}
    bad = RawTables(spark, odd, strict=True)
    bad_args = (bad.shop_customers, bad.shop_orders, bad.order_items, bad.products, bad.category_translation, bad.sellers)
    with pytest.raises(warehouse.WarehouseValidationError):
        warehouse.warehouse_refresh(spark, *bad_args, root)
    assert current_snapshot(spark, root) == first
    assert {n: df.count() for n, df in read_warehouse(spark, root).items()} == before
    again = {x["table_name"]: x["row_count"] for x in warehouse.warehouse_refresh(spark, *args, root).collect()}
    assert again == counts and current_snapshot(spark, root) != first
    a = read_warehouse(spark, root)["fact_order_items"]
    assert a.exceptAll(spark.read.parquet(f"{first}/fact_order_items")).count() == 0


def test_batch_exports_write_separate_outputs(spark, odd, scratch):
    r = RawTables(spark, odd)
    counts = {x[0]: x[1] for x in jobs.analysis_batch_export(spark, r, f"{scratch}/out").collect()}
    extracts = {x[0]: x[1] for x in jobs.bi_extract_export(spark, r, f"{scratch}/out").collect()}
    assert set(counts) == {"monthly_revenue", "customer_retention", "rfm_segments", "category_performance"}
    assert set(extracts) == {"orders_master", "category_export", "customer_summary"}
    assert counts["category_performance"] == 20
    assert extracts["category_export"] == runners.category_export(spark, odd).count()
    assert counts["monthly_revenue"] == runners.monthly_revenue(spark, odd).count()
    header = spark.read.text(f"{scratch}/out/category_performance").first()[0]
    assert header.startswith("category,total_orders,unique_customers")


def test_reviews_table_keeps_every_row_and_byte(spark, odd, scratch):
    raw = RawTables(spark, odd).order_reviews
    stored = jobs.reviews_table_load(raw, f"{scratch}/reviews", name="reviews_under_test")
    stored = jobs.reviews_table_load(raw, f"{scratch}/reviews", name="reviews_under_test")
    assert stored.schema == raw.schema
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0
    longest = stored.agg(F.max(F.length("review_comment_message"))).first()[0]
    assert longest > 1000


def test_sql_file_query_runs_on_star_views(spark, sf001, scratch):
    sql_path = f"{scratch}/q.sql"
    with open(sql_path, "w") as fh:
        fh.write("SELECT count(*) AS n FROM fact_orders WHERE is_delivered\n")
    r = RawTables(spark, sf001)
    tables = warehouse.star_schema(r.shop_customers, r.shop_orders, r.order_items, r.products, r.category_translation, r.sellers)
    n = jobs.sql_file_query(spark, tables, sql_path).first()["n"]
    assert n == r.shop_orders.where("order_status = 'delivered'").count()


def test_a_missing_column_fails_the_job(spark, sf0001, scratch):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    orders.withColumnRenamed("order_status", "status").write.parquet(f"{scratch}/shop_orders.parquet")
    with pytest.raises(SourceError, match="order_status"):
        read_source(spark, scratch, "shop_orders")
