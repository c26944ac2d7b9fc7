"""Revenue cube, nearest sellers, review words and hourly sales."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens import runners
from orderlens.plans import check_sql, cube
from orderlens.plans.nearby import nearest_sellers
from orderlens.sources.raw import RawTables
from orderlens.streaming import hourly
from tests.helpers import assert_same_rows

JOBS = {
    "revenue_cube": check_sql.REVENUE_CUBE_SQL,
    "nearest_sellers": check_sql.NEAREST_SELLERS_SQL,
    "complaint_words": check_sql.COMPLAINT_WORDS_SQL,
    "sales_by_hour_stream": check_sql.SALES_BY_HOUR_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, folder, job):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(runners, job)(spark, source), source, JOBS[job]) > 10


def test_cube_grows_by_batches(spark, sf0001, scratch):
    r = RawTables(spark, sf0001)
    late = F.col("order_purchase_timestamp") > "2018"
    for batch, orders in {"old": r.shop_orders.where(~late), "new": r.shop_orders.where(late), "again": None}.items():
        orders, batch = (r.shop_orders.where(late), "new") if orders is None else (orders, batch)
        summary = cube.cube_summary(orders, r.shop_customers, r.order_items, r.products, r.category_translation)
        cube.add_to_cube(summary, f"{scratch}/cube", batch)
    assert_same_rows(cube.read_cube(spark, f"{scratch}/cube").drop("batch"), sf0001, check_sql.REVENUE_CUBE_SQL)


def test_nearest_sellers_across_the_date_line_and_far_away(spark):
    places = {"fiji": (-17.0, 179.9), "samoa": (-14.0, -172.0), "east": (-17.0, -179.9), "oslo": (59.9, 10.7), "pole": (89.9, 0.0), "over": (89.9, 179.0)}
    geolocation = spark.createDataFrame(
        [(z, *p) for z, p in places.items()],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double",
    )
    customers = spark.createDataFrame([(z,) for z in [*places, "nowhere"]], "customer_zip_code_prefix string")
    selling = spark.createDataFrame(
        [(f"s-{z}", z, "toys") for z in places] + [("s2", "oslo", "toys"), ("s3", "oslo", "art"), ("s4", "nowhere", "art")],
        "seller_id string, zip string, category string",
    )
    got = {}
    for row in nearest_sellers(customers, selling, geolocation, 2).orderBy("seller_rank").collect():
        got.setdefault((row["zip_code"], row["category"]), []).append(row["seller_id"])
    assert {z: s for (z, c), s in got.items() if c == "toys"} == {
        "fiji": ["s-fiji", "s-east"], "east": ["s-east", "s-fiji"], "samoa": ["s-samoa", "s-east"],
        "oslo": ["s-oslo", "s2"], "pole": ["s-pole", "s-over"], "over": ["s-over", "s-pole"],
    }
    assert {tuple(s) for (_, c), s in got.items() if c == "art"} == {("s3",)}


def test_hourly_counts_survive_restarts_and_compaction(spark, sf0001, scratch):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").repartition(4, "order_id")
    first = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    folder, table, done = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    for part in (orders.where(first), orders.where(~first)):
        part.write.mode("append").parquet(folder)
        hourly.start_sales_by_hour_stream(spark, folder, table, done, max_files_per_trigger=1).awaitTermination()
        assert hourly.compact_sales_by_hour(spark, table) is not None
    assert_same_rows(hourly.read_sales_by_hour(spark, table), sf0001, check_sql.SALES_BY_HOUR_SQL)
