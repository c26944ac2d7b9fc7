"""Jobs that store their results where the caller says, and customer profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens import runners
from orderlens.plans.churn_model import load_model, score
from orderlens.plans.profiles import customer_profile
from orderlens.sources.files import write_csv
from orderlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from orderlens.sources.warehouse import current_snapshot, read_warehouse


def test_a_second_job_reads_the_refreshed_warehouse(spark, sf0001, scratch):
    root, sql = f"{scratch}/warehouse", f"{scratch}/count.sql"
    first = runners.warehouse_refresh(spark, sf0001, root).collect()
    snapshot = current_snapshot(spark, root)
    again = runners.warehouse_refresh(spark, sf0001, root).collect()
    assert sorted(first) == sorted(again) and current_snapshot(spark, root) != snapshot
    with open(sql, "w") as fh:
        fh.write("SELECT count(*) AS n FROM fact_orders")
    n = runners.sql_file_query(spark, "unused", warehouse_dir=root, sql_file=sql).first()["n"]
    assert n == read_warehouse(spark, root)["fact_orders"].count() == dict(map(tuple, first))["fact_orders"]


def test_jobs_run_on_csv_exports(spark, sf0001, scratch):
    for name in ("shop_orders", "order_items"):
        write_csv(spark.read.parquet(f"{sf0001}/{name}.parquet"), f"{scratch}/{name}.csv")
    got = runners.monthly_revenue(spark, scratch).collect()
    assert got and got == runners.monthly_revenue(spark, sf0001).collect()


def test_churn_job_stores_everything_and_returns_the_scores(spark, sf0001, scratch):
    # The sellers of one state have a blank state instead, made up for the test.
    source, out = f"{scratch}/source", f"{scratch}/job"
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "sellers":
            df = df.withColumn("seller_state", F.when(F.col("seller_state") == "SP", "").otherwise(F.col("seller_state")))
        df.write.parquet(f"{source}/{name}.parquet")
    scores = runners.churn_model_job(spark, source, out)
    features = runners.churn_features(spark, source)
    kept = scores.select(*scores.columns[:10])
    wanted = features.select(*kept.columns)
    assert kept.where("seller_state = ''").count() > 0
    assert kept.exceptAll(wanted).count() == wanted.exceptAll(kept).count() == 0
    assert scores.where("churn_prediction <> cast(churn_probability > 0.5 as int)").count() == 0

    reviews = spark.read.parquet(f"{out}/tables/order_reviews")
    assert reviews.count() == spark.read.parquet(f"{source}/order_reviews.parquet").count()
    assert spark.read.option("header", True).csv(f"{out}/churn_scores").count() == scores.count()
    for name in ("classification_report", "roc_auc", "confusion_matrix", "feature_importance", "training"):
        assert spark.read.option("header", True).csv(f"{out}/evaluation/{name}").count() > 0
    key = ["unique_customer_id", "category", "seller_state", "churn_probability"]
    rescored = score(load_model(f"{out}/model"), features).select(*key)
    assert rescored.exceptAll(scores.select(*key)).count() == 0


def _rows(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([[r.get(f) for f in schema.fieldNames()] for r in rows], schema)


@pytest.mark.parametrize("later", ["2018-01-02 00:00:00", "2018-01-01 00:00:00"])
def test_profile_takes_the_latest_address_whole(spark, later):
    from decimal import Decimal

    # Made-up orders: person p moved, q's only time is unreadable, r has no churn score.
    people = {"a": ("p", "old town", "SP"), "b": ("p", "new town", None), "c": ("q", "x", "RJ"), "d": ("r", "y", "MG")}
    times = {"a": "2018-01-01 00:00:00", "b": later, "c": "bad", "d": "2018-01-01 00:00:00"}
    customers = _rows(spark, "shop_customers", [
        {"customer_id": k, "customer_unique_id": p, "customer_city": c, "customer_state": s}
        for k, (p, c, s) in people.items()
    ])
    orders = _rows(spark, "shop_orders", [
        {"order_id": k, "customer_id": k, "order_status": "delivered", "order_purchase_timestamp": t}
        for k, t in times.items()
    ])
    items = _rows(spark, "order_items", [{"order_id": k, "order_item_id": 1, "price": Decimal(5)} for k in people])
    segments = spark.createDataFrame(
        [(p, 1, 1, 5.0, "Lost") for p in "pqr"],
        "unique_customer_id string, recency_days int, frequency long, monetary double, rfm_segment string",
    )
    scores = spark.createDataFrame(
        [("p", 0.2), ("p", 0.7), ("q", 0.1)], "unique_customer_id string, churn_probability double"
    )
    got = {r["unique_customer_id"]: r for r in customer_profile(segments, orders, customers, items, scores).collect()}
    assert {k: (r["city"], r["state"], r["churn_probability"]) for k, r in got.items()} == {
        "p": ("New Town", None, 0.7), "q": ("X", "RJ", 0.1), "r": ("Y", "MG", None)
    }
