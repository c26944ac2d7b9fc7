"""Whole jobs that write results: batch exports, the churn job, model persistence, SQL files.

Each job writes with the executors in parallel and reports what it wrote
by reading it back, so a reported count is a count of stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.quality import audit_table, row_counts, union_all
from orderlens.plans import analytics, churn_features as cf, churn_model as cm, extracts, warehouse
from orderlens.plans.base import joined_orders, latest_purchase_date
from orderlens.plans.survival import return_dates
from orderlens.session import cut_lineage, new_work_path
from orderlens.sources.files import read_csv, store_parquet, store_table, write_csv
from orderlens.sources.raw import RawTables, read_source
from orderlens.sources.schemas import RAW_TABLES
from orderlens.sources.warehouse import (
    publish_snapshot,
    read_snapshot,
    register_views,
    run_concurrently,
    write_snapshot,
)

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
# In the order in which the functions of ``warehouse`` take them.
WAREHOUSE_SOURCES = ("shop_customers", "shop_orders", "order_items", "products", "category_translation", "sellers")
EXAMPLE_SQL_FILE = os.path.join(SQL_DIR, "revenue_by_seller_state_and_year.sql")


def _written_counts(spark: SparkSession, results: dict[str, DataFrame], out_dir: str, name_col: str) -> DataFrame:
    """Write each result as CSV (concurrently) and count the rows stored."""

    def write_and_count(name: str, df: DataFrame):
        def action():
            path = f"{out_dir}/{name}"
            write_csv(df, path)
            return read_csv(spark, path, df.schema).count()

        return action

    counts = run_concurrently({name: write_and_count(name, df) for name, df in results.items()})
    return spark.createDataFrame(
        [(name, counts[name]) for name in results], f"{name_col} string, row_count bigint"
    )


def core_analyses(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The four core analyses, from raw sources or warehouse tables."""
    return {
        "monthly_revenue": analytics.monthly_revenue(orders, items),
        "customer_retention": analytics.customer_retention(orders, customers),
        "rfm_segments": analytics.rfm_segments(orders, customers, items),
        "category_performance": analytics.category_performance(orders, items, products, translations),
    }


def bi_extracts(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The three BI extracts, from raw sources or warehouse tables.

    The category extract is named ``category_export`` and never replaces the
    ``category_performance`` analysis.
    """
    return {
        "orders_master": extracts.orders_master(orders, customers, items),
        "category_export": analytics.category_table(orders, items, products, translations),
        "customer_summary": extracts.customer_summary(orders, customers, items),
    }


def _shop_tables(raw: RawTables) -> list[DataFrame]:
    return [raw.shop_orders, raw.shop_customers, raw.order_items, raw.products, raw.category_translation]


def analysis_batch_export(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Write the four core analyses as headed CSV folders; report rows written.

    Each analysis has its own output folder named after it, replaced on
    every run; a failing analysis fails the job.
    """
    return _written_counts(spark, core_analyses(*_shop_tables(raw)), out_dir, "analysis_name")


def bi_extract_export(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Write the three BI extracts as headed CSV folders; report rows written."""
    return _written_counts(spark, bi_extracts(*_shop_tables(raw)), out_dir, "extract_name")


def stage_csv_sources(spark: SparkSession, source_dir: str, path: str) -> dict[str, DataFrame]:
    """The nine headed CSV exports; those that are read more than once are kept as typed tables below ``path``.

    A missing source or column raises before anything is written.
    """
    sources = {name: read_source(spark, source_dir, name, "csv") for name in RAW_TABLES}

    def stage(name: str):
        return lambda: store_parquet(sources[name], f"{path}/{name}")

    return sources | run_concurrently({name: stage(name) for name in WAREHOUSE_SOURCES})


def csv_full_run(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """From nine CSV exports to a stored warehouse, analyses and BI extracts.

    1. read the exports of the warehouse into typed tables; 2. check all keys; 3. write
    a new warehouse below ``out_dir/warehouse``, unseen by readers; 4. compute the audit,
    analyses and extracts, the latter two from that warehouse, whose orders, items,
    products and customers are joined once for all; 5. publish the warehouse and replace the headed
    CSV results below ``out_dir``.

    Everything that can fail because of the data happens in steps 1 to 4.  Until
    then the earlier warehouse and results are untouched.  Returns output_name and
    row_count, the rows stored of each of the 14 outputs.
    """
    work = new_work_path(spark, "csv-sources")
    s = stage_csv_sources(spark, source_dir, work)
    keyed = [s[name] for name in WAREHOUSE_SOURCES]
    warehouse.check_keys(*keyed)
    snapshot = write_snapshot(spark, f"{out_dir}/warehouse", warehouse.star_schema(*keyed), publish=False)
    tables = read_snapshot(spark, snapshot)
    orders, customers, items, products = [
        tables[name] for name in ("fact_orders", "dim_customers", "fact_order_items", "dim_products")
    ]
    joined = store_parquet(joined_orders(orders, customers, items, products), f"{work}/joined_orders")
    shop = joined, customers, items, products
    results = {"data_quality_audit": union_all([audit_table(df, name) for name, df in s.items()])}
    results |= core_analyses(*shop) | bi_extracts(*shop)
    # These two only select from stored rows, so they need no copy of their own.
    narrow = ("orders_master", "rfm_segments")
    done = results | run_concurrently(
        {name: lambda df=df: cut_lineage(df) for name, df in results.items() if name not in narrow}
    )
    publish_snapshot(spark, snapshot)
    written = _written_counts(spark, done, out_dir, "output_name")
    return row_counts(tables).toDF("output_name", "row_count").unionByName(written)


def reviews_table_load(reviews: DataFrame, path: str, name: str = "order_reviews") -> DataFrame:
    """Store the raw review export as a named table, replacing any earlier copy."""
    return store_table(reviews, name, path)


def churn_model_save(trained: cm.TrainedChurnModel, path: str) -> DataFrame:
    """Save the pipeline (encoders and forest), reload it and rescore every row.

    Raises if any reloaded score differs from the score before saving; the
    comparison is a join on the row key, not a collect.
    """
    key = ["unique_customer_id", "category", "seller_state"]
    before = cm.churn_scores(trained).select(
        *key, F.col("churn_probability").alias("p0"), F.col("churn_prediction").alias("c0")
    )
    cm.save_model(trained.model, path)
    reloaded = cm.load_model(path)
    after = cm.score(reloaded, trained.split).select(*key, "churn_probability", "churn_prediction")
    after = cut_lineage(after)
    b = before.select(*[F.col(k).alias(f"_b_{k}") for k in key], "p0", "c0")
    same_key = None
    for k in key:
        cond = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        same_key = cond if same_key is None else same_key & cond
    diff = after.join(b, same_key, "full_outer").where(
        ~F.col("churn_probability").eqNullSafe(F.col("p0"))
        | ~F.col("churn_prediction").eqNullSafe(F.col("c0"))
    )
    if not diff.isEmpty():
        raise RuntimeError("reloaded model scores differ from the saved model's scores")
    return after


def churn_model_job(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """The whole churn job; returns the scores that it wrote.

    1. store reviews as a table; 2. build the features once (checkpointed);
    3. split, weigh and train, with encoders fitted once inside the model;
    4. write the evaluation tables; 5. save the model; 6. score every
    feature row and write the scores as headed CSV.
    """
    reviews = reviews_table_load(raw.order_reviews, f"{out_dir}/tables/order_reviews")
    features = cut_lineage(
        cf.churn_features(
            raw.shop_orders,
            raw.shop_customers,
            raw.order_items,
            raw.products,
            raw.category_translation,
            raw.sellers,
            reviews,
        )
    )
    trained = cm.train_churn_model(features)
    test = cut_lineage(cm.test_scores(trained))
    evaluation = {
        "classification_report": cm.classification_report(test),
        "roc_auc": cm.roc_auc(test),
        "confusion_matrix": cm.confusion_matrix(test),
        "feature_importance": cm.feature_importance(spark, trained),
        "training": cm.training_summary(spark, trained),
    }
    for name, df in evaluation.items():
        write_csv(df, f"{out_dir}/evaluation/{name}")
    cm.save_model(trained.model, f"{out_dir}/model")
    scores = cut_lineage(cm.churn_scores(trained))
    write_csv(scores, f"{out_dir}/churn_scores")
    return scores


def churn_backtest(spark: SparkSession, raw: RawTables, out_dir: str, horizon: int = 90) -> DataFrame:
    """Train on older customers and check on later ones; returns the scores of the latter.

    The scores and the area under their ROC curve are written as headed CSV.
    """
    features = cf.churn_features(*[raw.table(name) for name in cf.FEATURE_SOURCES])
    scores = cut_lineage(
        cm.backtest_churn_model(
            features,
            return_dates(raw.shop_orders, raw.shop_customers),
            latest_purchase_date(raw.shop_orders),
            horizon,
        )
    )
    write_csv(cm.roc_auc(scores.where("churn_probability is not null")), f"{out_dir}/roc_auc")
    write_csv(scores, f"{out_dir}/scores")
    return scores


def read_sql_text(spark: SparkSession, sql_path: str) -> str:
    """The text of a SQL file: read on the driver when local, else as one whole-text record."""
    if "://" not in sql_path or sql_path.startswith("file:"):
        with open(sql_path.removeprefix("file:"), encoding="utf-8") as fh:
            return fh.read()
    return spark.read.text(sql_path, wholetext=True).first()[0]


def sql_file_query(spark: SparkSession, tables: dict[str, DataFrame], sql_path: str) -> DataFrame:
    """Run the SQL in ``sql_path`` (Spark SQL) against the given tables as views."""
    register_views(tables)
    return spark.sql(read_sql_text(spark, sql_path))
