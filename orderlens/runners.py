"""Named jobs over a folder of raw sources.

Each function takes a ``SparkSession`` and the folder holding the raw
Parquet sources (``shop_orders.parquet``, ``order_items.parquet``, ...) and
returns the job's result as a DataFrame.  They are thin: they read the
sources with their declared schemas and call the library functions.  Jobs
that store something take a ``destination``; without one they use a new
folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import clean, sampling, star
from orderlens.operators.quality import audit_table, union_all
from orderlens.plans import (
    addresses,
    analytics,
    backlog,
    baskets,
    cohorts,
    complaints,
    cube,
    delivery,
    extracts,
    forecast,
    jobs,
    nearby,
    profiles,
    survival,
    warehouse,
)
from orderlens.plans import churn_features as cf
from orderlens.plans import payments as pay
from orderlens.plans import churn_model as cm
from orderlens.session import cut_lineage, new_work_path
from orderlens.sources.files import read_csv, write_csv
from orderlens.sources.raw import RawTables, raw_dataset_shapes
from orderlens.sources.schemas import RAW_TABLES
from orderlens.sources.warehouse import read_warehouse
from orderlens.streaming import hourly as _hourly
from orderlens.streaming import ingest as _ingest
from orderlens.streaming import monthly as _monthly
from orderlens.streaming import retention as _retention
from orderlens.streaming import reviews as _reviews


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.monthly_revenue(r.shop_orders, r.order_items)


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.monthly_revenue_growth(r.shop_orders, r.order_items)


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return pay.payment_mix(r.shop_orders, r.order_payments)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return delivery.delivery_performance(r.shop_orders, r.order_items, r.sellers)


def shipping_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return delivery.shipping_routes(
        r.shop_orders, r.shop_customers, r.order_items, r.sellers, r.geolocation
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return cohorts.cohort_retention(r.shop_orders, r.shop_customers)


def repeat_purchase_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return survival.repeat_purchase_survival(r.shop_orders, r.shop_customers)


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return baskets.bought_together(
        baskets.people_categories(r.shop_orders, r.shop_customers, r.order_items, r.products, r.category_translation)
    )


def seller_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return backlog.seller_backlog(r.shop_orders, r.order_items)


def address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return addresses.address_history(r.shop_orders, r.shop_customers)


def revenue_cube(spark: SparkSession, source_dir: str, destination: str | None = None) -> DataFrame:
    """Add the source folder's orders to the cube stored at ``destination`` and return the whole cube."""
    r, path = _raw(spark, source_dir), destination or new_work_path(spark, "revenue_cube")
    summary = cube.cube_summary(r.shop_orders, r.shop_customers, r.order_items, r.products, r.category_translation)
    cube.add_to_cube(summary, path, source_dir.rstrip("/").rsplit("/", 1)[-1])
    return cube.read_cube(spark, path)


def nearest_sellers(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    r = _raw(spark, source_dir)
    selling = nearby.sellers_of_categories(
        r.shop_orders, r.order_items, r.products, r.category_translation, r.sellers
    )
    return nearby.nearest_sellers(r.shop_customers, selling, r.geolocation, n)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return forecast.revenue_forecast(
        forecast.category_months(r.shop_orders, r.order_items, r.products, r.category_translation)
    )


def complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return complaints.complaint_words(_raw(spark, source_dir).order_reviews)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.customer_retention(r.shop_orders, r.shop_customers)


def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.rfm_metrics(r.shop_orders, r.shop_customers, r.order_items)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.rfm_segments(r.shop_orders, r.shop_customers, r.order_items)


def approx_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.approx_rfm_segments(r.shop_orders, r.shop_customers, r.order_items)


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.category_performance(
        r.shop_orders, r.order_items, r.products, r.category_translation
    )


def category_export(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.category_table(
        r.shop_orders, r.order_items, r.products, r.category_translation
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.revenue_reconciliation(
        r.shop_orders, r.shop_customers, r.order_items, r.products, r.category_translation
    )


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.approx_monthly_buyers(r.shop_orders, r.shop_customers, r.order_items)


def category_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return analytics.category_price_quantiles(
        r.shop_orders, r.order_items, r.products, r.category_translation
    )


def orders_master(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return extracts.orders_master(r.shop_orders, r.shop_customers, r.order_items)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return extracts.customer_summary(r.shop_orders, r.shop_customers, r.order_items)


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return extracts.executive_kpis(r.shop_orders, r.shop_customers, r.order_items)


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return extracts.revenue_by_state(r.shop_orders, r.shop_customers, r.order_items)


# --- churn -----------------------------------------------------------------


def _features(r: RawTables) -> DataFrame:
    return cf.churn_features(
        r.shop_orders,
        r.shop_customers,
        r.order_items,
        r.products,
        r.category_translation,
        r.sellers,
        r.order_reviews,
    )


def first_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return cf.first_orders(r.shop_orders, r.shop_customers)


def order_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return cf.order_review_scores(r.order_reviews, r.shop_orders)


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _features(_raw(spark, source_dir))


def churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.churn_rate(_features(_raw(spark, source_dir)))


def churn_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.churn_breakdown(_features(_raw(spark, source_dir)))


def _stored_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn features computed once and checkpointed for the steps that reread them."""
    return cut_lineage(_features(_raw(spark, source_dir)))


def label_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.label_encode(_stored_features(spark, source_dir))


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.feature_matrix(_stored_features(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    split = cm.split_features(_stored_features(spark, source_dir))
    return split.select("unique_customer_id", "category", "seller_state", "churned", "split")


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    split = cm.split_features(_stored_features(spark, source_dir))
    return sampling.class_weights(split.where("split = 'train'"), "churned")


def _trained(spark: SparkSession, source_dir: str) -> cm.TrainedChurnModel:
    return cm.train_churn_model(_stored_features(spark, source_dir))


def churn_train(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.training_summary(spark, _trained(spark, source_dir))


def churn_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.churn_scores(_trained(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.classification_report(cm.test_scores(_trained(spark, source_dir)))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.roc_auc(cm.test_scores(_trained(spark, source_dir)))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.confusion_matrix(cm.test_scores(_trained(spark, source_dir)))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.feature_importance(spark, _trained(spark, source_dir))


def churn_risk_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.churn_risk_by_category(cm.churn_scores(_trained(spark, source_dir)))


def churn_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.calibrated_scores(_trained(spark, source_dir))


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    segments = analytics.rfm_segments(r.shop_orders, r.shop_customers, r.order_items)
    return profiles.customer_profile(
        segments, r.shop_orders, r.shop_customers, r.order_items, cm.churn_scores(_trained(spark, source_dir))
    )


def high_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cm.high_risk_customers(cm.churn_scores(_trained(spark, source_dir)))


# --- cleaning, star schema, checks and whole jobs ---------------------------


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_orders(_raw(spark, source_dir).shop_orders)


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_customers(_raw(spark, source_dir).shop_customers)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return clean.clean_products(r.products, r.category_translation)


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_order_items(_raw(spark, source_dir).order_items)


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_sellers(_raw(spark, source_dir).sellers)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_customers(_raw(spark, source_dir).shop_customers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return star.dim_products(r.products, r.category_translation)


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_sellers(_raw(spark, source_dir).sellers)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_date(_raw(spark, source_dir).shop_orders)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_orders(_raw(spark, source_dir).shop_orders)


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_order_items(_raw(spark, source_dir).order_items)


def _star(r: RawTables) -> dict[str, DataFrame]:
    return warehouse.star_schema(
        r.shop_customers, r.shop_orders, r.order_items, r.products, r.category_translation, r.sellers
    )


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return warehouse.primary_key_check(
        r.shop_customers, r.shop_orders, r.products, r.category_translation, r.sellers
    )


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _raw(spark, source_dir)
    return warehouse.foreign_key_check(
        r.shop_customers, r.shop_orders, r.order_items, r.products, r.sellers
    )


def load_verification(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.load_verification(_star(_raw(spark, source_dir)))


def warehouse_refresh(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    r = RawTables(spark, source_dir, strict=True)
    return warehouse.warehouse_refresh(
        spark,
        r.shop_customers,
        r.shop_orders,
        r.order_items,
        r.products,
        r.category_translation,
        r.sellers,
        destination or new_work_path(spark, "warehouse"),
    )


def raw_dataset_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_dataset_shapes(spark, source_dir)


def reviews_table_load(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    reviews = _raw(spark, source_dir).order_reviews
    return jobs.reviews_table_load(reviews, destination or new_work_path(spark, "order_reviews"))


def csv_export(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    result = monthly_revenue(spark, source_dir)
    path = destination or new_work_path(spark, "monthly_revenue_csv")
    write_csv(result, path)
    return read_csv(spark, path, result.schema)


def analysis_batch_export(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return jobs.analysis_batch_export(spark, _raw(spark, source_dir), destination or new_work_path(spark, "analyses"))


def bi_extract_export(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return jobs.bi_extract_export(spark, _raw(spark, source_dir), destination or new_work_path(spark, "bi_extracts"))


def csv_full_run(spark: SparkSession, source_dir: str, destination: str | None = None) -> DataFrame:
    """``source_dir`` holds the nine exports as headed CSV."""
    return jobs.csv_full_run(spark, source_dir, destination or new_work_path(spark, "full_run"))


def churn_model_save(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return jobs.churn_model_save(_trained(spark, source_dir), destination or new_work_path(spark, "churn_model"))


def churn_model_job(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return jobs.churn_model_job(spark, _raw(spark, source_dir), destination or new_work_path(spark, "churn_job"))


def churn_backtest(
    spark: SparkSession, source_dir: str, destination: str | None = None, horizon: int = 90
) -> DataFrame:
    return jobs.churn_backtest(spark, _raw(spark, source_dir), destination or new_work_path(spark, "backtest"), horizon)


def sql_file_query(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, sql_file: str = jobs.EXAMPLE_SQL_FILE
) -> DataFrame:
    """Run a SQL file on the warehouse stored at ``warehouse_dir``, or on one built from the sources."""
    tables = read_warehouse(spark, warehouse_dir) if warehouse_dir else _star(_raw(spark, source_dir))
    return jobs.sql_file_query(spark, tables, sql_file)


# --- streams ------------------------------------------------------------------


def monthly_revenue_stream(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return _monthly.monthly_revenue_stream(spark, source_dir, destination or new_work_path(spark, "monthly_stream"))


def customer_retention_stream(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return _retention.customer_retention_stream(spark, source_dir, destination or new_work_path(spark, "retention_stream"))


def sales_by_hour_stream(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return _hourly.sales_by_hour_stream(spark, source_dir, destination or new_work_path(spark, "hourly_stream"))


def review_scores_stream(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return _reviews.review_scores_stream(spark, source_dir, destination or new_work_path(spark, "review_stream"))


def orders_incremental_ingest(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    return _ingest.orders_incremental_ingest(spark, source_dir, destination or new_work_path(spark, "ingest"))


def data_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, null cells and repeated rows of each of the nine raw sources."""
    r = RawTables(spark, source_dir, strict=True)
    return union_all([audit_table(r.table(name), name) for name in RAW_TABLES])
