"""Model metrics on fixed scores, and the forest on a planted signal."""

from __future__ import annotations

import random

import pytest

from orderlens.plans import churn_model as cm


def test_metrics_on_fixed_scores(spark):
    scored = spark.createDataFrame(
        [(0, 0.1), (0, 0.6), (1, 0.6), (1, 0.9)], "churned int, churn_probability double"
    ).withColumn("churn_prediction", (cm.F.col("churn_probability") > 0.5).cast("int"))
    cells = {(r["actual"], r["predicted"]): r["row_count"] for r in cm.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    report = {r["label"]: r for r in cm.classification_report(scored).collect()}
    assert report["accuracy"]["f1_score"] == 0.75 and report["accuracy"]["support"] == 4
    assert report["Churned"]["precision"] == pytest.approx(2 / 3)
    assert report["Churned"]["recall"] == 1.0
    assert report["Returned"]["precision"] == 1.0 and report["Returned"]["recall"] == 0.5
    assert report["macro avg"]["recall"] == 0.75
    assert cm.roc_auc(scored).first()["auc"] == pytest.approx(0.875)
    one_class = scored.where("churned = 1")
    assert cm.roc_auc(one_class).first()["auc"] is None


def planted_features(spark, n=2000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        days = rnd.randrange(0, 31)
        rows.append(
            (
                f"p{i:05d}", f"o{i:05d}", None, 1, 1 if days > 15 else 0,
                round(rnd.uniform(5, 500), 2), round(rnd.uniform(0, 50), 2), rnd.randrange(1, 4),
                rnd.choice(["Bed Bath Table", "Health Beauty", "Toys"]), rnd.choice(["SP", "RJ", "MG"]),
                days, rnd.randrange(-10, 20), float(rnd.randrange(1, 6)),
            )
        )
    schema = (
        "unique_customer_id string, order_id string, purchase_date date, total_orders long, churned int, "
        "total_price double, total_freight double, item_count long, category string, seller_state string, "
        "delivery_days int, days_early_or_late int, review_score double"
    )
    return spark.createDataFrame(rows, schema)


def test_forest_learns_planted_signal_and_reloads_identically(spark, scratch):
    trained = cm.train_churn_model(planted_features(spark))
    auc = cm.roc_auc(cm.test_scores(trained)).first()["auc"]
    assert auc > 0.95
    imp = cm.feature_importance(spark, trained).collect()
    assert imp[0]["feature"] == "delivery_days"
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    summary = cm.training_summary(spark, trained).first()
    assert (summary["num_trees"], summary["max_depth"], summary["feature_count"]) == (100, 6, 8)
    assert summary["train_rows"] == 1600
    from orderlens.plans.jobs import churn_model_save

    after = churn_model_save(trained, f"{scratch}/model")
    assert after.count() == 2000
    unseen = planted_features(spark, n=5, seed=2).withColumn("category", cm.F.lit("Never Seen"))
    assert cm.score(trained.model, unseen).count() == 5
