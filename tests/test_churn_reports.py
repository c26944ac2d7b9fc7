"""Churn reports and feature assembly against brute-force Python over small inputs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from orderlens import runners
from orderlens.plans import churn_model as cm
from orderlens.plans.churn_features import label_encode


@pytest.fixture
def scores(spark):
    rows = [
        ("p1", "Toys", 0.9), ("p1", "Books", 0.2), ("p2", "Toys", 0.9), ("p3", "Books", 0.1),
        ("p4", "Garden", 0.55), ("p5", "Garden", 0.55), ("p6", "Toys", None),
    ]
    return spark.createDataFrame(rows, "unique_customer_id string, category string, churn_probability double")


def test_high_risk_customers_ranks_by_max_then_id(spark, scores):
    got = [tuple(r) for r in cm.high_risk_customers(scores, n=3).collect()]
    assert got == [("p1", 0.9, 1), ("p2", 0.9, 2), ("p4", 0.55, 3)]
    everyone = cm.high_risk_customers(scores, n=100).collect()
    assert [r["risk_rank"] for r in everyone] == list(range(1, 7))


def test_churn_risk_by_category_means(spark, scores):
    got = {r["category"]: (r["feature_rows"], r["avg_churn_probability"]) for r in cm.churn_risk_by_category(scores).collect()}
    assert got["Toys"] == (3, pytest.approx(0.9))
    assert got["Books"] == (2, pytest.approx(0.15))
    assert got["Garden"] == (2, pytest.approx(0.55))


def test_feature_matrix_matches_brute_force(spark, odd):
    features = runners.churn_features(spark, odd).collect()
    cats = sorted({r["category"] or "unknown" for r in features}, key=lambda s: s.encode())
    states = sorted({r["seller_state"] or "unknown" for r in features}, key=lambda s: s.encode())
    want = {}
    for r in features:
        c, s = r["category"] or "unknown", r["seller_state"] or "unknown"
        want[(r["unique_customer_id"], c, s)] = (
            [
                r["total_price"], r["total_freight"] or 0.0, float(r["item_count"]), float(r["delivery_days"]),
                float(r["days_early_or_late"] if r["days_early_or_late"] is not None else 0),
                r["review_score"], float(cats.index(c)), float(states.index(s)),
            ],
            r["churned"],
        )
    got = runners.feature_matrix(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        vec, label = want[(r["unique_customer_id"], r["category"] or "unknown", r["seller_state"] or "unknown")]
        assert r["churned"] == label
        for a, b in zip(r["features"], vec):
            assert math.isclose(a, b)


def test_split_sizes_on_real_features(spark, sf001):
    split = runners.stratified_split(spark, sf001).collect()
    per = defaultdict(lambda: [0, 0])
    for r in split:
        per[r["churned"]][r["split"] == "test"] += 1
    for label, (train, test) in per.items():
        n = train + test
        assert test == math.floor(0.2 * n + 0.5), (label, n, test)
    again = {(r[0], r[1], r[2]): r[4] for r in runners.stratified_split(spark, sf001).collect()}
    assert again == {(r[0], r[1], r[2]): r[4] for r in split}


def test_label_codes_are_dense_and_sorted(spark, odd):
    codes = label_encode(runners.churn_features(spark, odd)).collect()
    by_cat = {r["category"]: r["category_encoded"] for r in codes}
    assert sorted(by_cat.values()) == list(range(len(by_cat)))
    assert [c for c, _ in sorted(by_cat.items(), key=lambda kv: kv[1])] == sorted(by_cat, key=lambda s: s.encode())


def test_scores_keep_feature_values_with_missing_state(spark, odd, scratch):
    from orderlens.plans.jobs import churn_model_save

    features = runners.churn_features(spark, odd)
    missing = features.where("seller_state IS NULL").count()
    assert missing > 0
    trained = cm.train_churn_model(features)
    scores = cm.churn_scores(trained)
    assert scores.where("seller_state IS NULL").count() == missing
    split = runners.stratified_split(spark, odd)
    assert split.where("seller_state IS NULL").count() == missing
    reloaded = churn_model_save(trained, f"{scratch}/model")
    assert reloaded.count() == features.count()
