"""Repeat buying, backlogs, addresses, baskets and calibrated churn risk."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens import runners
from orderlens.operators.timelines import running_total, with_previous
from orderlens.plans import check_sql
from orderlens.plans.baskets import bought_together, people_categories
from orderlens.sources.raw import RawTables
from tests.helpers import assert_same_rows

JOBS = {
    "repeat_purchase_survival": check_sql.REPEAT_PURCHASE_SURVIVAL_SQL,
    "seller_backlog": check_sql.SELLER_BACKLOG_SQL,
    "address_history": check_sql.ADDRESS_HISTORY_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, folder, job):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(runners, job)(spark, source), source, JOBS[job]) > 10


def test_timelines_follow_order_and_ties(spark):
    rows = [("a", f"2020-01-0{d} 0{h}:00:0{s}", i, i) for i, (d, h, s) in enumerate(
        [(1, 1, 0), (1, 1, 0), (1, 1, 5), (1, 2, 0), (2, 1, 0), (2, 1, 0)])] + [("b", "2020-01-01 01:00:00", 9, 9)]
    df = spark.createDataFrame(rows, "k string, t string, id int, v int").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = with_previous(running_total(df, "k", "t", "v", "rows", ("id",)), "k", "t", ("id",), ["id"], "before")
    assert sorted((r["k"], r["id"], r["rows"], r["before"] and r["before"]["id"]) for r in got.collect()) == [
        ("a", 0, 0, None), ("a", 1, 1, 0), ("a", 2, 3, 1), ("a", 3, 6, 2), ("a", 4, 10, 3), ("a", 5, 15, 4), ("b", 9, 9, None)
    ]
    same_time = running_total(df, "k", "t", "v", "upto")
    assert sorted((r["id"], r["upto"]) for r in same_time.collect()) == [(0, 1), (1, 1), (2, 3), (3, 6), (4, 15), (5, 15), (9, 9)]


def plain_rules(people, least_share, least_people):
    held = Counter(c for p in people for n in range(1, len(p) + 1) for c in combinations(sorted(p), n))
    n = len(people)
    return {
        (" + ".join(x for x in c if x != last), last): (
            k, k / n, k / held[tuple(x for x in c if x != last)], k * n / held[tuple(x for x in c if x != last)] / held[last,]
        )
        for c, k in held.items()
        if len(c) > 1 and k >= least_people and k >= least_share * n
        for last in c
    }


def rules(df):
    return {(r[0], r[1]): pytest.approx(tuple(r)[2:]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bought_together_equals_counting_all_sets(spark, request, folder):
    r = RawTables(spark, request.getfixturevalue(folder))
    people = people_categories(r.shop_orders, r.shop_customers, r.order_items, r.products, r.category_translation)
    want = plain_rules([set(p["categories"]) for p in people.collect()], 0.001, 2)
    assert want and rules(bought_together(people)) == want


def test_bought_together_of_chosen_people(spark):
    made = [["a", "b", "c"]] * 3 + [["a", "b"]] * 2 + [["c"]] * 5
    people = spark.createDataFrame([(p,) for p in made], "categories array<string>")
    assert rules(bought_together(people, "0.3")) == plain_rules(made, 0.3, 2)
    assert bought_together(people, "0.6").collect() == bought_together(people.limit(0)).collect() == []


def test_calibrated_scores_are_the_best_rising_steps(spark, sf001):
    rows = runners.churn_calibration(spark, sf001).collect()
    test = sorted((r["churn_probability"], r["churned"]) for r in rows if r["split"] == "test")
    steps = []  # [sum, rows, scores] with rising means
    for p in sorted({p for p, _ in test}):
        some = [y for q, y in test if q == p]
        steps.append([sum(some), len(some), [p]])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    fitted = {p: total / n for total, n, scores in steps for p in scores}
    known = sorted(fitted)
    for r in rows:
        p, q = r["churn_probability"], r["calibrated_probability"]
        low = max((k for k in known if k <= p), default=known[0])
        high = min((k for k in known if k >= p), default=known[-1])
        assert fitted[low] - 1e-12 <= q <= fitted[high] + 1e-12
    assert len(rows) == runners.churn_features(spark, sf001).count()
