"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from orderlens import runners
from orderlens.plans import check_sql
from orderlens.plans.analytics import approx_monthly_buyers
from orderlens.sources.raw import RawTables
from tests.helpers import duck_rows


def exact_buyers(source_dir):
    sql = f"""
    WITH m AS ({check_sql.ORDERS_MASTER_SQL})
    SELECT year, month, count(DISTINCT unique_customer_id) FROM m GROUP BY 1, 2
    """
    return {(y, m): n for y, m, n in duck_rows(source_dir, sql)[1]}


def test_approx_monthly_buyers_within_five_percent(spark, sf001, odd):
    for d in (sf001, odd):
        exact = exact_buyers(d)
        got = {(r["year"], r["month"]): r["approx_buyers"] for r in runners.approx_monthly_buyers(spark, d).collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            if n < 100:
                assert got[k] == n
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_monthly_buyers_beyond_the_sketch_size(spark, sf001):
    r = RawTables(spark, sf001)
    exact = exact_buyers(sf001)
    got = approx_monthly_buyers(r.shop_orders, r.shop_customers, r.order_items, lg_nominal_entries=6).collect()
    assert max(exact.values()) > 2 * 64
    for row in got:
        n = exact[(row["year"], row["month"])]
        assert abs(row["approx_buyers"] - n) <= (0.6 * n if n > 64 else 0)


def test_category_price_quantiles_rank_window(spark, odd, sf001):
    for d in (odd, sf001):
        cols, rows = duck_rows(
            d,
            f"""WITH {check_sql._ORDERS}, {check_sql._CATEGORY_ITEMS}
            SELECT category, list(CAST(price AS DOUBLE) ORDER BY price) FROM cat_items GROUP BY 1""",
        )
        prices = {c: p for c, p in rows}
        got = runners.category_price_quantiles(spark, d).collect()
        assert {r["category"] for r in got} == set(prices)
        for r in got:
            ps = prices[r["category"]]
            n = len(ps)
            assert r["items"] == n
            for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
                lo = sum(1 for p in ps if p < v) + 1
                hi = sum(1 for p in ps if p <= v)
                target, slack = math.ceil(q * n), max(1, 0.01 * n)
                assert hi >= target - slack and lo <= target + slack, (r["category"], q, v)


def test_approx_rfm_scores_close_to_exact(spark, sf001):
    exact = {r["unique_customer_id"]: r for r in runners.rfm_segments(spark, sf001).collect()}
    approx = runners.approx_rfm_segments(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["unique_customer_id"]]
        assert (r["recency_days"], r["frequency"], r["monetary"]) == (e["recency_days"], e["frequency"], e["monetary"])
        for s in ("r_score", "f_score", "m_score"):
            assert abs(r[s] - e[s]) <= 1
        assert r["total_rfm_score"] == r["r_score"] + r["f_score"] + r["m_score"]
