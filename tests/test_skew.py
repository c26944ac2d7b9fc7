"""Hot keys: one person with a third of all orders, one seller with a third of all items.

The tables are generated here (made-up ids, made-up places) and written as
Parquet; results must equal DuckDB SQL over the same files.
"""

from __future__ import annotations

import random

import pytest

from orderlens import runners
from orderlens.plans import check_sql
from orderlens.sources.schemas import RAW_SCHEMAS
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rnd = random.Random(5)
    root = str(tmp_path_factory.mktemp("skewed"))
    n_orders = 3000
    customers, orders, items, reviews = [], [], [], []
    for i in range(n_orders):
        cid = f"c{i:05d}"
        person = "hot-person" if i % 3 == 0 else f"u{rnd.randrange(1500):05d}"
        customers.append((cid, person, f"{rnd.randrange(100000):05d}", rnd.choice(["sao paulo", " rio de janeiro", "mogi-guacu"]), rnd.choice(["sp", " RJ", "mg\t"])))
        day = 1 + rnd.randrange(28)
        month = 1 + rnd.randrange(12)
        ts = f"2018-{month:02d}-{day:02d} {rnd.randrange(24):02d}:00:00"
        status = "delivered" if rnd.random() < 0.9 else rnd.choice(["shipped", None, "Delivered"])
        delivered = f"2018-{month:02d}-{min(day + 5, 28):02d} 10:00:00"
        orders.append((f"o{i:05d}", cid, status, ts if rnd.random() > 0.01 else "bad", None, None, delivered, f"2018-{month:02d}-28 00:00:00"))
        for k in range(1 + rnd.randrange(3)):
            seller = "hot-seller" if rnd.random() < 0.34 else f"s{rnd.randrange(50):03d}"
            price = rnd.choice([0, 10, 25.5, 99.99, 1234.56])
            items.append((f"o{i:05d}", k + 1, f"p{rnd.randrange(40):03d}", seller, None, price, round(price / 10, 2)))
        if rnd.random() < 0.8:
            reviews.append((f"r{i:05d}", f"o{i:05d}", rnd.choice([1, 2, 3, 4, 5, None]), None, None, None, None))
    products = [(f"p{j:03d}", rnd.choice(["beleza_saude", "cama_mesa_banho", None]), 1, 1, 1, 1.0, 1.0, 1.0, 1.0) for j in range(40)]
    sellers = [("hot-seller", "01001", "sao paulo", "SP")] + [(f"s{j:03d}", "02002", "curitiba", " pr") for j in range(50)]
    translations = [("beleza_saude", "health_beauty"), ("cama_mesa_banho", "bed_bath_table")]
    from decimal import Decimal

    items = [(o, k, p, s, d, Decimal(str(pr)).quantize(Decimal("0.01")), Decimal(str(f)).quantize(Decimal("0.01"))) for o, k, p, s, d, pr, f in items]
    data = {
        "shop_customers": customers, "shop_orders": orders, "order_items": items, "products": products,
        "sellers": sellers, "category_translation": translations, "order_reviews": reviews,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).repartition(4).write.parquet(f"{root}/{name}.parquet")
    return root


CASES = [
    ("customer_retention", runners.customer_retention, check_sql.CUSTOMER_RETENTION_SQL),
    ("rfm_segments", runners.rfm_segments, check_sql.RFM_SEGMENTS_SQL),
    ("first_orders", runners.first_orders, check_sql.FIRST_ORDERS_SQL),
    ("churn_features", runners.churn_features, check_sql.CHURN_FEATURES_SQL),
    ("category_performance", runners.category_performance, check_sql.CATEGORY_PERFORMANCE_SQL),
    ("executive_kpis", runners.executive_kpis, check_sql.EXECUTIVE_KPIS_SQL),
    ("monthly_revenue", runners.monthly_revenue, check_sql.MONTHLY_REVENUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_hot_keys_give_exact_results(spark, skewed_dir, name, job, sql):
    assert_same_rows(job(spark, skewed_dir), skewed_dir, sql)
