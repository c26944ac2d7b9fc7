"""How delivered orders are paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import ratio_pct_half_up
from orderlens.plans.base import delivered_orders, sorted_small

PAYMENT_MIX_SQL = """
WITH paid AS (
  SELECT year(ts)::INT AS year, month(ts)::INT AS month, payment_type,
         payment_installments::INT AS payment_installments, payment_value
  FROM order_payments
  JOIN (SELECT order_id, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
        FROM shop_orders
        WHERE order_status = 'delivered' AND regexp_full_match(order_purchase_timestamp,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) USING (order_id)
  WHERE ts IS NOT NULL),
counted AS (
  SELECT year, month, payment_type, payment_installments, count(*) AS payments,
         sum(payment_value)::DOUBLE AS total_value
  FROM paid GROUP BY year, month, payment_type, payment_installments),
monthly AS (SELECT *, sum(payments) OVER (PARTITION BY year, month) AS whole FROM counted)
SELECT year, month, payment_type, payment_installments, payments, total_value,
       ((payments * 20000 + whole) // (2 * whole)) / 100.0 AS payment_share_pct
FROM monthly
"""


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, their value and their share of the month, per payment type and instalment count.

    Counts payment rows of delivered orders by purchase month; orders need no
    items.  A missing type or instalment count is a value of its own.
    """
    dated = delivered_orders(orders).where(F.col("purchase_date").isNotNull())
    keys = ["year", "month", "payment_type", "payment_installments"]
    counted = (
        payments.join(dated.select("order_id", "purchase_date"), "order_id")
        .withColumns({"year": F.year("purchase_date"), "month": F.month("purchase_date")})
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").cast("double").alias("total_value"),
        )
    )
    in_month = F.sum("payments").over(Window.partitionBy("year", "month"))
    shares = counted.withColumn("_month_total", in_month).withColumn(
        "payment_share_pct", ratio_pct_half_up("payments", "_month_total")
    )
    return sorted_small(shares.drop("_month_total"), *keys)
