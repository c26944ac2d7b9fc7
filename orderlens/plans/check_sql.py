"""Independent DuckDB SQL for the deterministic analyses and extracts.

Each constant is one DuckDB ``SELECT`` over views named after the raw
sources (``shop_orders``, ``order_items``, ...).  They restate what the Spark
jobs compute in plain SQL, without sharing any code with them, and the
tests compare both results row by row.
"""

from __future__ import annotations

# Strict timestamp text: YYYY-MM-DD HH:MM:SS naming a real time, else NULL.
def _ts(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


_WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    chars = (
        f"list_transform(range(1, length({x}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
        f"regexp_full_match(substring({x}, i - 1, 1), '\\p{{L}}') THEN upper(substring({x}, i, 1)) "
        f"ELSE lower(substring({x}, i, 1)) END)"
    )
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN '' ELSE list_aggr({chars}, 'string_agg', '') END)"


def _half_up(num: str, den: str) -> str:
    """round(num / den, 2) half up for non-negative two-place sums and counts."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST((2 * CAST(({num}) * 100 AS HUGEINT) + ({den})) "
        f"// (2 * ({den})) AS DOUBLE) / 100 END)"
    )


def _pct(part: str, whole: str) -> str:
    return (
        f"(CASE WHEN ({whole}) > 0 THEN CAST((2 * CAST(({part}) * 1000000 AS HUGEINT) + CAST(({whole}) * 100 AS HUGEINT)) "
        f"// (2 * CAST(({whole}) * 100 AS HUGEINT)) AS DOUBLE) / 100 END)"
    )


_ORDERS = f"""
orders_d AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS purchase_ts,
         CAST({_ts('order_purchase_timestamp')} AS DATE) AS purchase_date,
         {_ts('order_delivered_customer_date')} AS delivered_at,
         {_ts('order_estimated_delivery_date')} AS estimated_at
  FROM shop_orders WHERE order_status = 'delivered'),
items_p AS (SELECT * FROM order_items WHERE price > 0),
cust AS (SELECT customer_id, customer_unique_id AS unique_customer_id,
                {_strip(_title('customer_city'))} AS city,
                {_strip('upper(customer_state)')} AS state
         FROM shop_customers),
prod AS (SELECT p.product_id,
                {_strip(_title("replace(coalesce(t.product_category_name_english, 'unknown'), '_', ' ')"))} AS category
         FROM products p LEFT JOIN category_translation t
           ON p.product_category_name = t.product_category_name)
"""


MONTHLY_REVENUE_SQL = f"""
WITH {_ORDERS}
SELECT CAST(year(o.purchase_date) AS INTEGER) AS year, CAST(month(o.purchase_date) AS INTEGER) AS month,
       monthname(o.purchase_date) AS month_name,
       count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT o.customer_id) AS unique_customers,
       CAST(sum(i.price) AS DOUBLE) AS total_revenue,
       {_half_up('sum(i.price)', 'count(*)')} AS avg_order_value,
       CAST(sum(i.freight_value) AS DOUBLE) AS total_freight
FROM orders_d o JOIN items_p i ON i.order_id = o.order_id
WHERE o.purchase_date IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_ORDERS},
per AS (SELECT c.unique_customer_id, count(*) AS n FROM orders_d o JOIN cust c USING (customer_id) GROUP BY 1),
typed AS (SELECT CASE WHEN n = 1 THEN 'One-time buyer' WHEN n = 2 THEN 'Returning buyer' ELSE 'Loyal buyer' END AS customer_type FROM per),
cnt AS (SELECT customer_type, count(*) AS customer_count FROM typed GROUP BY 1)
SELECT customer_type, customer_count, {_pct('customer_count', '(SELECT sum(customer_count) FROM cnt)')} AS percentage
FROM cnt ORDER BY customer_count DESC
"""

RFM_METRICS_SQL = f"""
WITH {_ORDERS},
anchor AS (SELECT max(CAST({_ts('order_purchase_timestamp')} AS DATE)) AS a FROM shop_orders),
per AS (
  SELECT c.unique_customer_id, max(o.purchase_date) AS last_d, count(DISTINCT o.order_id) AS frequency,
         sum(i.price) AS revenue
  FROM orders_d o JOIN items_p i USING (order_id) JOIN cust c USING (customer_id)
  GROUP BY 1)
SELECT unique_customer_id, CAST(date_diff('day', last_d, (SELECT a FROM anchor)) AS INTEGER) AS recency_days,
       frequency, CAST(revenue AS DOUBLE) AS monetary
FROM per
"""

RFM_SEGMENTS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
s AS (
  SELECT *,
    CAST(ntile(4) OVER (ORDER BY recency_days DESC NULLS LAST, unique_customer_id) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS LAST, unique_customer_id) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS LAST, unique_customer_id) AS INTEGER) AS m_score
  FROM m)
SELECT unique_customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score + f_score + m_score AS total_rfm_score,
       CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champion'
            WHEN r_score + f_score + m_score >= 7 THEN 'Loyal'
            WHEN r_score + f_score + m_score >= 5 THEN 'At Risk'
            ELSE 'Lost' END AS rfm_segment
FROM s ORDER BY total_rfm_score DESC, unique_customer_id
"""

_CATEGORY_ITEMS = """
cat_items AS (
  SELECT p.category, o.order_id, o.customer_id, i.price, i.freight_value
  FROM items_p i JOIN orders_d o USING (order_id) JOIN prod p USING (product_id))
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {_ORDERS}, {_CATEGORY_ITEMS},
agg AS (
  SELECT category, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
         sum(price) AS rev, sum(freight_value) AS fr, count(*) AS n, count(freight_value) AS nf
  FROM cat_items GROUP BY 1)
SELECT category, total_orders, unique_customers, CAST(rev AS DOUBLE) AS total_revenue,
       {_half_up('rev', 'n')} AS avg_item_price, {_half_up('fr', 'nf')} AS avg_freight,
       {_pct('rev', '(SELECT sum(rev) FROM agg)')} AS revenue_share_pct
FROM agg ORDER BY total_revenue DESC, category LIMIT 20
"""

CATEGORY_EXPORT_SQL = f"""
WITH {_ORDERS}, {_CATEGORY_ITEMS}
SELECT category, count(DISTINCT order_id) AS total_orders, CAST(sum(price) AS DOUBLE) AS total_revenue,
       {_half_up('sum(price)', 'count(*)')} AS avg_price, {_half_up('sum(freight_value)', 'count(freight_value)')} AS avg_freight
FROM cat_items GROUP BY 1 ORDER BY total_revenue DESC, category
"""

_ORDER_TOTALS = """
tot AS (SELECT order_id, sum(price) AS revenue, sum(freight_value) AS freight, count(*) AS item_count
        FROM items_p GROUP BY 1),
oc AS (SELECT o.*, t.revenue, t.freight, t.item_count, c.unique_customer_id, c.city, c.state
       FROM orders_d o JOIN tot t USING (order_id) JOIN cust c USING (customer_id))
"""

ORDERS_MASTER_SQL = f"""
WITH {_ORDERS}, {_ORDER_TOTALS}
SELECT order_id, purchase_date, order_status, true AS is_delivered, unique_customer_id,
       city AS customer_city, state AS customer_state,
       CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
       monthname(purchase_date) AS month_name, CAST(quarter(purchase_date) AS INTEGER) AS quarter,
       dayname(purchase_date) AS weekday, isodow(purchase_date) >= 6 AS is_weekend,
       CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(freight AS DECIMAL(28,2)) AS freight,
       CAST(item_count AS BIGINT) AS item_count
FROM oc WHERE purchase_date IS NOT NULL
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {_ORDERS}, {_ORDER_TOTALS}
SELECT unique_customer_id, city, state, count(*) AS total_orders, CAST(sum(revenue) AS DOUBLE) AS total_spent,
       min(purchase_date) AS first_order_date, max(purchase_date) AS last_order_date,
       CASE WHEN count(*) = 1 THEN 'One-time' WHEN count(*) = 2 THEN 'Returning' ELSE 'Loyal' END AS customer_type
FROM oc GROUP BY unique_customer_id, city, state
"""

EXECUTIVE_KPIS_SQL = f"""
WITH {_ORDERS}, {_ORDER_TOTALS},
m AS (SELECT * FROM oc WHERE purchase_date IS NOT NULL),
p AS (SELECT unique_customer_id, count(*) AS n FROM m GROUP BY 1)
SELECT CAST(coalesce((SELECT sum(revenue) FROM m), 0) AS DOUBLE) AS total_revenue,
       (SELECT count(*) FROM m) AS total_orders,
       (SELECT count(*) FROM p) AS total_customers,
       {_pct('(SELECT count(*) FROM p WHERE n = 1)', '(SELECT count(*) FROM p)')} AS one_time_buyer_pct,
       {_half_up('(SELECT sum(revenue) FROM m)', '(SELECT count(*) FROM m)')} AS revenue_per_order
"""

REVENUE_BY_STATE_SQL = f"""
WITH {_ORDERS}, {_ORDER_TOTALS}
SELECT state AS customer_state, CAST(sum(revenue) AS DOUBLE) AS total_revenue, count(*) AS total_orders
FROM oc WHERE purchase_date IS NOT NULL GROUP BY 1
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {_ORDERS},
j AS (SELECT i.order_id, i.price, i.product_id, o.purchase_date,
             EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) AS has_c
      FROM items_p i JOIN orders_d o USING (order_id))
SELECT 'by_month' AS source, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS total_revenue, count(DISTINCT order_id) AS orders
FROM j WHERE purchase_date IS NOT NULL
UNION ALL
SELECT 'by_person', CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)), count(DISTINCT order_id) FROM j WHERE has_c
UNION ALL
SELECT 'by_category', CAST(coalesce(sum(j.price), 0) AS DECIMAL(28,2)), count(DISTINCT j.order_id)
FROM j JOIN prod p USING (product_id)
UNION ALL
SELECT 'by_order', CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)), count(DISTINCT order_id) FROM j WHERE has_c AND purchase_date IS NOT NULL
"""

_FIRST = """
po AS (SELECT o.*, c.unique_customer_id FROM orders_d o JOIN cust c USING (customer_id)),
fo AS (SELECT *, row_number() OVER (PARTITION BY unique_customer_id
                  ORDER BY purchase_date ASC NULLS LAST, purchase_ts ASC NULLS LAST, order_id) AS rn,
              count(*) OVER (PARTITION BY unique_customer_id) AS total_orders
       FROM po),
f AS (SELECT * FROM fo WHERE rn = 1)
"""

FIRST_ORDERS_SQL = f"""
WITH {_ORDERS}, {_FIRST}
SELECT unique_customer_id, order_id, purchase_date, total_orders FROM f
"""

ORDER_REVIEW_SCORES_SQL = """
WITH rv AS (SELECT order_id, avg(review_score) AS s FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1)
SELECT o.order_id, coalesce(rv.s, 3.0) AS review_score FROM shop_orders o LEFT JOIN rv USING (order_id)
"""

_FEATURES = f"""
{_FIRST},
sel AS (SELECT seller_id, {_strip('upper(seller_state)')} AS seller_state FROM sellers),
rv AS (SELECT order_id, avg(review_score) AS s FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1),
g AS (SELECT f.unique_customer_id, f.order_id, f.purchase_date, f.total_orders, p.category, s.seller_state,
             sum(i.price) AS tp, sum(i.freight_value) AS tf, count(*) AS ic,
             date_diff('day', f.purchase_ts, f.delivered_at) AS dd,
             date_diff('day', f.delivered_at, f.estimated_at) AS de
      FROM f JOIN items_p i USING (order_id) JOIN prod p USING (product_id) JOIN sel s USING (seller_id)
      GROUP BY f.unique_customer_id, f.order_id, f.purchase_date, f.total_orders, p.category, s.seller_state,
               f.purchase_ts, f.delivered_at, f.estimated_at),
feat AS (
  SELECT unique_customer_id, order_id, purchase_date, total_orders,
         CAST(CASE WHEN total_orders = 1 THEN 1 ELSE 0 END AS INTEGER) AS churned,
         CAST(tp AS DOUBLE) AS total_price, CAST(tf AS DOUBLE) AS total_freight, ic AS item_count,
         category, seller_state, CAST(dd AS INTEGER) AS delivery_days, CAST(de AS INTEGER) AS days_early_or_late,
         coalesce(rv.s, 3.0) AS review_score
  FROM g LEFT JOIN rv USING (order_id) WHERE dd >= 0)
"""

CHURN_FEATURES_SQL = f"""
WITH {_ORDERS}, {_FEATURES}
SELECT * FROM feat
"""

CHURN_RATE_SQL = f"""
WITH {_ORDERS}, {_FEATURES}
SELECT count(*) AS feature_rows, {_pct('sum(churned)', 'count(*)')} AS churn_rate_pct FROM feat
"""

CHURN_BREAKDOWN_SQL = f"""
WITH {_ORDERS}, {_FEATURES},
pp AS (SELECT unique_customer_id, max(churned) AS c FROM feat GROUP BY 1),
k AS (SELECT CASE WHEN c = 1 THEN 'Churned' ELSE 'Returned' END AS outcome, count(*) AS people FROM pp GROUP BY 1)
SELECT outcome, people, {_pct('people', '(SELECT sum(people) FROM k)')} AS percentage FROM k ORDER BY outcome
"""

LABEL_ENCODE_SQL = f"""
WITH {_ORDERS}, {_FEATURES},
e AS (SELECT unique_customer_id, coalesce(category, 'unknown') AS category,
             coalesce(seller_state, 'unknown') AS seller_state FROM feat)
SELECT unique_customer_id, category, seller_state,
       CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS category_encoded,
       CAST(dense_rank() OVER (ORDER BY seller_state) - 1 AS INTEGER) AS seller_state_encoded
FROM e
"""

# --- cleaning and the star schema -------------------------------------------

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_ts('order_approved_at')} AS order_approved_at,
       {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
       coalesce(order_status = 'delivered', false) AS is_delivered
FROM shop_orders
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id AS unique_customer_id, customer_zip_code_prefix AS zip_code,
       {_strip(_title('customer_city'))} AS city, {_strip('upper(customer_state)')} AS state
FROM shop_customers
"""

DIM_CUSTOMERS_SQL = CLEAN_CUSTOMERS_SQL

CLEAN_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, {_strip(_title('seller_city'))} AS seller_city,
       {_strip('upper(seller_state)')} AS seller_state
FROM sellers
"""

DIM_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix AS zip_code, {_strip(_title('seller_city'))} AS city,
       {_strip('upper(seller_state)')} AS state
FROM sellers
"""

_CATEGORY_LABEL = _strip(_title("replace(coalesce(t.product_category_name_english, 'unknown'), '_', ' ')"))

CLEAN_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_category_name, {_CATEGORY_LABEL} AS category_english,
       CAST(coalesce(product_name_lenght, 0) AS INTEGER) AS product_name_lenght,
       CAST(coalesce(product_description_lenght, 0) AS INTEGER) AS product_description_lenght,
       CAST(coalesce(product_photos_qty, 0) AS INTEGER) AS product_photos_qty,
       coalesce(product_weight_g, 0.0) AS product_weight_g, coalesce(product_length_cm, 0.0) AS product_length_cm,
       coalesce(product_height_cm, 0.0) AS product_height_cm, coalesce(product_width_cm, 0.0) AS product_width_cm
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

DIM_PRODUCTS_SQL = f"""
SELECT p.product_id, {_CATEGORY_LABEL} AS category_english,
       coalesce(product_weight_g, 0.0) AS weight_g, coalesce(product_length_cm, 0.0) AS length_cm,
       coalesce(product_height_cm, 0.0) AS height_cm, coalesce(product_width_cm, 0.0) AS width_cm
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, {_ts('shipping_limit_date')} AS shipping_limit_date,
       price, freight_value
FROM order_items WHERE price > 0
"""

FACT_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, seller_id, price, freight_value AS freight, order_item_id AS quantity
FROM order_items WHERE price > 0
"""

FACT_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, CAST({_ts('order_purchase_timestamp')} AS DATE) AS purchase_date,
       {_ts('order_purchase_timestamp')} AS purchase_timestamp,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
       coalesce(order_status = 'delivered', false) AS is_delivered
FROM shop_orders
"""

_BOUNDS = f"(SELECT min(CAST({_ts('order_purchase_timestamp')} AS DATE)) AS lo, max(CAST({_ts('order_purchase_timestamp')} AS DATE)) AS hi FROM shop_orders)"

DIM_DATE_SQL = f"""
WITH b AS {_BOUNDS},
days AS (SELECT CAST(d AS DATE) AS d FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d))
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, dayname(d) AS weekday, isodow(d) >= 6 AS is_weekend
FROM days
"""

PRIMARY_KEY_CHECK_SQL = f"""
WITH keys AS (
  SELECT 'dim_customers' AS table_name, customer_id AS k FROM shop_customers
  UNION ALL SELECT 'fact_orders', order_id FROM shop_orders
  UNION ALL SELECT 'dim_sellers', seller_id FROM sellers
  UNION ALL SELECT 'dim_date', CAST(date AS VARCHAR) FROM ({DIM_DATE_SQL})
  UNION ALL SELECT 'dim_products', p.product_id FROM products p
            LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
g AS (SELECT table_name, k, count(*) AS n FROM keys GROUP BY 1, 2)
SELECT table_name, k AS key_value, CASE WHEN k IS NULL THEN 'null' ELSE 'repeated' END AS problem, n AS occurrences
FROM g WHERE k IS NULL OR n > 1
"""

FOREIGN_KEY_CHECK_SQL = """
WITH ip AS (SELECT * FROM order_items WHERE price > 0)
SELECT 'orders.customer_id' AS relation, customer_id AS key_value, count(*) AS child_rows FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'items.order_id', order_id, count(*) FROM ip
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'items.product_id', product_id, count(*) FROM ip
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'items.seller_id', seller_id, count(*) FROM ip
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) GROUP BY 2
"""

LOAD_VERIFICATION_SQL = f"""
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'dim_products', count(*) FROM products p
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
UNION ALL SELECT 'dim_sellers', count(*) FROM sellers
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'fact_orders', count(*) FROM shop_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM order_items WHERE price > 0
"""

RAW_DATASET_LOAD_SQL = """
SELECT 'shop_customers' AS table_name, count(*) AS rows, 5 AS columns FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*), 8 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
UNION ALL SELECT 'products', count(*), 9 FROM products
UNION ALL SELECT 'sellers', count(*), 4 FROM sellers
UNION ALL SELECT 'category_translation', count(*), 2 FROM category_translation
UNION ALL SELECT 'order_reviews', count(*), 7 FROM order_reviews
UNION ALL SELECT 'order_payments', count(*), 5 FROM order_payments
UNION ALL SELECT 'geolocation', count(*), 5 FROM geolocation
"""


def _pct_even(part: str, whole: str) -> str:
    """part * 100 / whole rounded half to even to two places, in integers."""
    num = f"(CAST({part} AS HUGEINT) * 10000)"
    den = f"CAST({whole} AS HUGEINT)"
    q = f"({num} // {den})"
    r = f"({num} % {den})"
    return (
        f"(CASE WHEN {den} > 0 THEN CAST({q} + CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) "
        f"THEN 1 ELSE 0 END AS DOUBLE) / 100 END)"
    )


def _audit(table: str, cols: list[str], doubles: tuple[str, ...] = ()) -> str:
    nulls = " + ".join(
        f"CAST(({c} IS NULL OR isnan({c})) AS BIGINT)" if c in doubles else f"CAST({c} IS NULL AS BIGINT)"
        for c in cols
    )
    n = len(cols)
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows, {n} AS columns, CAST(coalesce(sum({nulls}), 0) AS BIGINT) AS nulls,
       {_pct_even(f"coalesce(sum({nulls}), 0)", f"count(*) * {n}")} AS null_pct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicates
FROM {table}"""


DATA_QUALITY_AUDIT_SQL = " UNION ALL ".join(
    [
        _audit("shop_customers", ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]),
        _audit("shop_orders", ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                               "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]),
        _audit("order_items", ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]),
        _audit("products", ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                            "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
               ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")),
        _audit("sellers", ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]),
        _audit("category_translation", ["product_category_name", "product_category_name_english"]),
        _audit("order_reviews", ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                                 "review_creation_date", "review_answer_timestamp"]),
        _audit("order_payments", ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]),
        _audit("geolocation", ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"],
               ("geolocation_lat", "geolocation_lng")),
    ]
)


def _signed_pct(cur: str, prev: str) -> str:
    """(cur - prev) * 100 / prev rounded half away from zero to two places."""
    change = f"(({cur}) - ({prev}))"
    return f"(sign({change}) * {_pct(f'abs({change})', prev)})"


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
p AS (SELECT a.*, CAST(b.total_revenue AS DECIMAL(28,2)) AS prev_rev, b.total_orders AS prev_orders
      FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1)
SELECT year, month, month_name, total_revenue, CAST(prev_rev AS DOUBLE) AS previous_revenue,
       {_signed_pct('CAST(total_revenue AS DECIMAL(28,2))', 'prev_rev')} AS revenue_growth_pct,
       total_orders, prev_orders AS previous_orders,
       {_signed_pct('total_orders', 'prev_orders')} AS orders_growth_pct
FROM p ORDER BY year, month
"""

_DAY = "CAST(date_trunc('month', purchase_date) AS DATE)"

COHORT_RETENTION_SQL = f"""
WITH {_ORDERS},
bought AS (
  SELECT DISTINCT customer_unique_id AS person, {_DAY} AS m
  FROM orders_d JOIN shop_customers USING (customer_id) WHERE purchase_date IS NOT NULL),
firsts AS (SELECT person, min(m) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
active AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_since,
         count(*) AS active_customers
  FROM bought JOIN firsts USING (person) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_size, active_customers,
       {_pct('active_customers', 'cohort_size')} AS retention_pct
FROM active JOIN sizes USING (cohort_month)
"""

_SELLER_STATE = _strip("upper(seller_state)")

DELIVERY_PERFORMANCE_SQL = f"""
WITH {_ORDERS},
counted AS (
  SELECT DISTINCT order_id, year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
         {_SELLER_STATE} AS seller_state,
         date_diff('day', purchase_date, delivered_at::DATE) AS days,
         delivered_at::DATE <= estimated_at::DATE AS on_time
  FROM orders_d JOIN items_p USING (order_id) JOIN sellers USING (seller_id)
  WHERE date_diff('day', purchase_date, delivered_at::DATE) >= 0)
SELECT year, month, seller_state, count(*) AS orders,
       {_half_up('sum(days)', 'count(*)')} AS avg_delivery_days,
       {_pct('count(*) FILTER (on_time)', 'count(on_time)')} AS on_time_pct
FROM counted GROUP BY year, month, seller_state
"""

SHIPPING_ROUTES_SQL = f"""
WITH {_ORDERS},
places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat,
         radians(avg(geolocation_lng)) AS lng
  FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1),
shipped AS (
  SELECT {_SELLER_STATE} AS seller_state, {_strip('upper(customer_state)')} AS customer_state,
         freight_value,
         sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng) AS cosine
  FROM orders_d JOIN items_p USING (order_id) JOIN sellers USING (seller_id)
  JOIN shop_customers USING (customer_id)
  LEFT JOIN places a ON a.zip = seller_zip_code_prefix
  LEFT JOIN places b ON b.zip = customer_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS items, count(cosine) AS located_items,
       round(avg(6371 * acos(CASE WHEN cosine > 1 THEN 1 ELSE cosine END)), 1) AS avg_distance_km,
       {_half_up('sum(freight_value)', 'count(freight_value)')} AS avg_freight
FROM shipped GROUP BY 1, 2
"""


REPEAT_PURCHASE_SURVIVAL_SQL = f"""
WITH {_ORDERS},
ranked AS (
  SELECT customer_unique_id AS person, purchase_date,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_date) AS place
  FROM orders_d JOIN shop_customers USING (customer_id) WHERE purchase_date IS NOT NULL),
followed AS (
  SELECT coalesce(b.purchase_date, (SELECT max(CAST({_ts('order_purchase_timestamp')} AS DATE)) FROM shop_orders))
         - a.purchase_date AS days, b.purchase_date IS NOT NULL AS again
  FROM ranked a LEFT JOIN ranked b ON b.person = a.person AND b.place = 2 WHERE a.place = 1),
steps AS (
  SELECT days, count(*) FILTER (again) AS bought_again,
         (SELECT count(*) FROM followed f WHERE f.days >= e.days) AS at_risk
  FROM followed e GROUP BY days HAVING count(*) FILTER (again) > 0)
SELECT CAST(days AS INTEGER) AS days, at_risk, bought_again,
       1 - (SELECT product(1 - s.bought_again / s.at_risk) FROM steps s WHERE s.days <= steps.days) AS repurchase_share
FROM steps
"""

SELLER_BACKLOG_SQL = f"""
WITH open_times AS (
  SELECT DISTINCT seller_id, order_id, {_ts('order_purchase_timestamp')} AS bought,
         {_ts('order_delivered_carrier_date')} AS handed,
         CAST({_ts('order_delivered_customer_date')} AS DATE) > CAST({_ts('order_estimated_delivery_date')} AS DATE) AS late
  FROM shop_orders JOIN order_items USING (order_id)
  WHERE order_status = 'delivered' AND price > 0 AND {_ts('order_purchase_timestamp')} IS NOT NULL)
SELECT a.seller_id, a.order_id, any_value(a.bought) AS purchase_timestamp, count(b.order_id) AS open_orders,
       any_value(a.late) AS late
FROM open_times a LEFT JOIN open_times b
  ON a.seller_id = b.seller_id AND a.order_id <> b.order_id AND b.bought <= a.bought AND a.bought < b.handed
GROUP BY 1, 2
"""

ADDRESS_HISTORY_SQL = f"""
WITH placed AS (
  SELECT customer_unique_id AS person, order_id, {_ts('order_purchase_timestamp')} AS ordered_at,
         {_strip(_title('customer_city'))} AS city, {_strip('upper(customer_state)')} AS state
  FROM shop_orders JOIN shop_customers USING (customer_id)
  WHERE {_ts('order_purchase_timestamp')} IS NOT NULL),
moves AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(city) OVER w IS DISTINCT FROM city
                   OR lag(state) OVER w IS DISTINCT FROM state THEN 1 ELSE 0 END AS moved
  FROM placed WINDOW w AS (PARTITION BY person ORDER BY ordered_at, order_id)),
numbered AS (SELECT *, sum(moved) OVER (PARTITION BY person ORDER BY ordered_at, order_id) AS period FROM moves),
periods AS (
  SELECT person, period, any_value(city) AS city, any_value(state) AS state, min(ordered_at) AS valid_from, count(*) AS orders
  FROM numbered GROUP BY person, period)
SELECT person AS unique_customer_id, CAST(period AS INTEGER) AS period, city, state, valid_from,
       lead(valid_from) OVER (PARTITION BY person ORDER BY period) AS valid_to, orders
FROM periods
"""


REVENUE_CUBE_SQL = f"""
WITH {_ORDERS}, {_CATEGORY_ITEMS},
cells AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, {_strip('upper(customer_state)')} AS customer_state,
         category, price, customer_unique_id AS person
  FROM cat_items JOIN (SELECT order_id, purchase_date FROM orders_d WHERE purchase_date IS NOT NULL) USING (order_id)
  JOIN shop_customers USING (customer_id))
SELECT CASE grouping(month, customer_state, category)
         WHEN 0 THEN 'month,customer_state,category' WHEN 1 THEN 'month,customer_state' WHEN 2 THEN 'month,category'
         WHEN 3 THEN 'month' WHEN 4 THEN 'customer_state,category' WHEN 5 THEN 'customer_state'
         WHEN 6 THEN 'category' ELSE 'total' END AS grouped_by,
       month, customer_state, category, count(*) AS items, CAST(sum(price) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT person) AS DOUBLE) AS approx_buyers
FROM cells GROUP BY CUBE (month, customer_state, category) HAVING count(*) > 0
"""

NEAREST_SELLERS_SQL = f"""
WITH {_ORDERS}, {_CATEGORY_ITEMS},
places AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1),
selling AS (
  SELECT DISTINCT i.seller_id, p.category FROM orders_d JOIN items_p i USING (order_id) JOIN prod p USING (product_id)),
pairs AS (
  SELECT a.zip, category, seller_id,
         pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2) AS h
  FROM (SELECT DISTINCT customer_zip_code_prefix AS zip FROM shop_customers) JOIN places a USING (zip),
       selling JOIN sellers USING (seller_id) JOIN places b ON b.zip = seller_zip_code_prefix),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zip, category ORDER BY h, seller_id) AS place FROM pairs)
SELECT zip AS zip_code, category, CAST(place AS INTEGER) AS seller_rank, seller_id,
       2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS distance_km
FROM ranked WHERE place <= 3
"""

COMPLAINT_WORDS_SQL = r"""
WITH used AS (
  SELECT review_score <= 2 AS poor, lower(review_comment_message) AS message FROM order_reviews
  WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL),
words AS (
  SELECT poor, unnest(list_distinct(regexp_extract_all(message, '[\p{L}\p{M}]+'))) AS word FROM used)
SELECT word, count(*) AS reviews, count(*) FILTER (poor) AS poor_reviews,
       count(*) FILTER (poor) / count(*) / nullif((SELECT avg(CAST(poor AS INTEGER)) FROM used), 0) AS lift
FROM words GROUP BY word
"""

SALES_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', {_ts('order_purchase_timestamp')}) AS hour_start, count(*) AS orders
FROM shop_orders WHERE {_ts('order_purchase_timestamp')} IS NOT NULL GROUP BY 1
"""
