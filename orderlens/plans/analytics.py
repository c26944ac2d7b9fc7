"""The four core analyses and their companions.

* ``monthly_revenue``: orders, customers, revenue, mean item price and
  freight per calendar month.
* ``customer_retention``: one-time, returning and loyal buyers.
* ``rfm_metrics`` / ``rfm_segments``: recency, frequency, monetary value
  and exact quartile scores per person.
* ``category_performance`` / ``category_table``: revenue by category.
* ``revenue_reconciliation``: the same revenue seen from four angles.
* Approximate variants for dashboards over very large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import mean_half_up, money, ratio_pct_half_up
from orderlens.operators.ranking import approximate_tiles, exact_tiles
from orderlens.plans.base import (
    delivered_order_totals,
    delivered_orders,
    latest_purchase_date,
    month_name,
    order_item_totals,
    person_lookup,
    priced_items,
    product_categories,
    sorted_small,
    with_persons,
)
from orderlens.session import cut_lineage


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per calendar month of delivered orders that have items and a purchase date.

    ``unique_customers`` counts the per-order customer id, and
    ``avg_order_value`` is the mean item price over item rows; both keep the
    established meaning of these report columns.
    """
    return revenue_by_month(
        delivered_order_totals(orders, items).where(F.col("purchase_date").isNotNull())
    )


def revenue_by_month(per_order: DataFrame) -> DataFrame:
    """The monthly revenue table of dated orders: customer_id, purchase_date and item totals."""
    monthly = (
        per_order.groupBy(
            F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month")
        ).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("revenue").alias("revenue"),
            F.sum("item_count").alias("items"),
            F.sum("freight").alias("freight"),
        )
    )
    return monthly.select(
        "year",
        "month",
        month_name().alias("month_name"),
        "total_orders",
        "unique_customers",
        money("revenue").alias("total_revenue"),
        mean_half_up("revenue", "items").alias("avg_order_value"),
        money("freight").alias("total_freight"),
    ).transform(lambda df: sorted_small(df, "year", "month"))


BUYER_TYPES = ("One-time buyer", "Returning buyer", "Loyal buyer")


def buyer_type(n_orders, labels: tuple[str, str, str] = BUYER_TYPES):
    """1 order -> first label, 2 -> second, 3 or more -> third."""
    return (
        F.when(n_orders == 1, labels[0]).when(n_orders == 2, labels[1]).otherwise(labels[2])
    )


def delivered_orders_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of delivered order rows per person (items not needed)."""
    return (
        with_persons(delivered_orders(orders), customers)
        .groupBy("unique_customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def share_of_total(df: DataFrame, part: str, name: str) -> DataFrame:
    """Add ``name``: ``part`` * 100 over the column total, half up to two places.

    Only for small, already aggregated frames (a handful of rows): the total
    is a window over the whole frame.
    """
    with_total = df.withColumn("_total", F.sum(part).over(Window.partitionBy()))
    return with_total.withColumn(name, ratio_pct_half_up(F.col(part), F.col("_total"))).drop("_total")


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count and share of one-time, returning and loyal buyers."""
    return buyer_type_shares(delivered_orders_per_person(orders, customers))


def buyer_type_shares(per_person: DataFrame) -> DataFrame:
    """Count and share of every buyer type, from the number of ``orders`` per person."""
    counts = per_person.groupBy(buyer_type(F.col("orders")).alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    return sorted_small(
        share_of_total(counts, "customer_count", "percentage"),
        F.desc("customer_count"),
        "customer_type",
    )


def rfm_metrics(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (revenue) per person.

    Recency runs up to the latest purchase date of any order of any status.
    That anchor is a scalar subquery: Spark computes it once and inlines the
    value, with no join against the person rows.
    """
    anchor = latest_purchase_date(orders).scalar()
    per_order = with_persons(delivered_order_totals(orders, items), customers)
    per_person = per_order.groupBy("unique_customer_id").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("revenue"),
    )
    return per_person.select(
        "unique_customer_id",
        F.datediff(anchor, F.col("last_purchase")).alias("recency_days"),
        "frequency",
        money("revenue").alias("monetary"),
    )


RFM_SEGMENTS = ((10, "Champion"), (7, "Loyal"), (5, "At Risk"), (3, "Lost"))

# The three scoring orders: (value column, descending?).  Ties are broken by
# the person id ascending, so 4 is always the best score.
RFM_ORDERINGS = {
    "r_score": ("recency_days", True),
    "f_score": ("frequency", False),
    "m_score": ("monetary", False),
}


def rfm_segment(total):
    """Segment label of a total score: 10-12 Champion, 7-9 Loyal, 5-6 At Risk, 3-4 Lost."""
    expr = None
    for low, label in RFM_SEGMENTS:
        expr = F.when(total >= low, label) if expr is None else expr.when(total >= low, label)
    return expr


def _with_segments(scored: DataFrame) -> DataFrame:
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select(
        "unique_customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("r_score").cast("int"),
        F.col("f_score").cast("int"),
        F.col("m_score").cast("int"),
        total.cast("int").alias("total_rfm_score"),
        rfm_segment(total).alias("rfm_segment"),
    )


def rfm_segments(
    orders: DataFrame, customers: DataFrame, items: DataFrame, tiles: int = 4
) -> DataFrame:
    """Exact quartile scores per person, their total and the segment label.

    Each score is an exact ``ntile`` over all people, computed with a
    distributed global rank (range partitioning) rather than a
    single-partition window.
    """
    scored = cut_lineage(rfm_metrics(orders, customers, items))
    for score, (value, descending) in RFM_ORDERINGS.items():
        scored = exact_tiles(
            scored, value, "unique_customer_id", score, tiles=tiles, descending=descending
        )
    return _with_segments(scored)


def approx_rfm_segments(
    orders: DataFrame, customers: DataFrame, items: DataFrame, tiles: int = 4
) -> DataFrame:
    """RFM scores from approximate quartile cuts, without a global sort of all people.

    Every person counts towards the cuts; a score can differ from the exact
    one only near a quartile boundary.
    """
    scored = cut_lineage(rfm_metrics(orders, customers, items))
    for score, (value, descending) in RFM_ORDERINGS.items():
        scored = approximate_tiles(
            scored, value, "unique_customer_id", score, tiles=tiles, descending=descending
        )
    return _with_segments(scored)


def category_items(
    orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Priced items of delivered orders with the product's category label.

    An item matches once per translation row of its category, so a repeated
    translation key counts it more than once, as the product dimension does.
    Products are joined first and orders last, so the rows come out
    hash-partitioned by ``order_id``: the (category, order) aggregation that
    follows needs no further shuffle.
    """
    d = delivered_orders(orders).select("order_id", "customer_id")
    cats = product_categories(products, translations)
    return (
        priced_items(items)
        .join(cats, "product_id")
        .join(d, "order_id")
        .select(F.col("category_english").alias("category"), "order_id", "customer_id", "price", "freight")
    )


def _category_order_grain(cat_items: DataFrame) -> DataFrame:
    """One row per (category, order): makes 'distinct orders' a plain count.

    ``freights`` counts items with a known freight, the divisor of mean
    freight (a missing freight value is skipped, as SQL ``AVG`` does).
    """
    return cat_items.groupBy("category", "order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.sum("price").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.count(F.lit(1)).alias("items"),
        F.count("freight").alias("freights"),
    )


def category_totals(
    orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """One row per category with delivered orders: exact counts and sums, from which its reports are made."""
    if "categories" in orders.columns:  # joined_orders
        per_order = delivered_orders(orders).select("customer_id", F.inline("categories")).where("category is not null")
    else:
        per_order = _category_order_grain(category_items(orders, items, products, translations))
    return per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.sum("items").alias("items"),
        F.sum("freights").alias("freights"),
    )


def category_table(
    orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Every category with delivered orders: orders, revenue, mean price and freight."""
    agg = category_totals(orders, items, products, translations)
    return agg.select(
        "category",
        "total_orders",
        money("revenue").alias("total_revenue"),
        mean_half_up("revenue", "items").alias("avg_price"),
        mean_half_up("freight", "freights").alias("avg_freight"),
    ).transform(lambda df: sorted_small(df, F.desc("total_revenue"), "category"))


def category_performance(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame | None = None,
    top_n: int = 20,
) -> DataFrame:
    """Top categories by delivered revenue with their share of all revenue.

    The share is taken over all categories before the cut; ties in revenue
    go to the alphabetically first category.
    """
    agg = category_totals(orders, items, products, translations)
    agg = agg.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
    return (
        agg.select(
            "category",
            "total_orders",
            "unique_customers",
            money("revenue").alias("total_revenue"),
            mean_half_up("revenue", "items").alias("avg_item_price"),
            mean_half_up("freight", "freights").alias("avg_freight"),
            ratio_pct_half_up(F.col("revenue"), F.col("_total")).alias("revenue_share_pct"),
        )
        .orderBy(F.desc("total_revenue"), "category")
        .limit(top_n)
    )


def revenue_reconciliation(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
) -> DataFrame:
    """Delivered revenue and order count seen by month, person, category and order.

    All four agree when every delivered order has a parseable date, a
    customer row and a uniquely translated product.  The month, person and
    order views come from one pass over order-grain totals.
    """
    per_order = delivered_orders(orders).join(order_item_totals(items), "order_id")
    with_person = per_order.join(
        person_lookup(customers).select("customer_id", F.lit(True).alias("has_customer")),
        "customer_id",
        "left",
    )
    dated = F.col("purchase_date").isNotNull()
    has_c = F.col("has_customer").isNotNull()
    sums = with_person.agg(
        F.sum(F.when(dated, F.col("revenue"))).alias("m_rev"),
        F.count(F.when(dated, 1)).alias("m_n"),
        F.sum(F.when(has_c, F.col("revenue"))).alias("p_rev"),
        F.count(F.when(has_c, 1)).alias("p_n"),
        F.sum(F.when(dated & has_c, F.col("revenue"))).alias("o_rev"),
        F.count(F.when(dated & has_c, 1)).alias("o_n"),
    )
    three = sums.select(
        F.explode(
            F.array(
                F.struct(F.lit("by_month").alias("source"), F.col("m_rev").alias("r"), F.col("m_n").alias("n")),
                F.struct(F.lit("by_person").alias("source"), F.col("p_rev").alias("r"), F.col("p_n").alias("n")),
                F.struct(F.lit("by_order").alias("source"), F.col("o_rev").alias("r"), F.col("o_n").alias("n")),
            )
        ).alias("s")
    ).select("s.source", F.col("s.r").alias("total_revenue"), F.col("s.n").alias("orders"))
    cat = category_items(orders, items, products, translations).agg(
        F.lit("by_category").alias("source"),
        F.sum("price").alias("total_revenue"),
        F.countDistinct("order_id").alias("orders"),
    )
    out = three.unionByName(cat)
    return out.select(
        "source",
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        F.col("orders").cast("bigint"),
    )


def _monthly_buyer_rows(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """(year, month, person) of every delivered, dated order that has items."""
    return (
        delivered_order_totals(orders, items)
        .where(F.col("purchase_date").isNotNull())
        .join(person_lookup(customers), "customer_id")
        .select(
            F.year("purchase_date").alias("year"),
            F.month("purchase_date").alias("month"),
            "unique_customer_id",
        )
    )


def approx_monthly_buyers(
    orders: DataFrame, customers: DataFrame, items: DataFrame, lg_nominal_entries: int = 14
) -> DataFrame:
    """Approximate distinct buyers per month from theta sketches.

    A sketch keeps every distinct person up to 2**``lg_nominal_entries``, so
    months with fewer buyers are exact; above that the relative standard error
    is about 0.8%.  Sketches are merged in two steps, so that no task receives
    one from every other task, and no (month, person) pairs are shuffled.
    """
    return (
        _monthly_buyer_rows(orders, customers, items)
        .withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(64)))
        .groupBy("year", "month", "_part")
        .agg(F.theta_sketch_agg("unique_customer_id", lg_nominal_entries).alias("buyers"))
        .groupBy("year", "month")
        .agg(F.theta_union_agg("buyers", lg_nominal_entries).alias("buyers"))
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            F.theta_sketch_estimate("buyers").cast("double").alias("approx_buyers"),
        )
        .transform(lambda df: sorted_small(df, "year", "month"))
    )


def category_price_quantiles(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median and 90th percentile of item price per category.

    ``percentile_approx`` keeps a mergeable quantile summary per category,
    so a category holding a large share of all items is summarised map-side
    instead of being sent whole to one task.
    """
    cat = category_items(orders, items, products, translations)
    q = cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "category",
        "items",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    ).transform(lambda df: sorted_small(df, "category"))


def monthly_revenue_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Month-over-month change of delivered revenue and orders.

    Each month is compared with the previous calendar month.  A month with
    no delivered revenue before it (the first month, or one after a gap)
    has null growth.  Percentages are rounded half away from zero to two
    places.  The monthly table has one row per month, so the look-back
    window runs over that small table only.
    """
    monthly = monthly_revenue(orders, items)
    index = F.col("year") * 12 + F.col("month") - 1
    w = Window.orderBy("_idx")
    prior = monthly.withColumn("_idx", index).select(
        "year",
        "month",
        "month_name",
        F.col("total_revenue").cast("decimal(28,2)").alias("_rev"),
        "total_orders",
        F.when(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lag("total_revenue").over(w))
        .cast("decimal(28,2)")
        .alias("_prev_rev"),
        F.when(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lag("total_orders").over(w)).alias(
            "previous_orders"
        ),
    )

    def growth(cur, prev):
        change = cur - prev
        return F.signum(change) * ratio_pct_half_up(F.abs(change), prev)

    return prior.select(
        "year",
        "month",
        "month_name",
        money("_rev").alias("total_revenue"),
        money("_prev_rev").alias("previous_revenue"),
        growth(F.col("_rev"), F.col("_prev_rev")).alias("revenue_growth_pct"),
        "total_orders",
        "previous_orders",
        growth(F.col("total_orders"), F.col("previous_orders")).alias("orders_growth_pct"),
    ).transform(lambda df: sorted_small(df, "year", "month"))
