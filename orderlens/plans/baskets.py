"""Which product categories the same people buy."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.analytics import category_items
from orderlens.plans.base import person_lookup
from orderlens.session import cut_lineage

LEAST_SHARE = "0.001"  # of all people, for a set of categories to be reported
LEAST_PEOPLE = 2


def people_categories(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """The distinct categories of everybody's delivered, priced items: unique_customer_id, categories."""
    return (
        category_items(orders, items, products, translations)
        .select("customer_id", "category")
        .distinct()
        .join(person_lookup(customers), "customer_id")
        .groupBy("unique_customer_id")
        .agg(F.collect_set("category").alias("categories"))
    )


def bought_together(people: DataFrame, least_share: str = LEAST_SHARE, least_people: int = LEAST_PEOPLE) -> DataFrame:
    """Rules "who buys the antecedent also buys the consequent" for all frequent sets of categories.

    ``people`` is the result of ``people_categories``.  A set of two or more
    categories is frequent if at least ``least_people`` people and the share
    ``least_share`` (a decimal, as text) of all people have all of it.  Support,
    confidence and lift are computed from exact counts; a lift above 1 means that
    the categories meet more often than chance would have it.

    Only people with several categories can hold a set, so the search for sets
    runs over them alone, and single categories are counted beside it.
    """
    people = cut_lineage(people.select("categories"))
    total = people.count()
    singles = people.select(F.explode("categories").alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("people")
    )
    several = people.where(F.size("categories") > 1)
    n_several = several.count()
    needed = max(least_people, -(-Fraction(least_share) * total // 1))
    if n_several < needed:
        return people.sparkSession.createDataFrame([], _RULES)
    growth = FPGrowth(itemsCol="categories", minSupport=float((needed - Fraction(1, 2)) / n_several))
    found = growth.fit(several).freqItemsets.where(F.size("items") > 1)
    sets = cut_lineage(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("people")))

    rules = sets.select("items", "people", F.explode("items").alias("consequent")).withColumn(
        "others", F.array_remove("items", F.col("consequent"))
    )
    known = sets.select(F.col("items").alias("others"), F.col("people").alias("others_people")).union(
        singles.select(F.array("category"), "people")
    )
    shares = singles.select(F.col("category").alias("consequent"), F.col("people").alias("consequent_people"))
    confidence = F.col("people") / F.col("others_people")
    return (
        rules.join(known, "others")
        .join(shares, "consequent")
        .select(
            F.array_join("others", " + ").alias("antecedent"),
            "consequent",
            "people",
            (F.col("people") / total).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("consequent_people") / total)).alias("lift"),
        )
    )


_RULES = "antecedent string, consequent string, people bigint, support double, confidence double, lift double"
