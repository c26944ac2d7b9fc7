"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (a, b) to the smallest node it can reach: node, component.

    Two steps alternate until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  Each turn
    shortens all paths, so the number of turns grows with the logarithm of
    the longest.  Nodes without edges to others aren't returned.
    """
    stars = cut_lineage(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    state = None
    while True:
        both = stars.select("node", F.col("component").alias("near")).union(
            stars.select("component", F.col("node").alias("near"))
        )
        least = both.groupBy(F.col("node").alias("hub")).agg(F.min("near").alias("first"))
        larger = (
            both.join(least, F.col("node") == F.col("hub"))
            .where("near > node")
            .select(F.col("near").alias("node"), F.least("first", "node").alias("component"))
            .distinct()
        )
        least = larger.groupBy(F.col("node").alias("hub")).agg(F.min("component").alias("first"))
        smaller = larger.join(least, F.col("node") == F.col("hub")).select(
            F.explode(F.array("node", "component")).alias("node"), F.col("first").alias("component")
        )
        stars = cut_lineage(smaller.where("node <> component").distinct())
        now = stars.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))
        ).first()
        if now == state:
            return stars
        state = now
