"""What people write when they are unhappy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOR_SCORE = 2  # and below


def complaint_words(reviews: DataFrame) -> DataFrame:
    """How often each word occurs in poor reviews compared with all reviews.

    A word is a run of letters and combining marks in lower case.  It counts once
    per review.  A lift above 1 marks words of poor reviews; it is null when no
    review is poor.
    """
    used = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    poor = (F.col("review_score") <= POOR_SCORE).cast("long")
    share = used.agg((F.sum(poor) / F.count(F.lit(1))).alias("share")).scalar()
    found = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    words = used.select(poor.alias("poor"), F.explode(F.array_distinct(found)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("poor").alias("poor_reviews"))
    return counts.select(
        "word",
        "reviews",
        "poor_reviews",
        F.try_divide(F.col("poor_reviews") / F.col("reviews"), share).alias("lift"),
    )
