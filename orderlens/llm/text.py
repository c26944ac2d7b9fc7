"""Text expressions shared by the corpus operators, in built-in Spark functions.

White space here is space, tab, line feed, vertical tab, form feed and
carriage return; a word is a maximal run of anything else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24  # of the bitmap of ids: 2 MB
SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE + "+")
    return F.filter(parts, lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE + "+")
    # Only the first and last part can be empty, where the text begins or ends with white space.
    blank_first = (F.element_at(parts, 1) == "").cast("int")
    blank_last = ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return (F.size(parts) - blank_first - blank_last).cast("long")


def without_space(text: Column) -> Column:
    """The text with every white-space character deleted; null becomes empty."""
    return reduce(
        lambda t, c: F.replace(t, F.lit(c), F.lit("")),
        " \t\n\x0b\f\r",
        F.coalesce(text, F.lit("")),
    )


def split_by_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """(`docs` whose id may occur in the first column of `ids`, `docs` whose id does not).

    The ids are hashed into a bitmap of fixed size that every task receives, so
    texts that a join with `ids` would not touch need not be shuffled for it.  A
    hash may be shared: the first part holds some other rows too, and a join
    must follow.  `ids` is read here and in that join, so it should be stored.
    """

    def slot(c):
        return F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1

    filter_rows = ids.groupBy(F.bitmap_bucket_number(slot(ids.columns[0])).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot(ids.columns[0]))).alias("__bits")
    )  # FILTER_BITS / 8 bytes at most
    marked = docs.withColumn("__slot", slot(id_col)).join(
        F.broadcast(filter_rows), F.bitmap_bucket_number("__slot") == F.col("__bucket"), "left"
    )
    place = F.bitmap_bit_position("__slot")
    byte = F.conv(F.hex(F.substring("__bits", F.call_function("div", place, F.lit(8)).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.call_function("shiftright", byte.cast("int"), F.pmod(place, F.lit(8)).cast("int")).bitwiseAND(F.lit(1))
    known = F.coalesce(bit == 1, F.lit(False))
    return marked.where(known).select(*docs.columns), marked.where(~known).select(*docs.columns)


def without_rows(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of `docs` whose id does not occur in the first column of `ids`; columns are unchanged.

    Meant for few ids: only the texts of rows that may go are shuffled.
    """
    maybe, others = split_by_ids(docs, ids, id_col)
    gone = ids.select(F.col(ids.columns[0]).alias("__gone_id"))
    return others.union(maybe.join(gone, F.col(id_col) == F.col("__gone_id"), "left_anti"))


def keep_rows(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of `docs` whose id occurs in the first column of `ids`; columns are unchanged."""
    kept = ids.select(F.col(ids.columns[0]).alias("__kept_id"))
    return docs.join(kept, F.col(id_col) == F.col("__kept_id"), "left_semi")
