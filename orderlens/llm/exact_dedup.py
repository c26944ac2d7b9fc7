"""Exact duplicates of texts, white space aside, found through an extendible-hash index.

Texts are hashed to 64 bits.  A directory maps the leading bits of a hash to a
bucket; it doubles until no bucket is overfull, and slots that need not be told
apart share one.  It is grown from the hashes alone, before any text moves.

The index is then filled bucket by bucket.  A hash that occurs once belongs to a
text without copies.  Texts whose hash occurs again are compared within their
bucket, byte by byte: different texts of one hash are chained there, each an
entry of its own.  Every document is looked up in the stored index.

Copies are combined on each executor before anything is shuffled, and texts that
hold a large share of the corpus are looked up by broadcast, so a text that makes
up a third of it is no burden for one task.

Defined cases: null texts count as empty and equal to blank ones; very long texts
are compared whole; repeated rows are copies of each other; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import split_by_ids, without_rows, without_space
from orderlens.session import cut_lineage, new_work_path

BUCKET_ENTRIES = 20_000
BROADCAST_SLOTS = 1 << 20  # a larger directory is joined by shuffle
FREQUENT_TEXTS = 1000  # a text with more than this fraction of all rows is frequent
_INDEX = "bucket long, text_hash long, text_sha256 string, n_chars int, first_id long, copies long"


def _slot(bits: int) -> Column:
    """The leading bits of a row's hash."""
    return F.shiftrightunsigned("text_hash", 64 - bits)


def grow_directory(hashes: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """(slot and bucket of every slot in use, number of leading bits that name a slot).

    `hashes` holds each text_hash once.  The directory starts with as many slots
    as full buckets would need.  A bucket is named by its first slot and holds
    at most `capacity` hashes.
    """
    first = bits = max(1, (hashes.count() // capacity).bit_length())
    while True:
        slots = cut_lineage(hashes.groupBy(_slot(bits).alias("slot")).agg(F.count(F.lit(1)).alias("entries")))
        fullest = slots.agg(F.max("entries")).first()[0] or 0
        if fullest <= capacity or bits == 63:
            break
        bits += 1
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(bits)))).withColumn(
        "begin", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
    )
    fitting = (
        levels.groupBy("depth", "begin")
        .agg(F.sum("entries").alias("held"))
        .where((F.col("held") <= capacity) | (F.col("depth") == bits))
        .drop("held")
    )
    directory = (
        levels.join(fitting, ["depth", "begin"])
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "begin"))["begin"].alias("bucket"))
    )
    return cut_lineage(directory), bits


def text_hash(body: Column) -> Column:
    """The 64-bit hash that places a text in the index."""
    return F.xxhash64(body)


def _bodies(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        without_space(F.col("text")).alias("__body"),
    ).withColumn("text_hash", text_hash(F.col("__body")))


def text_keys(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, text_hash and text_sha256 of every row, stored."""
    return cut_lineage(
        _bodies(docs).select("doc_id", "n_chars", "text_hash", F.sha2("__body", 256).alias("text_sha256"))
    )


def build_index(docs: DataFrame, keys: DataFrame, path: str, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of `docs`, whose `text_keys` are `keys`, to `path` and return it as stored.

    Columns: bucket, text_hash, text_sha256, n_chars, first_id, copies; one row
    per distinct text and original length.  text_sha256 tells the texts of a
    chain apart and is null where the hash occurs once.  Each bucket lies in one file.
    """
    hashes = cut_lineage(
        keys.groupBy("text_hash").agg(
            F.max("n_chars").alias("n_chars"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
        )
    )
    directory, bits = grow_directory(hashes, capacity)
    if directory.count() <= BROADCAST_SLOTS:
        directory = F.broadcast(directory)

    def in_buckets(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slot", _slot(bits)).join(directory, "slot").drop("slot")

    repeated = hashes.where("copies > 1").select("text_hash")
    # Hashes that share a bit of the filter with a repeated one are compared too, which is harmless.
    compared, _ = split_by_ids(_bodies(docs), repeated, "text_hash")
    _, single = split_by_ids(hashes, repeated, "text_hash")
    chains = (
        in_buckets(compared)
        .groupBy("bucket", "text_hash", "__body", "n_chars")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("text_sha256", F.sha2("__body", 256))
    )
    names = ["bucket", "text_hash", "text_sha256", "n_chars", "first_id", "copies"]
    alone = in_buckets(single).withColumn("text_sha256", F.lit(None).cast("string"))
    (
        chains.select(*names)
        .union(alone.select(*names))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "text_hash")
        .write.parquet(path)
    )
    return docs.sparkSession.read.schema(_INDEX).parquet(path)


def exact_duplicates(
    docs: DataFrame, index_path: str | None = None, capacity: int = BUCKET_ENTRIES
) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the row with the most code points in its original text
    stays, then the one with the smallest id.
    """
    keys = text_keys(docs)
    index = build_index(docs, keys, index_path or new_work_path(docs.sparkSession, "text-index"), capacity)
    best = F.max(F.struct("n_chars", (-F.col("first_id")).alias("rank"), "first_id"))
    texts = cut_lineage(
        index.groupBy("bucket", F.col("text_hash").alias("__hash"), F.col("text_sha256").alias("__sha")).agg(
            best["first_id"].alias("keep_id"), F.sum("copies").alias("group_size")
        )
    )
    same = (F.col("text_hash") == F.col("__hash")) & (F.col("__sha").isNull() | (F.col("text_sha256") == F.col("__sha")))
    is_frequent = F.col("group_size") * FREQUENT_TEXTS > keys.count()
    frequent = F.broadcast(texts.where(is_frequent & (F.col("group_size") > 1)))  # fewer than FREQUENT_TEXTS rows
    others = texts.where(~(is_frequent & (F.col("group_size") > 1)))
    found = keys.join(frequent, same).union(keys.join(frequent, same, "left_anti").join(others, same))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, **settings) -> DataFrame:
    """`docs` with one row of each group of equal texts, columns unchanged.

    Rows may be repeated whole; different texts must have different ids.
    """
    rows_of_id = exact_duplicates(docs, **settings).groupBy("doc_id")
    found = cut_lineage(rows_of_id.agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept")))
    repeated = found.where("kept and rows > 1").select("doc_id")
    maybe, once = split_by_ids(without_rows(docs, found.where("not kept").select("doc_id")), repeated)
    return once.union(maybe.dropDuplicates(["doc_id"]))
