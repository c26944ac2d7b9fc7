"""Near copies by a Jaccard join of word n-gram sets, as a blocked sparse matrix product.

The corpus is a sparse matrix of documents by n-grams; the product with its
transpose counts shared n-grams.  Only entries that can reach the threshold
are computed:

* Documents with the same set become one row.
* A pair above the threshold shares one of the first few n-grams of both, in
  any common order (the number follows from the set's size).  The order puts
  frequent n-grams last, so passages found everywhere link nothing.  How
  frequent an n-gram is comes from a table of hashed counters over the whole
  corpus; collisions cost time, never results.
* The documents that share such an n-gram form a bucket.  Buckets with the
  same members count once.  Pairs of small buckets are counted one by one,
  after a bound has removed most of those that fall short: the numbers of
  n-grams per hash slot differ by at most what the sets differ by.
  Large buckets are cut into blocks of rows, and a block product accumulates
  the overlap counts of all pairs of two blocks, column chunk by column
  chunk; only a spanning forest of its links leaves the task.

Links are joined to components; no pair is lost and none is sampled.

Defined cases: texts without words have no n-grams and stay alone; shorter
texts have their word sequence as one n-gram; repeated rows share a
component; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.text import keep_rows, split_by_ids, without_rows
from orderlens.llm.words import shingle_sets
from orderlens.session import cut_lineage

COUNTER_BITS = 18  # hashed counters that tell frequent n-grams apart: 2 MB
PROFILE_SLOTS = 256
SMALL_BUCKET = 128
BLOCK_ROWS = 512
COLUMN_CHUNK = 4096


def _gram_counters(docs: DataFrame, width: int) -> np.ndarray:
    """How many document sets hold an n-gram of each hash slot, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for grams in shingle_sets(batch.column("text"), width):
                slots = grams >> np.uint64(64 - COUNTER_BITS)
                np.add.at(counters, slots, 1)
        used = np.flatnonzero(counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counters[used])], ["slot", "n"]
        )

    sums = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").sum("n")
    rows = sums.toPandas()  # at most 2**COUNTER_BITS rows
    counters = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counters[rows["slot"].to_numpy(dtype=np.int64)] = rows["sum(n)"].to_numpy(dtype=np.int64)
    return counters


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and the n-grams to look for partners by."""
    counters = _gram_counters(docs, width)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, firsts, profiles = [], [], [], []
            for grams in shingle_sets(batch.column("text"), width):
                n = len(grams)
                sizes.append(n)
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if n else None)
                slots = (grams & np.uint64(PROFILE_SLOTS - 1)).astype(np.int64)
                profile = np.bincount(slots, minlength=PROFILE_SLOTS)
                profiles.append(np.minimum(profile, 255).astype(np.uint8).tobytes())
                order = np.lexsort((grams, counters[grams >> np.uint64(64 - COUNTER_BITS)]))
                firsts.append(grams[order[: n - (percent * n + 99) // 100 + 1]].view(np.int64))
            ends = np.cumsum([0, *map(len, firsts)])
            values = np.concatenate([np.zeros(0, np.int64), *firsts])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    lists,
                    pa.array(profiles, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "firsts", "profile"],
            )

    schema = "doc_id long, n_shingles long, set_key binary, firsts array<long>, profile binary"
    return cut_lineage(docs.select("doc_id", "text").mapInArrow(sign, schema))


def _gram_sets(docs: DataFrame, width: int) -> DataFrame:
    """id and its whole n-gram set."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.view(np.int64) for grams in shingle_sets(batch.column("text"), width)]
            ends = np.cumsum([0, *map(len, sets)])
            values = np.concatenate([np.zeros(0, np.int64), *sets])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                ],
                ["id", "grams"],
            )

    return docs.select("doc_id", "text").mapInArrow(collect, "id long, grams array<long>")


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared n-grams of every pair of a left and a right set, added up over chunks of columns."""
    sizes = [len(s) for s in (*left, *right)]
    _, column, holders = np.unique(
        np.concatenate([*left, *right]), return_inverse=True, return_counts=True
    )
    row = np.repeat(np.arange(len(sizes)), sizes)
    useful = holders[column] > 1
    _, column = np.unique(column[useful], return_inverse=True)
    row = row[useful]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    n_columns = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, n_columns, COLUMN_CHUNK):
        a, b = np.searchsorted(column, [first, first + COLUMN_CHUNK])
        chunk = np.zeros((len(sizes), COLUMN_CHUNK), dtype=np.float32)
        chunk[row[a:b], column[a:b] - first] = 1
        counts += chunk[: len(left)] @ chunk[len(left) :].T
    return counts


def _possible(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose sets can reach the threshold, judged by their n-grams per hash slot."""
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8)
                .reshape(-1, PROFILE_SLOTS)
                .astype(np.int32)
                for c in ("profile_a", "profile_b")
            )
            both = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            apart = np.abs(a - b).sum(1)  # at most the size of the symmetric difference
            fits = (100 + percent) * apart <= (100 - percent) * both
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return check


def _block_links(percent: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        """A spanning forest of the links between the two row blocks of one block product."""
        block = block.drop_duplicates(["id", "side"])
        sides = [block[block["side"] == s] for s in (0, 1)]
        if not len(sides[1]):
            sides[1] = sides[0]
        if not len(sides[0]):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids = [s["id"].to_numpy() for s in sides]
        sets = [list(s["grams"]) for s in sides]
        sizes = [np.array([len(g) for g in s]) for s in sets]
        shared = overlap_counts(*sets)
        union = sizes[0][:, None] + sizes[1][None, :] - shared
        linked = 100 * shared >= percent * union
        labels = [ids[0].copy(), ids[1].copy()]
        top = np.iinfo(np.int64).max
        while True:  # every row takes the smallest label among the rows it links with
            new_left = np.minimum(labels[0], np.where(linked, labels[1][None, :], top).min(1))
            new_right = np.minimum(labels[1], np.where(linked, new_left[:, None], top).min(0))
            if (new_left == labels[0]).all() and (new_right == labels[1]).all():
                break
            labels = [new_left, new_right]
        out = pd.DataFrame({"a": np.concatenate(ids), "b": np.concatenate(labels)})
        return out[out["a"] != out["b"]].drop_duplicates()

    return links


def _alike_in_size(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def ngram_links(docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all `rows` (id, n, firsts, profile) whose sets reach the threshold."""
    # Dealt by n-gram once, for the counts and for the join with them.
    entries = rows.select("id", F.explode("firsts").alias("gram")).repartition("gram")
    buckets = entries.groupBy("gram").agg(
        F.count(F.lit(1)).alias("members"),
        F.bit_xor(F.xxhash64("id")).alias("ids1"),
        F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("ids2"),
    )
    # Near copies share many n-grams; buckets with the same members need one look.
    chosen = (
        buckets.where("members > 1")
        .groupBy("members", "ids1", "ids2")
        .agg(F.min("gram").alias("bucket"))
        .select("bucket", "members")
    )
    members = cut_lineage(
        entries.join(chosen, F.col("gram") == F.col("bucket"))
        .select("bucket", "members", "id")
        .join(rows.select("id", "n"), "id")
    )
    small = members.where(F.col("members") <= SMALL_BUCKET)
    other = small.select(
        F.col("bucket").alias("bucket2"), F.col("id").alias("b"), F.col("n").alias("n2")
    )
    met = (
        small.join(
            other,
            (F.col("bucket") == F.col("bucket2"))
            & (F.col("id") < F.col("b"))
            & _alike_in_size(F.col("n"), F.col("n2"), percent),
        )
        .select(F.col("id").alias("a"), "b")
        .distinct()
    )
    profiles = rows.select("id", "n", "profile")
    pairs = cut_lineage(
        met.join(profiles.toDF("a", "n_a", "profile_a"), "a")
        .join(profiles.toDF("b", "n_b", "profile_b"), "b")
        .mapInArrow(_possible(percent), "a long, b long")
        .select("a", "b")
    )
    large = members.where(F.col("members") > SMALL_BUCKET)
    needed = (
        pairs.select(F.explode(F.array("a", "b")).alias("id")).union(large.select("id")).distinct()
    )
    # Sets of a few other documents may come along; the joins below leave them out.
    sets = cut_lineage(_gram_sets(split_by_ids(docs, cut_lineage(needed))[0], width))

    first = pairs.join(sets.toDF("a", "grams_a"), "a")
    both = first.join(sets.toDF("b", "grams_b"), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    one_by_one = both.where(100 * shared >= percent * union).select("a", "b")

    n_blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), n_blocks).cast("int")
    blocks = large.withColumns({"own": own, "n_blocks": n_blocks}).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    product = blocks.select(
        "bucket",
        F.least("own", "with").alias("i"),
        F.greatest("own", "with").alias("j"),
        (F.col("own") > F.col("with")).cast("int").alias("side"),
        "id",
    ).join(sets, "id")
    in_blocks = product.groupBy("bucket", "i", "j").applyInPandas(
        _block_links(percent), "a long, b long"
    )
    return one_by_one.union(in_blocks)


def near_copies(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id.

    Two documents link when their sets of `width`-word n-grams share at least
    `percent` hundredths of their union.  A component's id is the smallest
    doc_id in it.  Ids must be unique.
    """
    signed = _signatures(docs, width, percent)
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    classes = cut_lineage(classes)
    rows = keep_rows(signed, classes.select("class_id")).select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "firsts", "profile"
    )
    components = connected_components(ngram_links(docs, rows, width, percent))
    class_of = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        F.col("set_key").alias("key"), F.coalesce("component", "class_id").alias("component")
    )
    return signed.join(class_of, F.col("set_key") == F.col("key"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """`docs` with the first document of every component, columns unchanged."""
    found = near_copies(docs, width, percent)
    return without_rows(docs, cut_lineage(found.where("component_id <> doc_id").select("doc_id")))
