"""Exact search for the vectors with the largest inner products, by an impact-ordered index.

Vectors hold whole numbers.  The index lists, for each dimension and each range
of magnitudes (the impact, in powers of two), the vectors that have such a
component there, with its value.  A search adds up scores one impact range at a
time, largest first.  After each range, what is missing from a score is at most
the length of the query times the length of the vector's unread components.  A
query ends as soon as this bound proves which vectors can still be among its
best; only their scores are then computed in full.  Nothing else ends a search,
so results are exact.

Vectors are dealt into parts by a hash of their id and the index is built once
per part.  Queries are dealt into groups, and every group meets every part in a
task of its own, which returns the best of that part; the best of all parts follow
from these.  The size of a task does not depend on the number of vectors.

Defined cases: vectors that are null or hold a null, NaN or infinite component
take no part, as queries or otherwise; missing components of shorter vectors
count as 0; ties go to the smaller id; an id given to several rows takes its
smallest vector; an empty table gives an empty result; further columns are
ignored.  Inner products beyond 64 bits raise an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import new_work_path

PART_VECTORS = 8192
GROUP_QUERIES = 4096
QUERIES_AT_ONCE = 256  # bounds the memory of a task
_INDEX = "part int, impact int, ids array<long>, unread array<double>, starts array<int>, members array<int>, values array<long>"
_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and its vector with every component x as floor(scale * x)."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(numbers).alias("vector"))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with 0."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def build_part(part: pa.Table) -> pa.Table:
    """The index of one part: a row per impact range, with its postings by dimension."""
    ids, vectors = part["vec_id"].to_numpy(), _matrix(part["vector"])
    size = np.abs(vectors.astype(np.float64))
    impact = np.frexp(size)[1]  # 0 for 0, k for magnitudes from 2**(k-1) to below 2**k
    rows = []
    levels = sorted(set(impact[impact > 0].tolist()), reverse=True) or [0]
    for level in levels:
        dimension, member = np.nonzero((impact == level).T)
        below = np.where(impact < level, size, 0)
        rows.append(
            {
                "part": part["part"][0].as_py(),
                "impact": level,
                "ids": ids,
                "unread": np.sqrt((below**2).sum(1)),
                "starts": np.searchsorted(dimension, np.arange(vectors.shape[1] + 1)).astype(np.int32),
                "members": member.astype(np.int32),
                "values": vectors[member, dimension],
            }
        )
    return pa.table({name: [r[name] for r in rows] for name in rows[0]}).cast(
        pa.schema(
            [
                ("part", pa.int32()),
                ("impact", pa.int32()),
                ("ids", pa.list_(pa.int64())),
                ("unread", pa.list_(pa.float64())),
                ("starts", pa.list_(pa.int32())),
                ("members", pa.list_(pa.int32())),
                ("values", pa.list_(pa.int64())),
            ]
        )
    )


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, as 64-bit whole numbers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if largest * queries.shape[1] >= 2**63:
        raise OverflowError("inner products of these vectors exceed 64 bits")
    return np.einsum("ij,ij->i", queries, vectors)


def read_segments(index: list[dict]) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """(vectors, their lengths, [(postings, length of what is unread)] by falling impact) of one part."""
    shape = len(index[0]["ids"]), len(index[0]["starts"]) - 1
    segments = []
    for row in sorted(index, key=lambda r: -r["impact"]):
        postings = np.zeros(shape, dtype=np.int64)
        postings[row["members"], np.repeat(np.arange(shape[1]), np.diff(row["starts"]))] = row["values"]
        segments.append((postings, row["unread"]))
    vectors = np.sum([s[0] for s in segments], axis=0)
    return vectors, np.sqrt((vectors**2.0).sum(1)), [(p.astype(np.float64), unread) for p, unread in segments]


def possible_members(
    lengths: np.ndarray, segments: list[tuple], queries: np.ndarray, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that hold each query's `k` best vectors for certain.

    `own` is the place of the query's own vector in the part, or -1.
    """
    weights = queries.astype(np.float64)
    size = np.sqrt((weights**2).sum(1))
    scores = np.zeros((len(queries), len(lengths)))
    is_own = np.flatnonzero(own >= 0)
    scores[is_own, own[is_own]] = -np.inf
    waiting = np.arange(len(queries))
    found = []
    for number, (postings, unread) in enumerate(segments):
        scores += weights[waiting] @ postings.T
        # The second term allows for the rounding of floating-point sums.
        missing = size[waiting][:, None] * (unread + 1e-9 * lengths)
        possible = scores > -np.inf
        if len(lengths) > k:
            least = np.partition(scores - missing, -k, axis=1)[:, -k]
            possible &= scores + missing >= least[:, None]
        done = (possible.sum(1) <= 4 * k) | (number == len(segments) - 1)
        row, member = np.nonzero(possible & done[:, None])
        found.append((waiting[row], member))
        waiting, scores = waiting[~done], scores[~done]
        if not len(waiting):
            break
    row, member = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, member


def _best_of_part(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([(n, pa.int64()) for n in ("query_id", "vec_id", "score")])
        if not len(index) or not len(queries):
            return schema.empty_table()
        columns = ("ids", "unread", "starts", "members", "values")
        rows = [
            {"impact": index["impact"][r].as_py()} | {c: index[c][r].values.to_numpy() for c in columns}
            for r in range(len(index))
        ]
        ids = rows[0]["ids"]
        vectors, lengths, segments = read_segments(rows)
        query_ids, numbers = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
        width = min(vectors.shape[1], numbers.shape[1])  # what only one side has counts as 0
        vectors, numbers = vectors[:, :width], numbers[:, :width]
        segments = [(postings[:, :width], unread) for postings, unread in segments]
        own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        own = np.where(ids[own] == query_ids, own, -1)
        out = []
        for first in range(0, len(query_ids), QUERIES_AT_ONCE):
            some = slice(first, first + QUERIES_AT_ONCE)
            row, member = possible_members(lengths, segments, numbers[some], own[some], k)
            score = _exact(numbers[some][row], vectors[member])
            order = np.lexsort((ids[member], -score, row))
            row, member, score = row[order], member[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append(pa.table([query_ids[some][row[best]], ids[member[best]], score[best]], schema=schema))
        return pa.concat_tables(out)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The `k` highest inner products of every query with all other vectors.

    `is_query` is a condition on vec_id.  Columns: query_id, rank (from 1),
    vec_id, score.
    """
    spark = vectors.sparkSession
    path = new_work_path(spark, "vectors")
    whole_numbers(vectors, scale).write.parquet(path)
    numbers = spark.read.schema("vec_id long, vector array<long>").parquet(path)
    size = numbers.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("queries")).first()
    n_parts = -(-size["n"] // PART_VECTORS) or 1
    n_groups = -(-size["queries"] // GROUP_QUERIES) or 1

    index_path = new_work_path(spark, "impact-index")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int")
    (
        numbers.withColumn("part", part)
        .groupBy("part")
        .applyInArrow(lambda t: build_part(t.sort_by("vec_id")), _INDEX)
        .write.parquet(index_path)
    )
    index = spark.read.schema(_INDEX).parquet(index_path)
    group = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(n_groups)).cast("int")
    queries = numbers.where(is_query).withColumn("group", group)
    found = (
        index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        .groupBy("part", "group")
        .cogroup(
            queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))).groupBy("part", "group")
        )
        .applyInArrow(_best_of_part(k), _FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "vec_id", "score")
    )
