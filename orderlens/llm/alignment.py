"""How the tokens of two tokenizers line up, document by document and over the corpus.

Both tokenizers cut the same bytes: a space and the text.  Byte offsets where
tokens of both end cut a document into groups, and tokens of one group are
linked.  An id pair's count is the number of documents that hold it linked; it
shows which id of the second tokenizer stands for an id of the first.

Most groups hold one token of each tokenizer, and most of these pair an id with
the id of the same bytes.  Such pairs follow from a table from first to second
ids made from the two vocabularies beforehand, so their documents are counted in
a vector of the vocabulary's length, one per task.  Only other pairs are shuffled
as pairs.

Counts of pairs go back to the documents in two ways.  Pairs that hold more than
1/2**17 of all pair occurrences are fewer than 2**17 by that rule, so they are
sent to every task; the others have few occurrences each and are joined.

Defined cases: null and empty texts, and texts whose tokens do not give back
their bytes (such as those holding U+2581), have no tokens and count nowhere.
Texts are aligned whole, which takes about 150 times the bytes of the longest one
in memory.  Repeated rows are documents of their own; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import text_blocks
from orderlens.session import new_work_path

FIRST_FILE = "byte_bpe_50k.tiktoken"  # the vocabulary of byte_bpe_50k.json as ranks
SECOND_FILE = "piece_bpe_32k.model"
#: How the first tokenizer splits texts before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20  # texts are aligned in blocks of about this size
FREQUENT = 1 << 17  # the most pairs whose counts are sent to every task
_ID_BITS = 20  # a pair of ids fits in 40 bits
_PAIR = (1 << 2 * _ID_BITS) - 1
_NONE = (np.zeros(0, np.int64), np.zeros(0, np.int64))

_STORED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<long>, same_times array<long>, pairs array<long>, pair_times array<long>"
)
_STORED_NAMES = [column.split()[0] for column in _STORED.split(", ")]
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner:
    """Aligns texts by the tokenizers of a byte-level rank file and a file of pieces."""

    def __init__(self, first_path: str, second_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(first_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._first = Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._second = SentencePieceProcessor(model_file=second_path)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [self._piece_bytes(i) for i in range(self._second.get_piece_size())]
        known = {b: i for i, b in reversed(list(enumerate(self.second_bytes))) if b}
        #: The second id with the bytes of each first id, or -1.
        self.same = np.array([known.get(b, -1) for b in self.first_bytes], dtype=np.int64)
        self._sizes = [np.array(list(map(len, b)), dtype=np.int64) for b in (self.first_bytes, self.second_bytes)]
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        self._written = [f"{i}{mark}".encode() for i in ids for mark in ",|;"]

    def _piece_bytes(self, i: int) -> bytes:
        if self._second.is_byte(i):
            return bytes([int(self._second.id_to_piece(i)[3:5], 16)])
        if self._second.is_control(i) or self._second.is_unknown(i):
            return b""
        return self._second.id_to_piece(i).replace("\u2581", " ").encode()

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both tokenizers; none where they do not give back the text."""
        first = [self._first.encode_ordinary(" " + t) if t else [] for t in texts]
        second = self._second.encode(texts, num_threads=1)  # adds the space itself
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if (
                b"".join(map(self.first_bytes.__getitem__, first[k])) != whole
                or b"".join(map(self.second_bytes.__getitem__, second[k])) != whole
            ):
                first[k] = second[k] = []
        return first, second

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Measures of every text, digests of its groups, and its distinct links with how often each occurs.

        All texts are aligned at once: their bytes are numbered through.
        """
        n = len(texts)
        tokens = self._tokens(texts)
        counts = [np.array(list(map(len, ids)), dtype=np.int64) for ids in tokens]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, count.sum()) for ids, count in zip(tokens, counts, strict=True))
        owner_a, owner_b = (np.repeat(np.arange(n), count) for count in counts)
        end_a, end_b = (np.cumsum(size[ids]) for size, ids in zip(self._sizes, (a, b), strict=True))
        is_end = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), dtype=bool)
        is_end[0, end_a] = is_end[1, end_b] = True
        cut_a, cut_b = is_end[1, end_a], is_end[0, end_b]  # the last tokens of their groups
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        owner = owner_a[cut_a]

        single = (in_a == 1) & (in_b == 1)
        one_a, one_b = a[single[group_a]], b[single[group_b]]
        owner_one = owner[single]
        # Other groups link each of their first tokens with each of their second ones.
        left = np.flatnonzero(~single[group_a]) if len(a) else np.zeros(0, np.int64)
        times = in_b[group_a[left]]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        first_b = (np.cumsum(in_b) - in_b)[group_a[left]]
        left_a = np.concatenate([one_a, np.repeat(a[left], times)])
        right_b = np.concatenate([one_b, b[np.repeat(first_b, times) + step]])
        owners = np.concatenate([owner_one, np.repeat(owner_a[left], times)])
        alike = self.same[left_a] == right_b
        same, same_times = np.unique((owners[alike] << 2 * _ID_BITS) | left_a[alike], return_counts=True)
        pairs, pair_times = np.unique(
            (owners[~alike] << 2 * _ID_BITS) | (left_a[~alike] << _ID_BITS) | right_b[~alike], return_counts=True
        )
        return {
            "n_a": counts[0],
            "n_b": counts[1],
            "n_groups": np.bincount(owner, minlength=n),
            "n_links": np.bincount(owners, minlength=n),
            "groups_sha256": self._digests(a, b, cut_a, cut_b, group_a, group_b, counts),
            "same": (same >> 2 * _ID_BITS, same & _PAIR, same_times),
            "pairs": (pairs >> 2 * _ID_BITS, pairs & _PAIR, pair_times),
        }

    def _digests(self, a, b, cut_a, cut_b, group_a, group_b, counts) -> list[str]:
        """SHA-256 of every text's groups, written as `a1,a2|b1;a3|b2,b3`."""
        written = np.zeros(len(a) + len(b), dtype=np.int64)
        before_a = np.concatenate([[0], np.cumsum(np.bincount(group_a))]).astype(np.int64)
        before_b = np.concatenate([[0], np.cumsum(np.bincount(group_b))]).astype(np.int64)
        written[np.arange(len(a)) + before_b[group_a]] = 3 * a + cut_a
        written[np.arange(len(b)) + before_a[group_b + 1]] = 3 * b + 2 * cut_b
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        out, first, codes = [], 0, written.tolist()
        for end in ends:
            text = b"".join(map(self._written.__getitem__, codes[first:end]))
            out.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
            first = end
        return out


@lru_cache(maxsize=1)
def aligner(first_path: str, second_path: str) -> Aligner:
    """One aligner per worker and pair of files."""
    return Aligner(first_path, second_path)


def _lists(found: tuple[np.ndarray, ...], n: int) -> list[pa.ListArray]:
    """Lists of values and of their times for `n` rows, from (row, value, times) in order of rows."""
    row, values, times = found
    ends = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64))) for x in (values, times)]


def _aligned_rows(first_path: str, second_path: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document, and rows without a row number that count documents.

        Pairs are counted per block of texts, ids with their same-byte partner per task.
        """
        tool = aligner(first_path, second_path)
        documents = np.zeros(len(tool.same), dtype=np.int64)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last in text_blocks(batch.column("text"), BLOCK_BYTES):
                part, n = batch.slice(first, last - first), last - first
                found = tool.align([t or "" for t in part.column("text").to_pylist()])
                documents += np.bincount(found["same"][1], minlength=len(documents))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(number, number + n)),
                        part.column("doc_id"),
                        *[pa.array(found[m].astype(np.int64)) for m in _MEASURES],
                        pa.array(found["groups_sha256"], pa.string()),
                        *_lists(found["same"], n),
                        *_lists(found["pairs"], n),
                    ],
                    _STORED_NAMES,
                )
                number += n
                yield _counts(_NONE, np.unique(found["pairs"][1], return_counts=True))
        ids = np.flatnonzero(documents)
        yield _counts((ids, documents[ids]), _NONE)

    return align


def _counts(same: tuple[np.ndarray, ...], pairs: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """A stored row that counts documents."""
    nothing = [pa.nulls(1, pa.int64())] * (2 + len(_MEASURES))
    lists = [_lists((np.zeros(len(x[0]), np.int64), *x), 1) for x in (same, pairs)]
    return pa.RecordBatch.from_arrays([*nothing, pa.nulls(1, pa.string()), *lists[0], *lists[1]], _STORED_NAMES)


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents per id with its same-byte partner (a, n), and per other pair (pair, n)."""
    counts = aligned.where("row is null")
    same = (
        counts.select(F.explode(F.arrays_zip("same", "same_times")).alias("x"))
        .groupBy(F.col("x.same").alias("a"))
        .agg(F.sum("x.same_times").alias("n"))
    )
    others = (
        counts.select(F.explode(F.arrays_zip("pairs", "pair_times")).alias("x"))
        .groupBy(F.col("x.pairs").alias("pair"))
        .agg(F.sum("x.pair_times").alias("n"))
    )
    return same, others


def _sum_links(same_n: np.ndarray, best: np.ndarray, frequent: np.ndarray, frequent_n: np.ndarray):
    """Add up the counts of each document's links, and list the links whose counts aren't known here."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            owners, values, times = {}, {}, {}
            for kind, many in (("same", "same_times"), ("pairs", "pair_times")):
                column = batch.column(kind)
                owners[kind] = np.repeat(np.arange(n), column.value_lengths().to_numpy())
                values[kind] = column.flatten().to_numpy().astype(np.int64)
                times[kind] = batch.column(many).flatten().to_numpy().astype(np.int64)
            pairs = values["pairs"]
            near = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
            known = frequent[near] == pairs
            owner = np.concatenate([owners["same"], owners["pairs"][known]])
            first = np.concatenate([values["same"], pairs[known] >> _ID_BITS])
            count = np.concatenate([same_n[values["same"]], frequent_n[near[known]]])
            many = np.concatenate([times["same"], times["pairs"][known]])
            sums, bests = np.zeros(n, np.int64), np.zeros(n, np.int64)
            np.add.at(sums, owner, count * many)
            np.add.at(bests, owner, (count == best[first]) * many)
            sizes = np.bincount(owners["pairs"][~known], minlength=n)
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            left = [pa.ListArray.from_arrays(ends, pa.array(x[~known])) for x in (pairs, times["pairs"])]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in ("row", "doc_id", *_MEASURES)],
                    pa.array(bests),
                    pa.array(sums),
                    batch.column("groups_sha256"),
                    *left,
                ],
                ["row", "doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256", "pairs", "times"],
            )

    return add


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how common its links are.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is
    the highest of their first id), count_sum (counts added over the links) and
    groups_sha256 (of the groups written as text; empty without tokens).
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [f"{folder}/{name}" for name in (FIRST_FILE, SECOND_FILE)]
    path = new_work_path(spark, "aligned")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligned_rows(*paths), _STORED).write.parquet(path)
    aligned = spark.read.schema(_STORED).parquet(path)

    same, others = pair_counts(aligned)
    counts_path = new_work_path(spark, "pair-counts")
    others.write.parquet(counts_path)
    others = spark.read.schema("pair long, n long").parquet(counts_path)
    size = len(aligner(*paths).same)
    same_n = np.zeros(size, dtype=np.int64)
    rows = same.toPandas()  # one row per id of the first vocabulary at most
    same_n[rows["a"]] = rows["n"]
    best = same_n.copy()
    rows = others.groupBy(F.shiftright("pair", _ID_BITS).alias("a")).agg(F.max("n").alias("n")).toPandas()
    best[rows["a"]] = np.maximum(best[rows["a"]], rows["n"])

    total = others.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_frequent = F.col("n") > total // FREQUENT  # true for fewer than FREQUENT pairs
    table = others.where(is_frequent).orderBy("pair").toPandas()
    frequent = np.append(table["pair"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max)
    frequent_n = np.append(table["n"].to_numpy(dtype=np.int64), 0)

    summed_path = new_work_path(spark, "summed-links")
    schema = (
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
        "count_sum long, groups_sha256 string, pairs array<long>, times array<long>"
    )
    aligned.where("row is not null").mapInArrow(
        _sum_links(same_n, best, frequent, frequent_n), schema
    ).write.parquet(summed_path)
    summed = spark.read.schema(schema).parquet(summed_path)

    bests = spark.createDataFrame(pa.table({"a": np.arange(size), "best": best}))
    rare = others.where(~is_frequent).join(
        F.broadcast(bests), F.shiftright("pair", _ID_BITS) == F.col("a")
    )  # one row per id of the first vocabulary
    rest = (
        summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
        .select(F.col("row").alias("rest_row"), F.col("x.pairs").alias("rest_pair"), F.col("x.times").alias("times"))
        .join(rare, F.col("rest_pair") == F.col("pair"))
        .groupBy("rest_row")
        .agg(
            F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
            F.sum(F.col("n") * F.col("times")).alias("more_sum"),
        )
    )
    return summed.join(rest, F.col("row") == F.col("rest_row"), "left").select(
        "doc_id",
        *_MEASURES,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
