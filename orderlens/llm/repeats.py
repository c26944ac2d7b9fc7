"""Remove long byte strings that occur more than once in the corpus.

A byte goes if a string of `length` bytes covering it also starts somewhere
else, in the same document or another.  Comparing all strings with each other
isn't needed:

* Every string of `length` bytes has an anchor, the 40-byte piece in it with
  the smallest hash.  Equal strings have equal anchors at the same place, and
  neighbouring strings mostly share theirs, so a document has about one
  anchor per 80 bytes.
* Only anchors that occur twice in the corpus can belong to repeated strings.
  Their surroundings are brought together by anchor, and the strings around
  them are compared by hash, all of a batch at once.
* The surroundings of a frequent anchor are dealt into parts of bounded size.
  Strings that repeat within a part are settled there.  Of every string, each
  part then reports one row, and rows of several parts are matched by hash, so
  a passage in a third of all documents is no burden for one task.
* The repeated strings of one anchor overlap, so its first and last repeated
  string give the bytes to remove.

Defined cases: null texts are empty, texts shorter than `length` stay whole,
repeated rows are repeats of each other, an empty table gives an empty
result, further columns are ignored.  Matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import split_by_ids
from orderlens.llm.words import mix, powers, text_blocks, text_bytes
from orderlens.session import cut_lineage

ANCHOR = 40
BLOCK = 2 << 20
PART_ROWS = 10_000  # surroundings of one anchor that are compared in one go
FOUND = ["id", "start", "first", "end", "key"]
_PLACE = np.uint64((1 << 28) - 1)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from every place where that many are left."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    values = _VALUES[data] * powers(_BASE, len(data))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return mix((running[size:] - running[:n]) * powers(_INVERSE, n))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, anchor's hash, its place, first string, last string) for all strings, by anchor."""
    grams = piece_hashes(data, ANCHOR)
    width = length - ANCHOR + 1
    n = len(grams) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.int64))
    place = np.arange(len(grams), dtype=np.uint64)
    keys = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    keys[: len(grams)] = (grams & ~_PLACE) | place
    table = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    row = np.searchsorted(offsets, np.arange(n), side="right") - 1
    inside = np.arange(n) + length <= offsets[row + 1]
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    first, last = first[inside[first]], last[inside[first]]
    at = (least[first] & _PLACE).astype(np.int64)
    return row[first], grams[at], at, first, last


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column("text"), BLOCK):
                part = batch.slice(a, b - a)
                row, gram, *_ = anchors(*text_bytes(part.column("text")), length)
                ids = part.column("doc_id").cast(pa.int64()).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(gram.view(np.int64))], ["id", "anchor"])

    return rows


def _surroundings(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of all strings around the anchors that are listed with each document."""
        for batch in batches:
            for a, b in text_blocks(batch.column("text"), BLOCK):
                part = batch.slice(a, b - a)
                data, offsets = text_bytes(part.column("text"))
                row, gram, _, first, last = anchors(data, offsets, length)
                lists = part.column("anchors")
                parts = np.zeros(len(row), dtype=np.uint64)  # 0: occurs once only
                ends = np.searchsorted(row, np.arange(len(part) + 1))
                for k in range(len(part)):
                    some = slice(ends[k], ends[k + 1])
                    known = lists[k].values.field("anchor").to_numpy()
                    seen = gram[some].view(np.int64)
                    near = np.minimum(np.searchsorted(known, seen), len(known) - 1)
                    counts = lists[k].values.field("parts").to_numpy()
                    parts[some] = np.where(known[near] == seen, counts[near], 0)
                wanted = parts > 0
                row, gram, first, last, parts = (x[wanted] for x in (row, gram, first, last, parts))
                ids = part.column("doc_id").cast(pa.int64()).to_numpy()[row]
                start = first - offsets[row]
                dealt = mix(ids.view(np.uint64) + mix(start.astype(np.uint64))) % parts
                raw = data.tobytes()
                texts = [raw[x : y + length] for x, y in zip(first.tolist(), last.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids),
                        pa.array((gram + dealt * np.uint64(_BASE)).view(np.int64)),
                        pa.array(parts > 1),
                        pa.array(start),
                        pa.array(texts, pa.binary()),
                    ],
                    ["id", "part", "split", "start", "bytes"],
                )

    return rows


def _repeated(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """What is repeated within some parts, and one row per string of anchors with several parts.

    Rows of the first kind are bytes to remove (id, start, first, end).  Those
    of the second have the string's hash as `key`, and no id if the string is
    settled here.
    """
    texts = table["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = piece_hashes(data, length)[begins[owner] + step]
    _, one, which, found = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    ids, start = table["id"].to_numpy(), table["start"].to_numpy()

    again = found[which] > 1
    row, at = np.unique(owner[again], return_index=True)
    first = step[again][at]
    final = step[again][np.append(at[1:], again.sum())[: len(at)] - 1]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(ids[row]),
            pa.array(start[row]),
            pa.array(start[row] + first),
            pa.array(start[row] + final + length),
            pa.nulls(len(row), pa.int64()),
        ],
        FOUND,
    )
    split = table["split"].to_numpy()[owner[one]]
    one, settled = one[split], found[split] > 1
    row, first = owner[one], start[owner[one]] + step[one]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(ids[row], mask=settled),
            pa.array(start[row]),
            pa.array(first),
            pa.array(first + length),
            pa.array(keys[one].view(np.int64)),
        ],
        FOUND,
    )


def _compare(length: int, enough: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole parts; the batches are sorted by part."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) < enough:
                continue
            table = pa.Table.from_batches(waiting)
            part = table["part"].to_numpy()
            whole = int(np.searchsorted(part, part[-1]))  # the last part may go on
            if whole:
                yield from _repeated(table.slice(0, whole), length)
            waiting = table.slice(whole).to_batches()
        if waiting:
            yield from _repeated(pa.Table.from_batches(waiting), length)

    return rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measure every document without its repeated bytes."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = (text.as_py() or "").encode()
            kept, at, n_spans, end = [], 0, 0, -1
            for span in spans.as_py() or []:
                if span["first"] > end:
                    kept.append(data[at : span["first"]])
                    n_spans += 1
                end = max(end, span["end"])
                at = end
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((len(data), len(data) - len(rest), n_spans, hashlib.sha256(rest).hexdigest()))
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                *[pa.array(c, pa.int64()) for c in columns[:3]],
                pa.array(columns[3], pa.string()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_spans(docs: DataFrame, length: int = 200, part_rows: int = PART_ROWS) -> DataFrame:
    """Byte ranges of every document that repeated strings cover: id, first, end; they may overlap."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(_anchor_rows(length), "id long, anchor long")
    twice = (
        found.groupBy("anchor")
        .count()
        .where("count > 1")
        .select("anchor", F.ceil(F.col("count") / part_rows).alias("parts"))
    )
    listed = cut_lineage(
        found.join(twice, "anchor")
        .groupBy(F.col("id").alias("listed_id"))
        .agg(F.array_sort(F.collect_set(F.struct("anchor", "parts"))).alias("anchors"))
    )
    may_repeat, _ = split_by_ids(texts, listed)
    around = may_repeat.join(listed, F.col("doc_id") == F.col("listed_id")).mapInArrow(
        _surroundings(length), "id long, part long, split boolean, start long, bytes binary"
    )
    compared = cut_lineage(
        around.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_compare(length, part_rows), "id long, start long, first long, end long, key long")
    )
    # A string has one row per part at most, and none with an id where it is frequent.
    open_rows = F.when(F.col("id").isNotNull(), F.struct("id", "start", "first", "end"))
    across = (
        compared.where("key is not null")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("parts"), F.collect_list(open_rows).alias("rows"))
        .where("parts > 1")
        .select(F.explode("rows").alias("r"))
        .groupBy("r.id", "r.start")
        .agg(F.min("r.first").alias("first"), F.max("r.end").alias("end"))
    )
    return (
        compared.where("key is null").select("id", "first", "end").union(across.select("id", "first", "end"))
    )


def without_repeats(docs: DataFrame, length: int = 200, part_rows: int = PART_ROWS) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the digest of the bytes that stay."""
    spans = cut_lineage(
        repeated_spans(docs, length, part_rows)
        .groupBy(F.col("id").alias("span_id"))
        .agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"))
    )
    may_repeat, whole = split_by_ids(docs.select("doc_id", "text"), spans.select("span_id"))
    spanned = may_repeat.join(spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")
    nothing = F.lit(None).cast(spans.schema["spans"].dataType)
    return (
        spanned.union(whole.withColumn("spans", nothing))
        .mapInArrow(
            _cut,
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        )
    )
