"""Pack documents into as few fixed-length token sequences as possible.

Documents longer than a sequence are cut into full pieces and a last,
shorter one.  Pieces of equal length are interchangeable, so the packing is
planned on the number of pieces of every length, a table with at most one
row per token of a sequence, whatever the corpus holds:

1. Large lengths are sorted and put into groups of equal cardinality; each
   length is rounded up to the largest of its group (linear grouping).
2. With few sizes left, the fullest way to fill a sequence from the groups
   still in stock is found by dynamic programming and used as often as the
   stock allows, until the large pieces are placed.
3. The actual lengths take the places of the rounded ones.
4. Small pieces go, longest first, into the sequences where they fit best.

The plan lists, for every length, which numbered pieces go where.  Pieces
get their numbers from distributed prefix sums and take their places by a
join with the plan.

Defined cases: null and blank texts are one piece holding only the end
token; repeated rows are packed each; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.prefix_sums import running_total
from orderlens.llm.tokens import word_encoder
from orderlens.session import cut_lineage

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 1
GROUPS = 24

#: `times` equal sequences, each holding pieces of the lengths `content` in this order.
Run = tuple[int, list[int]]


def _groups(counts: dict[int, int], n_groups: int) -> list[list[tuple[int, int]]]:
    """Lengths from long to short in groups of equal cardinality, as (length, count) lists."""
    total = sum(counts.values())
    groups, group, room = [], [], -(-total // n_groups)
    left = room
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            take = min(n, left)
            group.append((length, take))
            n, left = n - take, left - take
            if not left:
                groups.append(group)
                group, left = [], room
    return [*groups, group] if group else groups


def _fullest(sizes: list[int], stock: list[int], capacity: int) -> list[int]:
    """How many pieces of each size fill one sequence best, within the stock."""
    reach = {0: (0,) * len(sizes)}
    for k, size in enumerate(sizes):
        for filled, used in list(reach.items()):
            for n in range(1, min(stock[k], (capacity - filled) // size) + 1):
                more = filled + n * size
                if more not in reach:
                    reach[more] = (*used[:k], n, *used[k + 1 :])
    return list(reach[max(reach)])


def plan_packing(
    counts: dict[int, int], capacity: int, smallest_large: float = 0.2, n_groups: int = GROUPS
) -> list[Run]:
    """Runs of equal sequences that hold `counts` pieces of every length, none over `capacity`."""
    large = {s: n for s, n in counts.items() if s >= smallest_large * capacity and n}
    groups = _groups(large, n_groups) if large else []
    sizes = [group[0][0] for group in groups]
    stock = [sum(n for _, n in group) for group in groups]
    runs: list[Run] = []
    while any(stock):
        pattern = _fullest(sizes, stock, capacity)
        times = min(stock[k] // n for k, n in enumerate(pattern) if n)
        places = [k for k, n in enumerate(pattern) for _ in range(n)]
        for k, n in enumerate(pattern):
            stock[k] -= n * times
        # The actual lengths take the rounded places; a run ends where one of them runs out.
        while times:
            step = times
            for k, n in enumerate(pattern):
                if n:
                    step = min(step, max(1, groups[k][-1][1] // n))
            runs.append((step, _take(groups, places, step)))
            times -= step
    return _best_fit(runs, {s: n for s, n in counts.items() if s not in large and n}, capacity)


def _take(groups: list[list[tuple[int, int]]], places: list[int], step: int) -> list[int]:
    """Take `step` pieces for each place from its group's shortest lengths."""
    content = []
    for k in places:
        length, n = groups[k].pop()
        if n > step:
            groups[k].append((length, n - step))
        content.append(length)
    return content


def _best_fit(runs: list[Run], small: dict[int, int], capacity: int) -> list[Run]:
    """Add small pieces, longest first, where the room left is smallest but enough."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for times, content in runs:
        by_room[capacity - sum(content)].append((times, content))
    rooms = sorted(by_room)
    for length in sorted(small, reverse=True):
        n = small[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                times, rest = divmod(n, each)
                fresh = [(times, [length] * each)] if times else []
                fresh += [(1, [length] * rest)] if rest else []
                n = 0
            else:
                room = rooms[at]
                times, content = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
                    rooms.pop(at)
                each = min(room // length, n)
                used = min(times, n // each)
                fresh = [(used, content + [length] * each)]
                if times > used:
                    fresh.append((times - used, content))
                n -= used * each
            for times, content in fresh:
                left = capacity - sum(content)
                if left not in by_room:
                    insort(rooms, left)
                by_room[left].append((times, content))
    return [run for room in rooms for run in by_room[room]]


def place_table(runs: list[Run]) -> list[tuple[int, int, int, int, int]]:
    """(length, first number, number after the last, first sequence, offset) of every slot."""
    numbered: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for times, content in runs:
        offset = 0
        for length in content:
            first = numbered[length]
            numbered[length] += times
            rows.append((length, first, first + times, sequence, offset))
            offset += length
        sequence += times
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = []
                for k, ids in enumerate(encoder.encode(texts)):
                    ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        some = ids[start : start + capacity]
                        rows.append((k, piece, start, len(some), zlib.crc32(some.tobytes())))
                table = np.array(rows, dtype=np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(table[:, 0])).cast(pa.int64()),
                        pa.array(table[:, 1].astype(np.int32)),
                        *[pa.array(c) for c in table[:, 2:].T],
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096
) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    `tokenizer` is a tokenizer file that every executor can open; by default
    word_bpe_49k.json in the folder named by TOKENIZER_DIR.  Token id 1 ends
    every document.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = cut_lineage(token_pieces(docs, path, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(
        place_table(plan_packing(counts, capacity)),
        "place_length long, first long, last long, sequence long, offset long",
    )
    numbered = running_total(
        pieces,
        "length",
        F.lit(1),
        F.xxhash64("doc_id", "piece"),
        [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")],
        "number",
    )
    # The plan's size follows from the number of different lengths, at most `capacity`.
    return numbered.join(
        F.broadcast(places),
        (F.col("length") == F.col("place_length"))
        & (F.col("number") >= F.col("first"))
        & (F.col("number") < F.col("last")),
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
        "offset",
    )
