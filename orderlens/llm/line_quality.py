"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's inputs are its own features
and the mean features of the lines around it; neighbouring labels attract or
repel each other.  The forward-backward marginals of all lines, weighted by
their number of characters, add up to the document's share of good text,
which a logistic curve turns into a score.

Lines of documents labelled bad count as bad in training, the others as
good; the chain learns from many documents which lines deserve it.

All lines of a batch are measured together, and the chains of all its
documents advance side by side.

Defined cases: null and blank texts are one line without words; repeated
rows score alike; an empty table gives an empty result; without labels every
document scores 0.5; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import keep_rows
from orderlens.llm.training import fit_logistic, held_out, labelled_sample, logistic
from orderlens.llm.words import text_blocks, text_bytes, word_hashes

N_FEATURES = 10


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[[ord(c) for c in characters]] = 1
    return table


_CLASSES = (
    _marks("#*$%&<>|"),
    _marks("!?"),
    _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _marks("0123456789"),
    _marks(".,;:"),
)


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of every line, its length in bytes, index of the first line of each text and the end)."""
    data, offsets = text_bytes(column)
    # A line break belongs to the line it ends; every text starts a line, an empty one too.
    breaks = np.flatnonzero(data == 10) + 1
    rows = np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks - 1, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    first_line = np.searchsorted(rows, np.arange(len(column) + 1))
    ends = np.append(starts[1:], len(data))
    size = ends - starts

    def per_line(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[ends] - running[starts]

    words, at = word_hashes(data, np.append(starts, len(data)))
    n_words = np.diff(at)
    again = np.zeros(len(words), dtype=np.int64)
    for back in (1, 2):
        again[back:] |= words[back:] == words[:-back]
    repeats = np.concatenate([[0], np.cumsum(again)])
    repeats = repeats[at[1:]] - repeats[at[:-1]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])
    line_hash = sums[at[1:]] - sums[at[:-1]]
    by_text = np.lexsort((line_hash, rows))
    same = (line_hash[by_text][1:] == line_hash[by_text][:-1]) & (rows[by_text][1:] == rows[by_text][:-1])
    copied = np.zeros(len(rows))
    copied[by_text[1:][same]] = 1
    per_word = 1 / np.maximum(n_words, 1)
    counts = [per_line(table[data]) * per_word for table in _CLASSES]
    features = np.stack(
        [
            np.ones(len(rows)),
            *[np.minimum(c, 4) for c in counts],
            repeats * per_word,
            copied * (n_words > 0),
            n_words < 3,
            np.abs(np.log((size + 1) * per_word / 6).clip(-2, 3)),
        ],
        axis=1,
    )
    return features, size, first_line


def with_neighbours(features: np.ndarray, first_line: np.ndarray) -> np.ndarray:
    """Each line's features beside the mean of the lines before and after it in its text."""
    before = np.vstack([features[:1], features[:-1]])
    after = np.vstack([features[1:], features[-1:]])
    begins, ends = first_line[:-1], first_line[1:] - 1
    before[begins] = features[begins]
    after[ends] = features[ends]
    return np.hstack([features, (before + after)[:, 1:] / 2])


def marginals(
    potential: np.ndarray, first_line: np.ndarray, links: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(P(good) of every line, expected label pairs summed over all chains).

    `potential` is a line's log-odds of good; `links` is the 2 x 2 table of
    log-weights for neighbouring labels (0 bad, 1 good).
    """
    lengths = np.diff(first_line)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first_line[:-1][order], lengths[order]
    half = np.clip(potential, -30, 30)[:, None] * np.array([-0.5, 0.5])
    node = np.exp(half - np.abs(half))
    link = np.exp(links)
    forward, backward = np.ones_like(node), np.ones_like(node)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # chains longer than t
    for t in range(longest):
        i = begins[: active[t]] + t
        alpha = node[i] * (forward[i - 1] @ link if t else 1)
        forward[i] = alpha / alpha.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        i = begins[: active[t + 1]] + t
        beta = (node[i + 1] * backward[i + 1]) @ link.T
        backward[i] = beta / beta.sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(node), dtype=bool)
    inner[first_line[1:] - 1] = False
    left = np.flatnonzero(inner)
    pairs = forward[left][:, :, None] * link * (node[left + 1] * backward[left + 1])[:, None, :]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs.sum(0)


class LineChain:
    """The fitted field: feature weights, label links and the curve from good share to score."""

    def __init__(self) -> None:
        self.weights = np.zeros(2 * N_FEATURES - 1)
        self.links = np.zeros((2, 2))
        self.curve = np.zeros(2)

    def fit(self, features: np.ndarray, size: np.ndarray, first_line: np.ndarray, good: np.ndarray,
            steps: int = 80, rate: float = 0.3) -> None:
        """Maximise the likelihood of the line labels by gradient steps scaled per weight."""
        x = with_neighbours(features, first_line)
        line_good = np.repeat(good, np.diff(first_line)).astype(float)
        inner = np.ones(len(x), dtype=bool)
        inner[first_line[1:] - 1] = False
        left = np.flatnonzero(inner)
        seen = np.zeros((2, 2))
        np.add.at(seen, (line_good[left].astype(int), line_good[left + 1].astype(int)), 1)
        mean, square = np.zeros(len(self.weights) + 4), np.zeros(len(self.weights) + 4)
        for step in range(1, steps + 1):
            p, pairs = marginals(x @ self.weights, first_line, self.links)
            slope = np.concatenate([x.T @ (line_good - p), (seen - pairs).ravel()]) / len(x)
            slope -= 1e-4 * np.concatenate([self.weights, self.links.ravel()])
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights += move[:-4]
            self.links += move[-4:].reshape(2, 2)
        share = self.good_share(features, size, first_line)
        self.curve = fit_logistic(share[:, None], good, 0.01)

    def good_share(self, features: np.ndarray, size: np.ndarray, first_line: np.ndarray) -> np.ndarray:
        """Per text, the mean P(good) of its lines, weighted by their lengths."""
        p, _ = marginals(with_neighbours(features, first_line) @ self.weights, first_line, self.links)
        weight = size + 1.0
        return np.add.reduceat(p * weight, first_line[:-1]) / np.add.reduceat(weight, first_line[:-1])

    def score(self, column: pa.Array) -> np.ndarray:
        """Scores of all texts of a column, block by block."""
        parts = [np.zeros(0)]
        for first, last in text_blocks(column):
            share = self.good_share(*line_features(column.slice(first, last - first)))
            parts.append(logistic(share[:, None], self.curve))
        return np.concatenate(parts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_blocks(batch.column("text")):
            part = batch.slice(first, last - first)
            x, size, first_line = line_features(part.column("text"))
            lists = pa.ListArray.from_arrays(
                pa.array(first_line * (N_FEATURES + 1), pa.int32()),
                pa.array(np.hstack([x, size[:, None]]).ravel()),
            )
            yield pa.RecordBatch.from_arrays(
                [lists, part.column("label").cast(pa.int32())], ["lines", "label"]
            )


def fit_chain(docs: DataFrame, labels: DataFrame, most_training_rows: int = 4000) -> LineChain:
    """The field fitted on at most `most_training_rows` labelled rows outside the test fold."""
    sample = labelled_sample(docs, labels, "quality", most_training_rows)
    rows = sample.mapInArrow(_measure, "lines array<double>, label int").toPandas()
    chain = LineChain()
    if len(rows):
        lines = [np.asarray(v).reshape(-1, N_FEATURES + 1) for v in rows["lines"]]
        first_line = np.concatenate([[0], np.cumsum([len(v) for v in lines])])
        table = np.vstack(lines)
        chain.fit(table[:, :-1], table[:, -1], first_line, rows["label"].to_numpy())
    return chain


def quality_scores(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_training_rows: int = 4000
) -> DataFrame:
    """Per document: doc_id, held_out, score (high is good) and predicted (1 from `threshold` on).

    `labels` holds doc_id and quality (0 or 1).
    """
    chain = fit_chain(docs, labels, most_training_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    batch.column("held_out"),
                    pa.array(chain.score(batch.column("text"))),
                ],
                ["doc_id", "held_out", "score"],
            )

    return (
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
        .mapInArrow(score, "doc_id long, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def good_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """`docs` without those predicted bad, columns unchanged."""
    return keep_rows(
        docs, quality_scores(docs, labels, **settings).where("predicted = 1").select("doc_id")
    )
