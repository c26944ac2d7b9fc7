"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled documents: word beginnings that are
common in toxic documents and hardly occur in others, each grown to the
longest beginning that keeps its support.  The terms form a trie.  Its
intersection with Levenshtein automata (terms of four letters and more
tolerate one edit, short ones only if the whole word matches, and terms whose
misspellings look like ordinary words none) is one
deterministic automaton, which reads all words of a batch side by side,
character by character; most words die within a few characters.

Around every hit, a window of characters is searched for quotation marks and
reporting verbs.  Quoted and abusive hits are separate inputs of a logistic
model.  A misspelled hit weighs as much as an exact one unless the labelled
documents say otherwise.  Words that clean documents use are no misspellings.

Defined cases: null and blank texts score as texts without hits; repeated
rows score alike; an empty table gives an empty result; without labelled
toxic documents every score is near 0; further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlens.llm.training import fit_logistic, held_out, labelled_sample, logistic

FUZZY_LENGTH = 4  # terms of at least this many characters tolerate one edit
OPEN_LENGTH = 6  # and from this many on, the word may go on after the edited term
BLOCK_CHARS = 2_000_000
_QUOTED = re.compile(
    "[\"“”«»„]|\\b(?:quot\\w*|said|says|wrote|called|reported|the (?:word|term))\\b"
)
_LETTERS = re.compile(r"[^\W_]+")


def _word_beginnings(text: str) -> set[str]:
    words = set(_LETTERS.findall(text.lower()))
    return {w[:k] for w in words for k in range(3, min(len(w), 16) + 1)}


def learn_lexicon(sample: DataFrame, support: float = 0.02, least: int = 3) -> list[str]:
    """Word beginnings that mark toxic documents, from rows of text and label.

    A beginning counts if at least `support` of the toxic documents hold it
    (and `least` of them) and it is 30 times as common there as elsewhere.
    """
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return []

    def count(wanted: set[str] | None) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            for batch in batches:
                for text in batch.column("text"):
                    found = _word_beginnings(text.as_py())
                    counts.update(found if wanted is None else found & wanted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                ["term", "n"],
            )

        return run

    def counted(label: int, wanted: set[str] | None, least_n: int) -> dict[str, int]:
        rows = sample.where(F.col("label") == label).select("text")
        per_task = rows.mapInArrow(count(wanted), "term string, n long")
        sums = per_task.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n)
        return {r["term"]: r["n"] for r in sums.collect()}

    in_toxic = counted(1, None, max(least, round(support * toxic)))
    in_clean = counted(0, set(in_toxic), 1)
    marks = {
        t: n
        for t, n in in_toxic.items()
        if n / toxic >= 30 * (in_clean.get(t, 0) + 1) / max(clean, 1)
    }
    terms = set()
    for term in sorted(marks, key=lambda t: (len(t), t)):
        if any(term[:k] in marks for k in range(3, len(term))):
            continue  # an earlier, shorter beginning stands for it
        while True:
            longer = [t for t in marks if len(t) == len(term) + 1 and t.startswith(term)]
            best = max(longer, key=lambda t: (marks[t], t), default=None)
            if best is None or marks[best] < 0.9 * marks[term]:
                break
            term = best
        terms.add(term)
    return sorted(terms)


class TermAutomaton:
    """The trie of all terms intersected with their Levenshtein automata, as one table.

    A position is (term, characters read of it, edits made).  A state is the
    set of positions a word's beginning can be at; it accepts when a term is
    read whole.  State 0 is dead, state 1 accepts without edits, state 2 with
    one, and both stay as they are.  The last column is for the end of the word.
    """

    def __init__(self, terms: list[str], fuzzy_length: int = FUZZY_LENGTH, exact: frozenset[str] = frozenset()):
        """Terms in `exact`, and those shorter than `fuzzy_length`, tolerate no edit."""
        self.terms = terms
        self._tolerant = [len(t) >= fuzzy_length and t not in exact for t in terms]
        letters = sorted({c for t in terms for c in t})
        self.classes = np.zeros(0x3000, dtype=np.int64)  # letters in no term are class 0
        for k, c in enumerate(letters, 1):
            if ord(c) < len(self.classes):
                self.classes[ord(c)] = k
        start = frozenset((t, 0, 0) for t in range(len(terms)))
        names = {None: 0, "exact": 1, "edited": 2, start: 3}
        rows: list[list[int]] = [[k] * (len(letters) + 2) for k in range(3)]
        waiting = [start]
        while waiting:
            state = waiting.pop(0)
            row = []
            for letter in ["", *letters]:
                reached = self._step(state, letter)
                if reached not in names:
                    names[reached] = len(names)
                    waiting.append(reached)
                row.append(names[reached])
            row.append(names["edited"] if self._ends(state) else 0)
            rows.append(row)
        self.table = np.array(rows, dtype=np.int32)

    def _step(self, state: frozenset, letter: str):
        reached = set()
        for t, i, edits in state:
            term = self.terms[t]
            if letter and letter == term[i : i + 1]:
                reached.add((t, i + 1, edits))
            elif not edits and self._tolerant[t]:
                reached.add((t, i, 1))  # a letter too many
                reached.add((t, i + 1, 1))  # another letter
                if i + 1 < len(term) and letter == term[i + 1]:
                    reached.add((t, i + 2, 1))  # a letter left out
        done = {
            edits
            for t, i, edits in reached
            if i == len(self.terms[t]) and (not edits or i >= OPEN_LENGTH)
        }
        if done:
            return "edited" if min(done) else "exact"
        return frozenset(reached) or None

    def _ends(self, state: frozenset) -> bool:
        """Whether a word that ends here is a term with one edit, the last letter missing included."""
        return any(
            i + 1 - edits == len(self.terms[t]) and self._tolerant[t]
            for t, i, edits in state
        )

    def hits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start of each matching word, whether it took an edit) in lower-case code points."""
        classes = np.where(points < len(self.classes), points, 0)
        letter = (points >= 97) & (points <= 122) | (points >= 48) & (points <= 57)
        letter |= (points >= 0xC0) & ((points < 0x2000) | (points >= 0x3000))
        starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
        classes = np.append(np.where(letter, self.classes[classes], -1), -1)
        place, state, begun = starts, np.full(len(starts), 3), starts
        found, edited = [], []
        while len(place):
            c = classes[place]
            state = self.table[state, c]  # -1, the end of the word, is the last column
            over = (state == 1) | (state == 2)
            found.append(begun[over])
            edited.append(state[over] == 2)
            alive = state > 2
            place, state, begun = place[alive] + 1, state[alive], begun[alive]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, bool)
        return np.concatenate(found), np.concatenate(edited)


def find_hits(
    texts: list[str], automaton: TermAutomaton, window: int = 40
) -> Iterator[tuple[int, str, bool, bool]]:
    """(place of the text, word, whether it is misspelled, whether it is quoted) of every hit."""
    first = 0
    while automaton.terms and first < len(texts):
        block, size = [], 0
        while first + len(block) < len(texts) and (not block or size < BLOCK_CHARS):
            block.append(texts[first + len(block)].lower())
            size += len(block[-1]) + 1
        joined = "\n".join(block)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.cumsum([len(t) + 1 for t in block])
        places, edits = automaton.hits(points.astype(np.int64))
        for place, edit in zip(places.tolist(), edits.tolist(), strict=True):
            row = int(np.searchsorted(ends, place, side="right"))
            begin = int(ends[row]) - len(block[row]) - 1
            near = joined[max(begin, place - window) : min(int(ends[row]), place + window)]
            word = _LETTERS.match(joined, place)
            yield first + row, word[0] if word else "", edit, bool(_QUOTED.search(near))
        first += len(block)


def matched_words(sample: DataFrame, automaton: TermAutomaton) -> list[Row]:
    """Words that match a term outside quotations: word, edited, toxic and clean (documents holding it).

    `sample` has text and label and is bounded, and so are its words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_pylist()
            hits = find_hits(batch.column("text").to_pylist(), automaton)
            found = sorted({(row, word, edit) for row, word, edit, quoted in hits if not quoted})
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([word for _, word, _ in found], pa.string()),
                    pa.array([edit for *_, edit in found], pa.bool_()),
                    pa.array([int(labels[row] == 1) for row, *_ in found], pa.int32()),
                ],
                ["word", "edited", "toxic"],
            )

    return (
        sample.select("text", "label")
        .mapInArrow(count, "word string, edited boolean, toxic int")
        .groupBy("word", "edited")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .collect()
    )


def judge_matches(sample: DataFrame, terms: list[str]) -> tuple[list[str], frozenset[str]]:
    """(terms whose misspellings can be trusted, ordinary words one edit away from a term).

    Ordinary words are those that clean documents use, unless they are 30 times as
    common in toxic ones.  A term has to be told from the ordinary words that the
    sample does not show, too.  The words seen in one clean document only tell how
    many more to expect, so edits of a term are trusted if its most frequent word is 30 times as
    common in toxic documents as these are in clean ones.  Chance syllables match
    ever new words, none of them often, so they count only as they are.
    """
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = max(totals.get(1, 0), 1), max(totals.get(0, 0), 1)
    words = matched_words(sample, TermAutomaton(terms))
    texts = [r["word"] for r in words]
    trusted = []
    for term in terms:
        own = [words[k] for k in {k for k, *_ in find_hits(texts, TermAutomaton([term]))}]
        marked = max((r["toxic"] for r in own if not r["edited"] or r["clean"] < 2), default=0)
        unseen = sum(r["edited"] and r["clean"] == 1 for r in own)
        if marked / toxic >= 30 * (unseen + 1) / clean:
            trusted.append(term)
    ordinary = {
        r["word"] for r in words if r["edited"] and r["clean"] and r["toxic"] / toxic < 30 * r["clean"] / clean
    }
    return trusted, frozenset(ordinary)


def hit_features(
    texts: list[str], automaton: TermAutomaton, ordinary: frozenset[str] = frozenset()
) -> np.ndarray:
    """Per text: abusive hits, the misspelled ones among them, and quoted hits; as logarithms."""
    out = np.zeros((len(texts), 3))
    for row, word, edit, quoted in find_hits(texts, automaton):
        if edit and word in ordinary:
            continue
        if quoted:
            out[row, 2] += 1
        else:
            out[row, :2] += (1, edit)
    return np.log1p(out)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, most_training_rows: int = 8000
) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 if the score reaches `threshold`).

    `labels` holds doc_id and toxic (0 or 1).  The lexicon and the model are
    fitted on at most `most_training_rows` labelled rows outside the test fold.
    """
    sample = labelled_sample(docs, labels, "toxic", most_training_rows)
    terms = learn_lexicon(sample)
    trusted, ordinary = judge_matches(sample, terms)
    automaton = TermAutomaton(terms, exact=frozenset(terms) - frozenset(trusted))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = hit_features(batch.column("text").to_pylist(), automaton, ordinary)
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c) for c in x.T], batch.column("label").cast(pa.int32())],
                ["a", "b", "c", "label"],
            )

    rows = sample.mapInArrow(features, "a double, b double, c double, label int").toPandas()
    if len(rows):
        weights = fit_logistic(rows[["a", "b", "c"]].to_numpy(), rows["label"].to_numpy(), 0.1)
    else:
        weights = np.array([1.0, 1.0, 0.0, -4.0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            p = logistic(hit_features([t or "" for t in texts], automaton, ordinary), weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(p)],
                ["doc_id", "held_out", "score"],
            )

    return (
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
        .mapInArrow(score, "doc_id long, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
