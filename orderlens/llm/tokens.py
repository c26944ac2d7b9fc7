"""Token ids of whole texts, with the ids of repeated words remembered.

A tokenizer that drops white space and never joins characters across it
gives a text the ids of its space-separated parts, one after the other.
Natural text repeats its words, so most parts are looked up instead of
tokenized again.  New parts that are plain Latin words, perhaps with a
comma or full stop, go straight to the tokenizer's vocabulary model, which
skips most of the cost of a call; a probe at the start makes sure that this
gives the same ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

REMEMBERED = 1_200_000  # parts kept per Python worker, about 250 MB
_PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_PROBE = ["The", "caf\u00e9,", "GR\u00d6SSE.", "\u00c9t\u00e9", "na\u00efve,", "unhappily.", "Stra\u00dfe"]


class WordEncoder:
    """Encodes texts with a word-wise tokenizer file, without special tokens at the ends."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {
            c: letters.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)
        }  # how the vocabulary spells letters beyond ASCII
        self._plain = True
        self._plain = self._ids_of(_PROBE) == [
            e.ids for e in self._tokenizer.encode_batch(_PROBE, add_special_tokens=False)
        ]
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 16, dtype=np.int64)  # of part k, at k + 1

    def _ids_of(self, parts: list[str]) -> list[list[int]]:
        """The ids of every part."""
        found: list = [None] * len(parts)
        others = []
        tokenize = self._model.tokenize
        marks = {m: tokenize(m)[0].id for m in ",."}
        for k, part in enumerate(parts):
            mark = part[-1:] if part.endswith((",", ".")) else ""
            word = part[:-1] if mark else part
            if not self._plain or not (word.isascii() and word.isalpha() or _PLAIN.fullmatch(word)):
                others.append(k)
                continue
            word = word.lower()
            if not word.isascii():
                word = word.translate(self._letters)
            found[k] = [t.id for t in tokenize(word)]
            if mark:
                found[k].append(marks[mark])
        if others:
            rest = self._tokenizer.encode_batch([parts[k] for k in others], add_special_tokens=False)
            for k, encoding in zip(others, rest, strict=True):
                found[k] = encoding.ids
        return found

    def _learn(self, parts: list[str]) -> None:
        for first in range(0, len(parts), 20_000):
            some = parts[first : first + 20_000]
            found = self._ids_of(some)
            known = len(self._place)
            ends = self._ends[known] + np.cumsum([len(f) for f in found])
            while len(self._ends) <= known + len(some):
                self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            while len(self._ids) < ends[-1]:
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            self._ids[self._ends[known] : ends[-1]] = [i for f in found for i in f]
            self._ends[known + 1 : known + 1 + len(some)] = ends
            self._place.update(zip(some, range(known, known + len(some)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text as unsigned 32-bit integers."""
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        new = {p for some in parts for p in some}
        new.difference_update(self._place)
        if len(self._place) + len(new) > REMEMBERED:
            self._forget()
            new = {p for some in parts for p in some}
        if new:
            self._learn(sorted(new))
        place = self._place
        out = []
        for some in parts:
            k = np.fromiter(map(place.__getitem__, some), dtype=np.int64, count=len(some))
            starts = self._ends[k]
            sizes = self._ends[k + 1] - starts
            before = np.cumsum(sizes) - sizes
            out.append(self._ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())])
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and tokenizer file."""
    return WordEncoder(path)
