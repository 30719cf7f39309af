"""Token ids of whole texts by a given tokenizer, a batch at a time.

The tokenizers served here never join what white space parts, nor a letter of A-Z
with a full stop, comma or the like.  So a text's ids are those of its words and
marks in a row; each different one is encoded once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.text import LOWER, PRINTED, Words, utf8, word_hashes

#: Bytes of text handled at once, and words remembered at most.
SLICE, REMEMBERED = 1 << 21, 1 << 21

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b'.,;:!?()"')] = True


def parts(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words cut between letters and marks, and which are letters only; those
    are in lower case."""
    inside, edge = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = PRINTED[data]
    edge[bounds] = True
    letter, mark = LETTERS[data], MARKS[data]
    edge[1:-1] |= (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    before = np.concatenate(([False], inside[:-1]))
    start, end = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
    count = np.concatenate(([0], np.cumsum(letter)))
    plain = count[end] - count[start] == end - start
    folded = data.copy()
    within = inside[:-1] & letter
    within[within] = np.repeat(plain, count[end] - count[start])
    folded[within] = LOWER[data[within]]
    return Words(folded, start, end, np.searchsorted(bounds, start, side="right") - 1), plain


class Encoder:
    """``definition``: the tokenizer's JSON text, so tasks need no file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        for word in ("A", "Training", "tokenisation"):
            if self._batch([word]) != self._batch([word.lower()]) or self._batch([word]) != [self._letters(word.lower())]:
                raise ValueError("the tokenizer must ignore case and read letters as they are")
        self.forget()

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        """The ids of a word of lower-case letters, which only the merges change."""
        return [t.id for t in self.model.tokenize(word)]

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros(0, dtype=np.int64)
        self.begin = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str], plain: np.ndarray) -> None:
        other = iter(self._batch([t for t, p in zip(texts, plain.tolist(), strict=True) if not p]))
        found = [self._letters(t) if p else next(other) for t, p in zip(texts, plain.tolist(), strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.array(list(chain.from_iterable(found)), dtype=np.uint32)
        place = np.arange(len(found)) + len(self.begin) - 1
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place)
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, column: pa.Array, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids of some rows in a row, their bounds); each text is
        followed by the id ``end``.  A null text counts as empty."""
        data, bounds = utf8(column)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE, side="right")) - 1)
            part, edges = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            w, plain = parts(part, edges)
            hashes, at, each = np.unique(word_hashes(w), return_index=True, return_inverse=True)
            new = ~np.isin(hashes, self.known, assume_unique=True)
            if len(self.known) + new.sum() > REMEMBERED:
                self.forget()
                new[:] = True
            raw = w.data.tobytes()
            spans = zip(w.start[at[new]].tolist(), w.end[at[new]].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans], plain[at[new]])
            place = self.place[np.searchsorted(self.known, hashes)][each]
            size = self.begin[place + 1] - self.begin[place]
            total = np.bincount(w.row, size, last - first).astype(np.int64) + 1
            ends = np.cumsum(total)
            ids = np.full(ends[-1], end, dtype=np.uint32)
            written = np.ones(len(ids), dtype=bool)
            written[ends - 1] = False
            origin = np.repeat(self.begin[place] - (np.cumsum(size) - size), size)
            ids[written] = self.ids[np.arange(len(origin)) + origin]
            yield first, ids, np.concatenate(([0], ends))
            first = last


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This process's encoder; what it remembers serves its later tasks too."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]
