"""Documents packed into training sequences in their order, by dynamic programming.

The texts of a partition are one row of tokens, cut into windows of bounded length.  A
window may end with a document at a small cost, after a sentence at a higher one, and
within a long sentence at the highest; what it lacks to the full length is padding.  A window
whose length is a power of two needs none.  The cheapest way to end a window somewhere
comes from the best earlier cut within reach.  As places move on, that best cut is the
head of a queue whose costs only rise, so each place takes constant time.

All cheapest ways up to a place soon share their earlier cuts.  Those are final, and their
windows leave memory.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import deque
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import utf8
from ledgerline.llm.tokens import encoder

CAPACITY = 2048
#: Follows each document.
END = 1
#: What a cut costs after a document, after a sentence and inside one, in tokens of
#: padding.  The first keeps short windows rare, which need no padding either.
DOCUMENT, SENTENCE, INSIDE = 8, 12, 40

STOP = np.zeros(256, dtype=bool)
STOP[list(b".!?")] = True


def sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sentences begin and end, and which of them end a text.

    A sentence ends before a line break, and before a space after a stop.
    """
    ends = data == 10
    ends[1:] |= STOP[data[:-1]] & (data[1:] == 32)
    ends = np.setdiff1d(np.flatnonzero(ends), bounds, assume_unique=False)
    edges = np.concatenate([bounds, ends])
    order = np.argsort(edges, kind="stable")
    return edges[order], (order < len(bounds))[1:]


class Cuts:
    """The cheapest windows up to each place where one may end, from place 0."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.powers = [1 << k for k in range(capacity.bit_length())]
        self.place, self.cost, self.before = [0], [0], [-1]
        self.at, self.queue = {0: 0}, deque([(0, 0, 0)])

    def extend(self, places: list[int], penalties: list[int]) -> None:
        capacity, powers, queue, at, cost = self.capacity, self.powers, self.queue, self.at, self.cost
        number = len(cost)
        for place, penalty in zip(places, penalties, strict=True):
            while queue[0][1] < place - capacity:
                queue.popleft()
            least, _, before = queue[0]
            least += capacity - place
            for power in powers:
                exact = at.get(place - power)
                if exact is not None and cost[exact] < least:
                    least, before = cost[exact], exact
            least += penalty
            cost.append(least)
            self.before.append(before)
            at[place] = number
            while queue and queue[-1][0] >= least + place:
                queue.pop()
            queue.append((least + place, place, number))
            number += 1
        self.place += places

    def settle(self, final: bool = False) -> list[int]:
        """Window ends that no later place changes, taken out of this table; with
        ``final`` all up to the last place."""
        last = len(self.place) - 1
        if final:
            shared = last
        else:
            # Later windows begin within reach; follow the latest of their paths back until one is left.
            first = bisect_right(self.place, self.place[-1] - self.capacity)
            shared, open_ = last, set(range(first, last + 1))
            while len(open_) > 1:
                shared = max(open_)
                open_.remove(shared)
                open_.add(max(self.before[shared], 0))
            shared = open_.pop()
        found, step = [], shared
        while step > 0:
            found.append(self.place[step])
            step = self.before[step]
        if shared:
            self._forget(shared)
        return found[::-1]

    def _forget(self, shared: int) -> None:
        """Keeps the places from ``shared`` on."""
        self.place, self.cost = self.place[shared:], self.cost[shared:]
        self.before = [-1, *(b - shared for b in self.before[shared + 1 :])]
        self.at = {p: i for i, p in enumerate(self.place)}
        self.queue = deque((least, place, number - shared) for least, place, number in self.queue if number >= shared)


class Packer:
    """Packs the texts of one partition as they come."""

    def __init__(self, capacity: int):
        self.capacity, self.cuts = capacity, Cuts(capacity)
        self.ids, self.docs, self.names = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64), []
        self.begin, self.windows, self.waiting = 0, np.zeros(1, dtype=np.int64), np.zeros((2, 0), dtype=np.int64)
        self.numbers = count()

    def add(self, names: pa.Array, ids: np.ndarray, ends: np.ndarray, last: np.ndarray):
        """Takes whole texts: their ids, where sentences end there, which of those end a
        text.  Yields the pieces of windows that are final."""
        origin = self.begin + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        self.names.append(names)
        self.docs = np.concatenate([self.docs, origin + ends[last]])
        # Places within a sentence lie a fixed way apart.
        stride = max(1, self.capacity // 32)
        size = np.diff(ends, prepend=0)
        many = np.maximum(size - 1, 0) // stride
        within = np.repeat(ends - size - stride * (np.cumsum(many) - many), many) + stride * (1 + np.arange(many.sum()))
        places = np.concatenate([ends[size > 0], within])
        penalty = np.concatenate([np.where(last, DOCUMENT, SENTENCE)[size > 0], np.full(len(within), INSIDE)])
        order = np.argsort(places)
        self.waiting = np.concatenate([self.waiting, np.stack([origin + places, penalty])[:, order]], axis=1)
        # The last window's reach waits: if no text follows, any place there may end one.
        ready = int(np.searchsorted(self.waiting[0], self.docs[-1] - self.capacity))
        self.cuts.extend(*self.waiting[:, :ready].tolist())
        self.waiting = self.waiting[:, ready:]
        yield from self._pieces(self.cuts.settle())

    def finish(self):
        end = int(self.docs[-1])
        if end > self.begin:
            places = np.arange(self.cuts.place[-1] + 1, end + 1)
            penalty = np.full(len(places), INSIDE)
            penalty[self.waiting[0] - places[0]] = self.waiting[1]
            self.cuts.extend(places.tolist(), penalty.tolist())
            yield from self._pieces(self.cuts.settle(final=True))

    def _pieces(self, ends: list[int]):
        """(names, start, length, checksum, text's tokens, window, offset, ids) up to the
        last of these window ends."""
        if not ends:
            return
        windows = np.array([self.begin, *ends])
        edges = np.union1d(windows, self.docs[(self.docs > self.begin) & (self.docs < ends[-1])])
        start, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(self.docs, start, side="right") - 1
        window = np.searchsorted(windows, start, side="right") - 1
        first = next(self.numbers)
        for _ in range(len(ends) - 1):
            next(self.numbers)
        raw = memoryview(self.ids.astype("<u4").tobytes())
        at = 4 * (start - self.begin)
        blobs = [raw[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
        names = pa.chunked_array(self.names).take(pa.array(doc)).combine_chunks()
        yield names, start - self.docs[doc], length, [zlib.crc32(b) for b in blobs], self.docs[doc + 1] - self.docs[doc], first + window, start - windows[window], blobs
        # The text that goes on behind the last window stays.
        done = int(np.searchsorted(self.docs, ends[-1], side="right")) - 1
        self.names = [pa.chunked_array(self.names).slice(done).combine_chunks()]
        self.docs, self.ids, self.begin = self.docs[done:], self.ids[ends[-1] - self.begin :], ends[-1]


def pack_in_order(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]) of each
    piece of each document, in sequences of at most ``capacity`` tokens.

    Each partition of ``documents`` is packed for itself, in the order of its rows, with
    no shuffle.  ``doc_tokens`` counts the document's ids and its end mark.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  A null text counts as empty and is its end
    mark alone; repeated rows are packed each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def scan(batches):
        tokens, packer = encoder(shared.value), Packer(capacity)
        partition = TaskContext.get().partitionId() << 32

        def rows(found):
            for doc, start, length, checksum, total, window, offset, blobs in found:
                columns = [doc, *map(pa.array, (start, length, checksum, total, partition + window, offset))]
                columns += [pa.array([bytes(b) for b in blobs], pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

        for batch in batches:
            data, bounds = utf8(batch["text"])
            edges, last = sentences(data, bounds)
            column = pa.Array.from_buffers(pa.large_string(), len(last), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
            held, doc = [], 0
            for first, ids, ends in tokens.encode(column, END):
                final = last[first : first + len(ends) - 1]
                # Only a text's last sentence keeps its end mark.
                ids = np.delete(ids, ends[1:][~final] - 1)
                held.append((ids, np.diff(ends) - ~final, final))
                if final[-1]:
                    ids, sizes, final = (np.concatenate(x) for x in zip(*held, strict=True))
                    many, held = int(final.sum()), []
                    yield from rows(packer.add(batch["doc_id"].slice(doc, many), ids, np.cumsum(sizes), final))
                    doc += many
        yield from rows(packer.finish())

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", F.col("text")).mapInArrow(scan, schema + ", ids binary" * with_ids)
