"""Alignment of two tokenizers over the same texts.

Both cut a text into tokens whose bytes join to the text again, so a token is known by
the byte it ends at.  Where tokens of both end together, the text falls into groups that
either tokenizer spells in its own way.  The shorter list of ends drives the search: for
each end, steps of doubling length through the longer list bracket it, then halving
finds it.  All ends of a slice of texts move in step, as numpy arrays.

Neither tokenizer joins what stands on both sides of the border between a word and a
following space.  So texts are cut there, and each different piece is encoded once and
remembered.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.text import Words, utf8, word_hashes
from ledgerline.session import scratch_path

#: Bytes of text handled at once, and pieces remembered at most.
SLICE, REMEMBERED = 1 << 19, 1 << 20

LINKED = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int32())]))


def pieces(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Texts cut before each space that follows a word.

    The last bytes of white space beyond ASCII, and some others that begin alike,
    count as no word, so that no run of white space is cut.
    """
    space = np.zeros(len(data) + 1, dtype=bool)
    space[:-1] = data == 32
    word = data > 32
    two = np.append(np.uint8(0), data[:-1])
    three = np.append(np.uint8(0), two[:-1])
    word &= ~((two == 0xC2) & ((data == 0x85) | (data == 0xA0)))
    word &= ~((three == 0xE2) & ((two == 0x80) | (two == 0x81)))
    word &= ~(((three == 0xE1) & (two == 0x9A)) | ((three == 0xE3) & (two == 0x80))) | (data != 0x80)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:] = space[1:] & word
    edge[bounds] = True
    at = np.flatnonzero(edge)
    return Words(data, at[:-1], at[1:], np.searchsorted(bounds, at[:-1], side="right") - 1)


class ByteLevel:
    """A byte-level tokenizer; special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Bytes that print stand for themselves, the others for characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printed]
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(other)}
        spelled = {i: bytes(byte[c] for c in t) for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if all(c in byte for c in t)}
        self.spelled = [spelled.get(i, b"") for i in range(self.tokenizer.get_vocab_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A tokenizer of pieces that puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("no piece may go on after a word's end")
        self.spelled = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.space = self.model.piece_to_id("▁")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of texts that begin with a space, which the model adds itself."""
        found = self.model.encode([t[1:] for t in texts], num_threads=1)
        return [ids or [self.space] for ids in found]


class Memory:
    """Token ids of pieces of text, each encoded once."""

    def __init__(self, tokenizer: ByteLevel | Pieces):
        self.tokenizer = tokenizer
        self.size = np.array([len(t) for t in tokenizer.spelled], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        self.begin, self.ids, self.whole = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32), np.zeros(0, dtype=bool)

    def learn(self, texts: list[bytes]) -> None:
        found = self.tokenizer.encode([t.decode() for t in texts])
        spelled = self.tokenizer.spelled
        whole = np.array([b"".join([spelled[i] for i in ids]) == t for ids, t in zip(found, texts, strict=True)], dtype=bool)
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.whole = np.concatenate([self.whole, whole])

    def tokens(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the remembered pieces at ``place`` in a row, and how many each has."""
        size = self.begin[place + 1] - self.begin[place]
        at = np.arange(size.sum()) + np.repeat(self.begin[place] - (np.cumsum(size) - size), size)
        return self.ids[at], size


def gallop(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both ascending lists of the values that they share.

    Each value's search begins where it would be if both lists were evenly spread.
    """
    if not len(short) or not len(long):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    guess = np.arange(len(short)) * len(long) // len(short)
    # Beyond the ends of the longer list, every value is bracketed.
    low, high = guess.copy(), guess + 1
    for edge, way, beyond in ((low, -1, lambda at: long[at] > short[left]), (high, 1, lambda at: long[at] <= short[left])):
        left, step = np.arange(len(short)), 1
        while len(left):
            at = edge[left]
            inside = (at >= 0) & (at < len(long))
            going = inside & beyond(np.clip(at, 0, len(long) - 1))
            left = left[going]
            edge[left] += way * step
            step *= 2
    low, high = np.maximum(low, -1), np.minimum(high, len(long))
    # Now long[low] <= value < long[high]; halve what lies between.
    left = np.flatnonzero(high - low > 1)
    while len(left):
        middle = (low[left] + high[left]) // 2
        up = long[middle] <= short[left]
        low[left[up]], high[left[~up]] = middle[up], middle[~up]
        left = left[high[left] - low[left] > 1]
    mine = np.flatnonzero((low >= 0) & (long[np.maximum(low, 0)] == short))
    return mine, low[mine]


class Aligner:
    """Aligns texts; both tokenizers come as their files' contents."""

    def __init__(self, byte_level: str, pieces_model: bytes):
        self.a, self.b = Memory(ByteLevel(byte_level)), Memory(Pieces(pieces_model))
        self.known, self.place = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        # Each id as text, followed by what parts it from the next one.
        size = max(len(self.a.size), len(self.b.size))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)])
        self.marks = size

    def _places(self, found: Words) -> np.ndarray:
        hashes, at, each = np.unique(word_hashes(found), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if len(self.known) + new.sum() > REMEMBERED:
            self.known, self.place = self.known[:0], self.place[:0]
            self.a.forget()
            self.b.forget()
            new[:] = True
        raw = found.data.tobytes()
        texts = [raw[x:y] for x, y in zip(found.start[at[new]].tolist(), found.end[at[new]].tolist(), strict=True)]
        place = np.arange(len(texts)) + len(self.a.whole)
        for memory in (self.a, self.b):
            memory.learn(texts)
        into = np.searchsorted(self.known, hashes[new])
        self.known, self.place = np.insert(self.known, into, hashes[new]), np.insert(self.place, into, place)
        return self.place[np.searchsorted(self.known, hashes)][each]

    def align(self, data: np.ndarray, bounds: np.ndarray):
        """(tokens of a, of b, groups, the groups as text, linked id pairs) of each text."""
        rows = len(bounds) - 1
        size = np.diff(bounds)
        # A space comes before each text.
        begin = bounds[:-1] + np.arange(rows)
        spaced = np.insert(data, bounds[:-1], np.uint8(32))
        found = pieces(spaced, np.append(begin, len(spaced)))
        place = self._places(found)
        bad = np.bincount(found.row, ~(self.a.whole[place] & self.b.whole[place]), rows) > 0
        used = ~(bad | (size == 0))[found.row]
        place, row = place[used], found.row[used]
        (a, per_a), (b, per_b) = self.a.tokens(place), self.b.tokens(place)
        row_a, row_b = np.repeat(row, per_a), np.repeat(row, per_b)
        end_a, end_b = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        if len(a) <= len(b):
            at_a, at_b = gallop(end_a, end_b)
        else:
            at_b, at_a = gallop(end_b, end_a)

        count = [np.bincount(r, minlength=rows) for r in (row_a, row_b, row_a[at_a])]
        return *count, self._groups(a, b, at_a, at_b, *count), self._links(row_a[at_a], a[at_a], b[at_b], rows)

    def _groups(self, a, b, at_a, at_b, n_a, n_b, n_groups) -> pa.Array:
        """``a1,a2|b1;a3|b2``: the ids of each group, those of ``a`` first."""
        many_a, many_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        mark_a, mark_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        mark_a[at_a], mark_b[at_b] = self.marks, 2 * self.marks
        before_a, before_b = np.cumsum(many_b) - many_b, np.cumsum(many_a)
        ids = np.empty(len(a) + len(b), dtype=np.int64)
        ids[np.arange(len(a)) + np.repeat(before_a, many_a)] = a + mark_a
        ids[np.arange(len(b)) + np.repeat(before_b, many_b)] = b + mark_b
        joined = self.written.take(pa.array(ids)) if len(ids) else pa.array([], pa.string())
        text, edges = utf8(joined)
        ends = edges[np.concatenate(([0], np.cumsum(n_a + n_b)))]
        # No mark follows a text's last group.
        text = np.delete(text, ends[1:][n_groups > 0] - 1)
        ends = ends - np.concatenate(([0], np.cumsum(n_groups > 0)))
        return pa.Array.from_buffers(pa.large_string(), len(n_a), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)])

    def _links(self, row, a, b, rows) -> pa.Array:
        """The pairs of ids that end together in each text, with how often they do."""
        key = (row * len(self.a.size) + a) * len(self.b.size) + b
        key, many = np.unique(key, return_counts=True)
        rest, b = np.divmod(key, len(self.b.size))
        row, a = np.divmod(rest, len(self.a.size))
        sizes = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=rows)))).astype(np.int32)
        values = [pa.array(x.astype(np.int32)) for x in (a, b, many)]
        return pa.ListArray.from_arrays(pa.array(sizes), pa.StructArray.from_arrays(values, fields=list(LINKED.value_type)))


_aligners: dict[int, Aligner] = {}


def align(documents: DataFrame, byte_level: str, pieces_model: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns, ``n_a``, ``n_b`` and ``n_groups``,
    ``groups`` and ``linked``.

    ``byte_level`` and ``pieces_model`` are the files of the tokenizers a and b.  A space
    goes before each text.  ``groups`` writes the ids of each group as ``a1,a2|b1``,
    parted by semicolons; ``linked`` lists (a, b, links): the ids of tokens that end
    together and how often.  A null or empty text, or one that either tokenizer changes,
    has no tokens.  Repeated rows each return.
    """
    definition = Path(byte_level).read_text(encoding="utf-8"), Path(pieces_model).read_bytes()
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def scan(batches):
        key = hash(shared.value)
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = Aligner(*shared.value)
        for batch in batches:
            data, bounds = utf8(batch["_text"])
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE, side="right")) - 1)
                part = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
                n_a, n_b, n_groups, groups, linked = _aligners[key].align(*part)
                own = [batch[c].slice(first, last - first) for c in keep]
                counts = [pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups)]
                names = [*keep, "n_a", "n_b", "n_groups", "groups", "linked"]
                yield pa.RecordBatch.from_arrays([*own, *counts, groups.cast(pa.string()), linked], names=names)
                first = last

    kept = documents.select(*keep, F.col("text").alias("_text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    fields = "n_a long, n_b long, n_groups long, groups string, linked array<struct<a:int,b:int,links:int>>"
    return kept.mapInArrow(scan, f"{types}, {fields}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often each pair of ids ends together in all texts, and
    whether no other partner of ``b`` does so more often."""
    counts = aligned.select(F.inline("linked")).groupBy("a", "b").agg(F.sum("links").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def link_report(documents: DataFrame, byte_level: str, pieces_model: str) -> DataFrame:
    """Per document, its tokens, groups and links, how many links are the usual ones of
    their b token, and how common its links are in all texts together.

    The aligned texts are saved once, below the shared checkpoint folder.  The table of
    all pairs is small whatever the corpus: of two tokens that end together one ends
    with the other, so there are no more pairs than the vocabularies have bytes.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "alignment")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align(documents, byte_level, pieces_model).select("doc_id", "n_a", "n_b", "n_groups", digest, "linked")
    aligned.write.option("compression", "zstd").parquet(folder)
    saved = spark.read.parquet(folder).withColumn("_row", F.monotonically_increasing_id())
    own = ["_row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    each = saved.select(*own, F.inline_outer("linked")).join(F.broadcast(link_counts(saved)), ["a", "b"], "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return each.groupBy(*own).agg(
        total("links").alias("n_links"), total(F.when(F.col("best"), F.col("links"))).alias("n_best"),
        total(F.col("links") * F.col("count")).alias("count_sum"),
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
