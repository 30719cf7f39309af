"""Documents packed into sequences of bounded length, by bulk best-fit.

Longest pieces first, each piece goes into the fullest sequence that still has
room for it.  Pieces of one length are alike, and so are sequences of one gap, so
a round serves a whole length at once: it sweeps the gaps upwards from that
length, deals the pieces to them by rank, and files the sequences under their new
gaps.  A round needs only how many pieces have the length, so the plan's size
depends on the capacity, not on the corpus.  Range-sorting gives every piece its
rank in its length, and with it, each task looks up the places of its own pieces.
"""

from __future__ import annotations

import zlib
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.numbering import number_in_groups
from ledgerline.llm.tokens import encoder
from ledgerline.session import checkpoint_root

CAPACITY = 2048
#: Follows each document.
END = 0


class Plan(NamedTuple):
    """Runs of pieces: from ``rank`` on, ``each`` pieces of ``length`` go to
    every sequence from ``sequence`` on, beginning at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit of ``counts[length]`` pieces of each length."""
    runs, opened = [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    open_gaps = np.zeros(capacity + 1, dtype=bool)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = length + int(open_gaps[length:].argmax())
            if open_gaps[gap]:
                first, many = gaps[gap].pop()
            else:
                gap = capacity
                first, many = opened, -(-left // (capacity // length))
                opened += many
            each = min(gap // length, left)
            used = min(many, left // each)
            if used < many:
                gaps[gap].append((first + used, many - used))
            open_gaps[gap] = bool(gaps[gap])
            runs.append((length, rank, each, first, capacity - gap))
            rest = gap - each * length
            gaps[rest].append((first, used))
            open_gaps[rest] = rest > 0
            rank, left = rank + each * used, left - each * used
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return Plan(*table.T)


def pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document.

    Only documents of more than ``capacity`` ids are cut.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  A null text counts as empty and is
    its end mark alone; repeated rows each return.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def scan(batches):
        tokens = encoder(shared.value)
        for batch in batches:
            for first, ids, bounds in tokens.encode(batch["text"], END):
                size = np.diff(bounds)
                many = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), many)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                raw = memoryview(ids.astype("<u4").tobytes())
                begin = 4 * (bounds[row] + start)
                blobs = [raw[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist(), strict=True)]
                columns = [batch["doc_id"].take(pa.array(row + first)), *map(pa.array, (piece.astype(np.int32), start, length, [zlib.crc32(b) for b in blobs]))]
                columns += [pa.array([bytes(b) for b in blobs], pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length``.

    The rows are saved in the checkpoint folder before they are sorted, as a sort by
    range reads its input twice and theirs comes from a tokenizer.
    """
    checkpoint_root(cut.sparkSession)
    ranked = number_in_groups(cut.checkpoint(), "length", ["doc_id", "piece", "start"], "_rank")
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.max("_rank").alias("n")).collect()}
    runs = cut.sparkSession.sparkContext.broadcast(plan({k: n + 1 for k, n in counts.items()}, capacity))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank, p = length.to_numpy(), rank.to_numpy(), runs.value
        run = np.searchsorted((p.length << 48) + p.rank, (length << 48) + rank, side="right") - 1
        beyond = rank - p.rank[run]
        sequence, slot = p.sequence[run] + beyond // p.each[run], beyond % p.each[run]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(p.offset[run] + slot * length)], ["sequence_id", "offset"])

    return ranked.select(*cut.columns, place("length", "_rank").alias("_place")).select(*cut.columns, "_place.sequence_id", "_place.offset")
