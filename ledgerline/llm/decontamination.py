"""Benchmark passages inside training documents, found by winnowing.

Every ``SPAN`` neighbouring words hold ``SPAN - GRAM + 1`` overlapping grams.
The gram with the least hash of each such window is kept, in documents and in
benchmark items alike, so any span of ``SPAN`` words that both share yields an
equal fingerprint on both sides.  Joined fingerprints are then extended word by
word; only runs of at least ``SPAN`` equal words count.  An item shorter than
``SPAN`` words is one gram of its own length.

Before the join, documents drop the fingerprints that no item has.  For that
they look into a bitmap of a fixed 2 MB, whatever the size of the benchmark;
the few that pass by chance find no partner in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ALPHANUMERIC, gram_hashes, slices, word_hashes, words
from ledgerline.session import checkpoint_root

#: Words that an item and a document must share in a row.
SPAN = 13
GRAM = 5
#: Words kept on either side of a gram's first word: all that a span around it can reach.
BEFORE, AFTER = SPAN - GRAM, SPAN
#: The bitmap has 2**BITS bits.
BITS = 24

FOUND = pa.list_(pa.struct([("size", pa.int32()), ("gram", pa.int64()), ("at", pa.int32()), ("around", pa.binary())]))


def winnow(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the grams that are least in some window."""
    grams = gram_hashes(hashes, GRAM)
    n = len(hashes) - SPAN + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), grams[:0]
    width = SPAN - GRAM + 1
    least = grams[:n].copy()
    for i in range(1, width):
        np.minimum(least, grams[i : i + n], out=least)
    least[row[:n] != row[SPAN - 1 :]] = 0
    # A gram is the least of a window that covers it if no covering window has a greater least.
    greatest = np.zeros(len(grams), dtype=np.uint64)
    for i in range(width):
        np.maximum(greatest[i : i + n], least, out=greatest[i : i + n])
    at = np.flatnonzero(grams == greatest)
    return at, grams[at]


def _fingerprints(column: pa.Array, short: list[int] | None, bitmap: np.ndarray | None) -> tuple[np.ndarray, pa.Array]:
    """Word counts and fingerprints of each text.

    ``short``: the lengths of short items to look for; None: the texts are
    items, whose own length decides.
    """
    counts, found, sizes = np.zeros(len(column), dtype=np.int64), [], np.zeros(len(column), dtype=np.int64)
    for first, last, data, bounds in slices(column):
        w = words(data, bounds, ALPHANUMERIC)
        hashes, n = word_hashes(w), np.bincount(w.row, minlength=last - first)
        counts[first:last] = n
        begin = np.cumsum(n) - n
        kinds = [(GRAM, *winnow(hashes, w.row))]
        for size in range(1, SPAN) if short is None else short:
            grams = gram_hashes(hashes, size)
            inside = w.row[: len(grams)] == w.row[size - 1 :]
            if short is None:
                inside &= n[w.row[: len(grams)]] == size
            at = np.flatnonzero(inside)
            kinds.append((-size, at, grams[at]))
        size = np.concatenate([np.full(len(at), k) for k, at, _ in kinds])
        at = np.concatenate([at for _, at, _ in kinds])
        gram = np.concatenate([g for _, _, g in kinds])
        if bitmap is not None:
            bit = gram >> np.uint64(64 - BITS)
            known = bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
            size, at, gram = size[known], at[known], gram[known]
        order = np.argsort(w.row[at], kind="stable")
        size, at, gram = size[order], at[order], gram[order]
        row = w.row[at]
        near = at[:, None] + np.arange(-BEFORE, AFTER)
        inside = (near >= begin[row][:, None]) & (near < (begin + n)[row][:, None])
        # What lies outside a text equals nothing: documents and items have different marks there.
        outside = np.uint64(short is None)
        around = np.where(inside, hashes[np.clip(near, 0, max(len(hashes) - 1, 0))], outside) if len(at) else near
        sizes[first:last] = np.bincount(row, minlength=last - first)
        found.append((size, gram, at - begin[row], around.astype(np.uint64)))
    size, gram, at, around = (
        np.concatenate([x[i] for x in found]) if found else np.zeros((0, *[BEFORE + AFTER] * (i == 3)), np.uint64)
        for i in range(4)
    )
    width = 8 * (BEFORE + AFTER)
    around = pa.Array.from_buffers(
        pa.binary(), len(size),
        [None, pa.py_buffer(np.arange(len(size) + 1, dtype=np.int32) * np.int32(width)), pa.py_buffer(around.tobytes())],
    )
    values = [pa.array(size.astype(np.int32)), pa.array(gram.astype(np.uint64).view(np.int64)), pa.array(at.astype(np.int32)), around]
    rows = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
    return counts, pa.ListArray.from_arrays(rows, pa.StructArray.from_arrays(values, fields=list(FOUND.value_type)))


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From joined fingerprints to runs of equal words long enough to count."""
    for batch in batches:
        size = batch["size"].to_numpy()
        mine, other = (
            np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint64).reshape(len(batch), -1) for c in ("around", "item_around")
        )
        equal, gram = mine == other, np.abs(size)
        column = np.arange(BEFORE + AFTER)
        in_gram = (column >= BEFORE) & (column < BEFORE + gram[:, None])
        whole = (equal | ~in_gram).all(axis=1)
        left = np.cumprod(equal[:, BEFORE - 1 :: -1], axis=1).sum(axis=1)
        right = np.cumprod(equal[:, BEFORE:], axis=1).sum(axis=1)
        short = size < 0
        left, right = np.where(short, 0, left), np.where(short, gram, right)
        good = whole & (short | (left + right >= SPAN))
        at = batch["at"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch["row"].filter(pa.array(good)), batch["item_id"].filter(pa.array(good)), pa.array((at - left)[good].astype(np.int32)), pa.array((at + right)[good].astype(np.int32))],
            names=["row", "item_id", "start", "end"],
        )


def contamination(documents: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns, ``n_words``, ``n_hit``
    (words inside any passage shared with an item) and ``items`` (sorted ids,
    as strings, of the items with a shared passage).

    A null or empty text has no words and no hits; a null or empty item
    matches nothing.  Items of equal text all count; a repeated item id counts
    once and a null one marks words without being listed.  Equal documents get
    equal rows.  Other columns of either table are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    fields = "n_words long, found array<struct<size:int,gram:long,at:int,around:binary>>"

    def of_items(batches):
        for batch in batches:
            counts, found = _fingerprints(batch["text"], None, None)
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(counts), found], names=["item_id", "n_words", "found"])

    item_ids = F.col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_ids, "text").mapInArrow(of_items, f"item_id string, {fields}")
    items = items.select("item_id", F.inline("found")).distinct().checkpoint()
    short = sorted(-r[0] for r in items.where("size < 0").select("size").distinct().collect())
    bit = F.shiftrightunsigned("gram", 64 - BITS)
    filled = items.groupBy(F.shiftright(bit, 15).alias("page")).agg(F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits"))
    bitmap = np.zeros(2**BITS // 8, dtype=np.uint8)
    for page, bits in filled.collect():
        bitmap[page * 4096 : (page + 1) * 4096] = np.frombuffer(bits, dtype=np.uint8)
    shared = spark.sparkContext.broadcast(bitmap)

    def of_documents(batches):
        for batch in batches:
            counts, found = _fingerprints(batch["_text"], short, shared.value)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(counts), found], names=[*keep, "n_words", "found"])

    kept = documents.select(*keep, F.col("text").alias("_text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    scanned = kept.mapInArrow(of_documents, f"{types}, {fields}").checkpoint()
    scanned = scanned.withColumn("row", F.monotonically_increasing_id())
    candidates = scanned.where(F.size("found") > 0).select("row", F.inline("found"))
    pairs = candidates.join(items.withColumnRenamed("around", "item_around").drop("at"), ["size", "gram"])
    runs = pairs.select("row", "size", "at", "around", "item_around", "item_id").mapInArrow(_extend, "row long, item_id string, start int, end int")
    # The words covered by a document's runs, each counted once.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], x["end"]).alias("reach"),
        ),
        lambda a: a["n"].cast("long"),
    )
    hits = runs.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return scanned.join(hits, "row", "left").select(
        *keep, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated() -> F.Column:
    """A document is contaminated if a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones, columns as they were.

    The verdict depends on the text alone, so it is joined back by two hashes
    of the text, and copies share it.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("text", F.xxhash64(text).alias("_hash"), F.crc32(text).alias("_crc"))
    bad = contamination(keyed, benchmark, ("_hash", "_crc")).where(is_contaminated()).select("_hash", "_crc").distinct()
    same = (F.xxhash64(text) == bad["_hash"]) & (F.crc32(text) == bad["_crc"])
    return documents.join(bad, same, "left_anti")
