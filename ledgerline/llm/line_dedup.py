"""Near-duplicate lines across documents, by an exact set-similarity join.

Each line is the set of its words, rarest first.  Two lines of Jaccard similarity
``SIMILARITY`` share a word among the first few of each (the prefix filter), so lines
meet by those words.  A pair then has to pass a length filter, a positional filter
(the words behind the shared one must suffice) and a parity bitmap whose differing
bits cannot outnumber the differing words.  Lines that such pairs connect then meet
with all their words, each once, and only then is the similarity computed, exactly.

Rarity comes from the words of all documents, counted in a table of fixed size.
Lines that share an entry there are ordered less well, not wrongly: any order that all
lines agree on gives the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ALPHANUMERIC, mix, slices, word_hashes, words
from ledgerline.llm.tiles import TILE, spanning_pairs, tiles
from ledgerline.operators.components import connected_components
from ledgerline.session import removing_shuffles, scratch_path

SIMILARITY = 0.8
#: Below so many words only equal lines are similar enough, and those meet as copies.
LEAST_WORDS = 4
#: Entries of the table of word counts, bits of those of documents and lines, and lines
#: that a task remembers to leave out their copies.
COUNTED, MARKED, RECENT = 1 << 18, 1 << 24, 1 << 16
#: Entries of that table that tasks send together.
PAGE = 1 << 12
#: Parts of the words whose lines meet one after the other, as they take most of the disk.
TURNS = 2

#: Bits of a word's number below its rarity.
HASH_BITS = 38
#: Lines whose numbers fit into a 64-bit key above a word's.
RUN = 1 << 64 - HASH_BITS - 6

#: Lines of more words have a second bitmap, of three numbers, as theirs fills up.
LONG = 100


def overlap(n, m):
    """Words that two lines of ``n`` and ``m`` words must share."""
    return np.ceil(SIMILARITY / (1 + SIMILARITY) * (n + m) - 1e-9)


def _lines(data: np.ndarray, bounds: np.ndarray, rarity: np.ndarray):
    """(row, line, n, kind, words, begin) of lines with words: a hash that copies
    share, their different words as numbers, rarest first, and where each line's begin."""
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.union1d(bounds, breaks)
    found = words(data, edges, ALPHANUMERIC)
    hashes = word_hashes(found)
    low = np.uint64(HASH_BITS)
    number = rarity[_entry(hashes)] << low | hashes >> np.uint64(64 - HASH_BITS)
    keyed = found.row.astype(np.uint64) << np.uint64(HASH_BITS + 6) | number
    # The key has room for so many lines; more are sorted in runs.
    runs = np.searchsorted(found.row, np.arange(0, len(edges) + RUN, RUN))
    order = np.concatenate([a + np.argsort(keyed[a:b]) for a, b in pairwise(runs.tolist())])
    at, number, hashes = found.row[order], number[order], hashes[order]
    new = np.concatenate(([True], (at[1:] != at[:-1]) | (number[1:] != number[:-1])))[: len(at)]
    at, number, hashes = at[new], number[new], hashes[new]
    begin = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))[: len(at)])
    line = at[begin]
    row = np.searchsorted(bounds, edges[line], side="right") - 1
    within = line - np.searchsorted(edges, bounds[row])
    n = np.diff(begin, append=len(at))
    kind = mix(np.add.reduceat(mix(hashes), begin) + n.astype(np.uint64)) if len(at) else hashes
    return row, within, n, kind.view(np.int64), number, begin


def _entry(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTED - 1)).astype(np.int64)


def _parities(numbers: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
    """For each line ``64 * width`` bits: the parity of its words at each; ``begin``
    is where the words of each line begin."""
    if not len(begin):
        return np.zeros((0, width), dtype=np.uint64)
    spread = mix(numbers + np.uint64(width))
    bit = np.uint64(1) << (spread & np.uint64(63))
    column = (spread >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)
    return np.stack([np.bitwise_xor.reduceat(np.where(column == i, bit, np.uint64(0)), begin) for i in range(width)], axis=1)


def _prefix(n: np.ndarray) -> np.ndarray:
    return n - np.ceil(SIMILARITY * n - 1e-9).astype(np.int64) + 1


def _list(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), values)


def _rarity(documents: DataFrame) -> np.ndarray:
    """The doubled logarithm of how often the words of each entry occur."""

    def count(batches):
        total = np.zeros(COUNTED, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in slices(batch["text"]):
                np.add.at(total, _entry(word_hashes(words(data, bounds, ALPHANUMERIC))), 1)
        yield from pages(dict(enumerate(total.reshape(-1, PAGE))))

    def add(batches):
        total = {}
        for batch in batches:
            merge(total, batch)
        yield from pages(total)

    def merge(total, table):
        for page, entries, counts in zip(*(table[c].to_pylist() for c in names), strict=True):
            held = total.setdefault(page, np.zeros(PAGE, dtype=np.int64))
            held[np.frombuffer(entries, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.int64)

    def pages(total):
        """Only entries that occur, as a small part of the corpus has few."""
        used = [np.flatnonzero(n).astype(np.uint16) for n in total.values()]
        counts = [n[at].tobytes() for n, at in zip(total.values(), used, strict=True)]
        columns = [pa.array(list(total), pa.int32()), pa.array([at.tobytes() for at in used], pa.binary()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    names, schema, found = ["page", "entries", "counts"], "page int, entries binary, counts binary", {}
    merge(found, documents.select("text").mapInArrow(count, schema).repartition("page").mapInArrow(add, schema).toArrow())
    total = np.zeros((COUNTED // PAGE, PAGE), dtype=np.int64)
    for page, counts in found.items():
        total[page] = counts
    return np.minimum(63, 2 * np.log2(np.maximum(total.ravel(), 1))).astype(np.uint64)


BITS = ["bitmap", "more0", "more1", "more2"]


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the lines whose pairs pass all filters."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    # By length, so that each line's partners of fitting length follow it.
    order = np.lexsort((table["n"].to_numpy(), table["tile"].to_numpy()))
    tile, kind, n, rest = (table[c].to_numpy()[order] for c in ("tile", "kind", "n", "rest"))
    bitmap, *more = (table[c].to_numpy().view(np.uint64) for c in BITS)
    bitmap = bitmap[order]

    def within(a, b):
        return n[a] >= SIMILARITY * n[b] - 1e-9

    def linked(a, b):
        shared = overlap(n[a], n[b])
        differ = n[a] + n[b] - 2 * shared
        fit = 1 + np.minimum(rest[a], rest[b]) >= shared
        fit &= np.bitwise_count(bitmap[a] ^ bitmap[b]) <= differ
        long = fit & (np.minimum(n[a], n[b]) > LONG)
        x, y = order[a[long]], order[b[long]]
        fit[long] = sum(np.bitwise_count(m[x] ^ m[y]).astype(np.int64) for m in more) <= differ[long]
        return fit

    pairs = kind[spanning_pairs(tile, linked, within)]
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines similar to one that comes before them."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    table = table.sort_by([(c, "ascending") for c in ("tile", "unnamed", "doc_id", "key", "line")])
    tile, kind, n = (table[c].to_numpy() for c in ("tile", "kind", "n"))
    begin = np.searchsorted(tile, tile, side="left")
    numbers = table["words"].combine_chunks()
    edge, numbers = numbers.offsets.to_numpy(), numbers.values.to_numpy()
    edge = edge - edge[0]
    numbers = numbers[: edge[-1]]
    bits = _parities(numbers.view(np.uint64), edge[:-1], 32)
    found = set()
    for i in np.flatnonzero(begin < np.arange(len(tile))).tolist():
        if kind[i] in found:
            continue
        before = np.arange(begin[i], i)
        before = before[(np.minimum(n[before], n[i]) >= SIMILARITY * np.maximum(n[before], n[i]) - 1e-9) & (kind[before] != kind[i])]
        for width in (1, 32):
            differ = np.bitwise_count(bits[before, :width] ^ bits[i, :width]).sum(axis=1, dtype=np.int64)
            before = before[differ <= n[before] + n[i] - 2 * overlap(n[before], n[i])]
        own = numbers[edge[i] : edge[i + 1]]
        for j in before.tolist():
            other = numbers[edge[j] : edge[j + 1]]
            if len(np.intersect1d(own, other, assume_unique=True)) >= overlap(n[i], n[j]):
                found.add(kind[i])
                break
    yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.int64())], names=["kind"])


def _marks(rows: DataFrame, number: Column) -> np.ndarray:
    """A table of fixed size that is true wherever one of these numbers falls."""
    mark = F.pmod(number, F.lit(MARKED))
    pages = rows.groupBy(F.shiftright(mark, 15).alias("page")).agg(F.bitmap_construct_agg(mark.bitwiseAND(32767)).alias("bits"))
    marks = np.zeros(MARKED // 8, dtype=np.uint8)
    for page, bits in pages.collect():
        marks[page * 4096 : (page + 1) * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return np.unpackbits(marks, bitorder="little").astype(bool)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(key, removed): for each document with lines to remove, their numbers
    from 0; ``key`` is ``document_key()``.

    A line goes if an earlier one has the same or similar words, whether or not
    that one stays.  Lines of any length count; those without a letter or digit, such
    as blank ones, have no words to compare and stay.  Lines come in the order of
    doc_id (null last), of the text's hash, and in the text.  Rows that repeat both
    id and text are one document.
    """
    with removing_shuffles(documents.sparkSession):
        return _repeated_lines(documents)


def _repeated_lines(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    keyed = documents.select("doc_id", "text", document_key().alias("key"))
    rarity = spark.sparkContext.broadcast(_rarity(documents))
    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"

    def scan(batches, marked=None):
        # At first, each place holds the number of another place.
        recent = np.arange(1, RECENT + 1)
        for batch in batches:
            if marked is not None:
                batch = batch.filter(pa.array(marked.value[0][batch["key"].to_numpy() % MARKED]))
            for first, _, data, bounds in slices(batch["text"]):
                row, line, n, kind, numbers, begin = _lines(data, bounds, rarity.value)
                if marked is not None:
                    used = marked.value[1][(batch["key"].to_numpy()[row + first] ^ line) % MARKED]
                    numbers, row, line, kind = numbers[np.repeat(used, n)], row[used], line[used], kind[used]
                    n = n[used]
                if not len(row):
                    continue
                if marked is None:
                    long, bits = n > LONG, np.zeros((len(n), len(BITS)), dtype=np.uint64)
                    bits[:, :1] = _parities(numbers, begin, 1)
                    bits[long, 1:] = _parities(numbers[np.repeat(long, n)], np.cumsum(n[long]) - n[long], 3)
                    taken = np.where(n < LEAST_WORDS, 0, _prefix(n))
                    # A line's copies would only meet each other, so those just seen are left out.
                    fresh = np.zeros(len(kind), dtype=bool)
                    fresh[np.unique(kind, return_index=True)[1]] = True
                    fresh &= recent[kind % RECENT] != kind
                    recent[kind % RECENT] = kind
                    taken = np.where(fresh, taken, 0)
                    at = np.arange(taken.sum()) + np.repeat(begin - (np.cumsum(taken) - taken), taken)
                    shown, numbers = [pa.array(column) for column in bits.view(np.int64).T.copy()], numbers[at]
                else:
                    taken, shown = n, []
                at = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(at), batch["key"].take(at), *map(pa.array, (line, kind, n.astype(np.int32))), _list(pa.array(numbers.view(np.int64)), taken), *shown],
                    names=["doc_id", "key", "line", "kind", "n", "words", *BITS[: len(shown)]],
                )

    columns = f"{doc_id}, key long, line long, kind long, n int, words array<long>"
    folder = scratch_path(spark, "lines")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        # A saved table's size is known, so joins send small ones to every task.
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = saved(keyed.mapInArrow(scan, columns + "".join(f", {b} long" for b in BITS)), "lines")
    frequent = F.shiftright("word", HASH_BITS) >= int(2 * np.log2(TILE))
    met = lines.select("kind", "n", *BITS, F.posexplode("words").alias("place", "word"))
    met = met.select("kind", "n", *BITS, (F.col("n") - F.col("place") - 1).cast("int").alias("rest"), "word")
    met = tiles(met, "word", "kind", frequent)
    for turn in range(TURNS):
        now = met.where(F.pmod("word", F.lit(TURNS)) == turn).drop("word").repartition("tile")
        saved(now.mapInArrow(_partners, "a long, b long"), f"links/turn={turn}")
    groups = connected_components(spark.read.parquet(f"{folder}/links"), "a", "b").withColumnRenamed("node", "kind")

    # Lines with copies or partners, and where each comes first.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "line")
    kinds = lines.groupBy("kind").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    kinds = saved(kinds.join(groups, "kind", "left").where("copies > 1 or component is not null"), "kinds")
    sources = kinds.where("component is not null").select("component", F.col("first.key").alias("key"), F.col("first.line").alias("line"))
    marked = spark.sparkContext.broadcast((_marks(sources, F.col("key")), _marks(sources, F.col("key").bitwiseXOR(F.col("line")))))
    whole = keyed.mapInArrow(lambda batches: scan(batches, marked), columns).join(sources, ["key", "line"]).withColumn("unnamed", F.col("doc_id").isNull())
    later = tiles(whole, "component", "kind", counted=sources).repartition("tile").mapInArrow(_later, "kind long").distinct()

    again = saved(kinds.join(later.withColumn("later", F.lit(True)), "kind", "left").where("copies > 1 or later").select("kind", "first", "later"), "again")
    gone = lines.select("kind", "key", "line", place.alias("here")).join(again, "kind").where("later or here <> first")
    return saved(gone.groupBy("key").agg(F.collect_set("line").alias("removed")), "removed")


def document_key():
    """Tells documents apart by id and text."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated lines, all rows and columns kept.

    A text that loses all lines becomes empty; null and empty texts stay as they
    are.  A column ``n_chars``, if there is one, follows the text.
    """
    found = repeated_lines(documents)
    removed = found["removed"]
    # The difference of two sets takes one pass, however many lines go.
    left = lambda lines: F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines) - F.lit(1).cast("long")), removed)
    kept = lambda lines: F.array_join(F.transform(left(lines), lambda i: F.get(lines, i.cast("int"))), "\n")
    text = F.when(removed.isNull(), documents["text"]).otherwise(F.transform(F.array(F.split(documents["text"], "\n")), kept)[0])
    after = {c: documents[c] for c in documents.columns} | {"text": text}
    if "n_chars" in after:
        after["n_chars"] = F.when(removed.isNull(), documents["n_chars"]).otherwise(F.length(text))
    # Only documents that lose lines have to meet their numbers.
    marks = documents.sparkSession.sparkContext.broadcast(_marks(found, F.col("key")))

    @F.arrow_udf("boolean")
    def changed(key: pa.Array) -> pa.Array:
        return pa.array(marks.value[key.to_numpy() % MARKED])

    joined = documents.where(changed(document_key())).join(found, document_key() == found["key"], "left")
    others = documents.where(~changed(document_key()))
    return joined.select(*(column.alias(name) for name, column in after.items())).unionAll(others)
