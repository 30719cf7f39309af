"""Periodic runs of words inside texts, found with an enhanced suffix array.

A run is a stretch of words with period q (words q apart are equal) that cannot be
extended.  Its last square, two equal neighbours of q words, is followed by a word
that breaks the period.  So the suffixes at both halves share exactly q words, and
some split of the LCP array at depth q parts them.  Every split of an LCP interval has
a smaller side; for each suffix i there, the inverse suffix array tells whether i - q
or i + q lies on the other side.  That finds every such square once.  Moved to the left
as far as the period holds, a square becomes its run.

The texts of a slice are handled as one sequence whose words differ from text to text,
so no match crosses two texts.  Texts without a repeated passage long enough to come
from a run are left out first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import PRINTED, Words, gram_hashes, mix, utf8, word_hashes, words

#: Words of a run at least, and how often it holds its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Bytes of text handled at once; a longer text is handled alone.
SLICE = 1 << 19

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_ranks(s: np.ndarray) -> np.ndarray:
    """Rank of each suffix of ``s``, by doubling; settled suffixes are not sorted again."""
    n = len(s)
    order = np.argsort(s, kind="stable")
    ordered = s[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:n])
    size = np.diff(first, append=n)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(first, size)
    left, step = order[np.repeat(size > 1, size)], 1
    while len(left):
        second = np.where(left + step < n, rank[np.minimum(left + step, n - 1)] + 1, 0)
        key = rank[left] * (n + 1) + second
        by = np.argsort(key, kind="stable")
        left, key = left[by], key[by]
        before = rank[left]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        group = np.concatenate(([True], before[1:] != before[:-1]))
        place = np.arange(len(left))
        begin = np.maximum.accumulate(np.where(new, place, 0))
        rank[left] = before + begin - np.maximum.accumulate(np.where(group, place, 0))
        size = np.diff(np.flatnonzero(new), append=len(left))
        left = left[np.repeat(size > 1, size)]
        step *= 2
    return rank


def common(s: np.ndarray, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many values agree from ``a`` and ``b`` on, forwards (``way`` 1) or
    backwards (-1); looks at twice as many at each step."""
    total, left, width = np.zeros(len(a), dtype=np.int64), np.arange(len(a)), 4
    while len(left):
        far = total[left, None] + np.arange(width)
        x, y = a[left, None] + way * far, b[left, None] + way * far
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(s))
        equal = inside & (s[np.where(inside, x, 0)] == s[np.where(inside, y, 0)])
        whole = equal.all(axis=1)
        total[left] += np.where(whole, width, equal.argmin(axis=1))
        left, width = left[whole], 2 * width
    return total


def common_prefixes(s: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Shared words of each suffix and the one sorted before it; 0 for the first.

    A suffix whose preceding word equals that of its neighbour shares one word less
    than the suffix before it in the text, so only the others are compared.
    """
    n = len(s)
    near = np.where(rank > 0, order[np.maximum(rank - 1, 0)], -1)
    at = np.arange(n)
    follows = (at > 0) & (near > 0)
    follows[follows] = s[at[follows] - 1] == s[near[follows] - 1]
    compared = np.flatnonzero(~follows)
    found = np.zeros(n, dtype=np.int64)
    real = compared[near[compared] >= 0]
    found[real] = common(s, real, near[real], 1)
    source = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(found[source] - (at - source), 0)[order]


def sides(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that each entry of ``lcp`` splits: from the last smaller entry
    before it up to the next one that is not greater."""
    values, left, right, open_ = lcp.tolist(), [0] * len(lcp), [len(lcp)] * len(lcp), []
    for i, depth in enumerate(values):
        while open_ and values[open_[-1]] >= depth:
            right[open_.pop()] = i
        left[i] = open_[-1] if open_ else 0
        open_.append(i)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def last_squares(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square whose period ends with it."""
    rank = suffix_ranks(s)
    order = np.empty_like(rank)
    order[rank] = np.arange(len(s))
    lcp = common_prefixes(s, order, rank)
    left, right = sides(lcp)
    split = np.flatnonzero(lcp > 0)
    depth, left, right = lcp[split], left[split], right[split]
    lesser = split - left <= right - split
    begin, size = np.where(lesser, left, split), np.where(lesser, split - left, right - split)
    other, end = np.where(lesser, split, left), np.where(lesser, right, split)
    of = np.repeat(np.arange(len(split)), size)
    suffix = order[np.arange(len(of)) + np.repeat(begin - (np.cumsum(size) - size), size)]
    found = []
    for way in (-1, 1):
        partner = suffix + way * depth[of]
        inside = (partner >= 0) & (partner < len(s))
        place = rank[np.where(inside, partner, 0)]
        inside &= (place >= other[of]) & (place < end[of])
        found.append(np.stack([np.minimum(suffix, partner)[inside], depth[of][inside]]))
    start, period = np.concatenate(found, axis=1)
    return start, period


def runs(s: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """(start, length, smallest period) of the runs of ``s``, by start and period."""
    start, period = last_squares(s)
    end, found = start + 2 * period, []
    # A run's squares of a multiple of its period end where it ends: shortest period first.
    order = np.lexsort((period, end))
    start, period, end = start[order], period[order], end[order]
    while len(end):
        first = np.concatenate(([True], end[1:] != end[:-1]))
        begin = start[first] - common(s, start[first] - 1, start[first] + period[first] - 1, -1)
        found.append(np.stack([begin, end[first] - begin, period[first]], axis=1))
        of = np.cumsum(first) - 1
        left = ~first & ((period % period[first][of] != 0) | (start < begin[of]))
        start, period, end = start[left], period[left], end[left]
    table = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    table = table[(table[:, 1] >= least) & (table[:, 1] >= periods * table[:, 2])]
    return table[np.lexsort((table[:, 2], table[:, 0]))]


def _repeating(found: Words, hashes: np.ndarray, least: int, periods: int) -> np.ndarray:
    """The rows in which some passage as long as a run's repeat occurs twice."""
    size = min(max(least - q, (periods - 1) * q) for q in range(1, least + 1))
    grams = gram_hashes(hashes, size)
    row = found.row[: len(grams)]
    inside = row == found.row[size - 1 :]
    key = np.sort(mix(grams[inside] ^ mix(row[inside].astype(np.uint64) + np.uint64(1))))
    again = np.unique(key[1:][key[1:] == key[:-1]])
    if not len(again):
        return np.zeros(0, dtype=np.int64)
    key = mix(grams ^ mix(row.astype(np.uint64) + np.uint64(1)))
    return np.unique(row[inside & np.isin(key, again)])


def _joined(found: Words, kept: np.ndarray, rows: int) -> pa.Array:
    """The kept words of each row, joined by one space."""
    start, end, row = found.start[kept], found.end[kept], found.row[kept]
    size = end - start + 1
    stop = np.cumsum(size)
    at = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - (stop - size), size)
    text = np.append(found.data, np.uint8(32))[at]
    text[stop - 1] = 32
    # No space follows a row's last word.
    last = np.flatnonzero(np.append(row[1:] != row[:-1], True)[: len(row)])
    text = np.delete(text, stop[last] - 1)
    total = np.bincount(row, size, rows).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(total - (total > 0)))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), rows, [None, pa.py_buffer(bounds), pa.py_buffer(text)]).cast(pa.string())


def _scan(column: pa.Array, least: int, periods: int):
    """(word counts, runs, collapsed texts) of a slice of texts at a time."""
    data, bounds = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE, side="right")) - 1)
        edges = bounds[first : last + 1] - bounds[first]
        found = words(data[bounds[first] : bounds[last]], edges, PRINTED)
        hashes, rows = word_hashes(found), last - first
        n = np.bincount(found.row, minlength=rows)
        some = np.isin(found.row, _repeating(found, hashes, least, periods))
        at = np.flatnonzero(some)
        _, letter = np.unique(hashes[at], return_inverse=True)
        table = runs(found.row[at] * (len(at) + 1) + letter, least, periods)
        row = found.row[at[table[:, 0]]] if len(table) else table[:, 0]
        start, length, period = at[table[:, 0]] if len(table) else table[:, 0], table[:, 1], table[:, 2]
        # Words behind the first period of a run repeat it.
        change = np.zeros(len(found.row) + 1, dtype=np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        sizes = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=rows)))).astype(np.int32)
        values = [pa.array(x.astype(np.int64)) for x in (start - (np.cumsum(n) - n)[row], length, period)]
        spans = pa.ListArray.from_arrays(pa.array(sizes), pa.StructArray.from_arrays(values, fields=list(RUNS.value_type)))
        yield pa.array(n), spans, _joined(found, kept, rows)
        first = last


def periodic_runs(
    documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), least: int = LEAST_WORDS, periods: int = LEAST_PERIODS
) -> DataFrame:
    """One row per document: the ``keep`` columns, ``n_words``, ``runs`` and
    ``collapsed``.

    Words stand between ASCII white space and are compared as they are.  ``runs``
    lists (start, length, period), in words from 0, of each run of at least ``least``
    words and ``periods`` periods, by start and period.  ``collapsed`` is the text
    without what repeats a run's first period, its words joined by one space.  A null
    or empty text has no words, no runs and an empty ``collapsed``.  Repeated rows each
    return.  Each text is handled whole by one task, in memory proportional to it.
    """

    def scan(batches):
        for batch in batches:
            first = 0
            for n, found, collapsed in _scan(batch["_text"], least, periods):
                own = [batch[c].slice(first, len(n)) for c in keep]
                yield pa.RecordBatch.from_arrays([*own, n, found, collapsed], names=[*keep, "n_words", "runs", "collapsed"])
                first += len(n)

    kept = documents.select(*keep, F.col("text").alias("_text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(scan, f"{types}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def longest_run(runs: str) -> F.Column:
    """The run with most periods, the earliest if several; null if there is none."""
    more = lambda r, best: r["length"] * best["period"] > best["length"] * r["period"]
    return F.aggregate(runs, F.get(runs, 0), lambda best, r: F.when(more(r, best), r).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, its number of runs, its most repetitive run, and checksums
    of all its runs (a line ``start,length,period`` each) and of its collapsed text."""
    found = periodic_runs(documents).withColumn("best", longest_run("runs"))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
