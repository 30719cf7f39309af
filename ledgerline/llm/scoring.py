"""Documents scored by prediction by partial matching, learned from the corpus.

A trie of byte contexts, up to ``ORDER`` bytes deep, counts what followed each
context in the training texts.  The next byte's probability comes from the longest
context that knows it; each context that does not costs an escape and excludes the
bytes seen there further down.  Of every different byte's count in a context, half a
time is set aside for the escape.
A document's score is the log10 probability of all its bytes in a row.

The trie grows with the corpus and is never in one place.  Texts are dealt into
blocks of bounded size.  A block sends the runs of bytes it contains, with their
counts in training texts, to the trie's parts, which add up the counts of all blocks
and answer each with the probabilities of its own runs.  The same exchange finds
each word's frequency for a unigram baseline.  Only contexts of up to two bytes go
to every task: there cannot be more than 2**24 runs of three bytes.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import PRINTED, mix, word_hashes, words

ORDER = 5
#: Contexts of this many bytes decide the part of the trie; shorter ones are everywhere.
SHARED = 3
#: Bytes of text in a block, about.
BLOCK = 4 << 20
#: A text's last symbol, and what stands before its first.
END = b"\n"
#: The end of a text among word hashes.
END_WORD = np.uint64(1)
#: Added to each word's count in the baseline.
SMOOTHING = 0.1

RUNS, WORDS = 0, 1


def _streams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words joined by one space, an end after each text and
    ``ORDER`` ends before it; and where each text's symbols begin."""
    each = [b" ".join((t or "").encode().lower().split()) + END for t in texts]
    size = np.array([len(x) + ORDER for x in each], dtype=np.int64)
    data = np.frombuffer(b"".join(END * ORDER + x for x in each), dtype=np.uint8)
    return data, np.cumsum(size) - size + ORDER


def _runs(data: np.ndarray, begin: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``size`` bytes up to each symbol as a number, and each text's
    first place among them."""
    codes = np.zeros(len(data), dtype=np.uint64)
    for i in range(size):
        codes[i:] |= data[: len(data) - i].astype(np.uint64) << np.uint64(8 * i)
    real = np.ones(len(data), dtype=bool)
    real[(begin[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return codes[real], begin - ORDER * np.arange(1, len(begin) + 1)


def _tally(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, sorted, and the sum of each one's weights."""
    if not len(keys):
        return keys, np.zeros(0, dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(weights[order].astype(np.int64), first)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key; 0 for those that are not there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Contexts:
    """What followed the contexts of one length: counts by run, and for each
    context their sum and the number of different bytes."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        seen = counts > 0
        self.runs, self.counts = runs[seen], counts[seen]
        self.keys, self.total = _tally(self.runs >> np.uint64(8), self.counts)
        self.different = _tally(self.runs >> np.uint64(8), np.ones(len(self.runs)))[1]


def _low_bytes(runs: np.ndarray, n: int) -> np.ndarray:
    return runs & np.uint64((1 << 8 * n) - 1)


def log_probabilities(runs: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the last byte's probability after the others, for each run of
    ``ORDER + 1`` bytes; ``short``: all runs of ``SHARED`` bytes and counts."""
    levels = [Contexts(*_tally(_low_bytes(short[0], n + 1), short[1])) for n in range(SHARED)]
    levels += [Contexts(*_tally(_low_bytes(runs, n + 1), counts)) for n in range(SHARED, ORDER + 1)]
    result, open_ = np.zeros(len(runs)), np.ones(len(runs), dtype=bool)
    for n in range(ORDER, -1, -1):
        level, key = levels[n], _low_bytes(runs, n + 1)
        context = key >> np.uint64(8)
        total, different = _find(level.keys, level.total, context), _find(level.keys, level.different, context)
        if n < ORDER:
            # Bytes known to the longer context are out: take their counts off.
            longer = levels[n + 1]
            out = _tally(longer.runs >> np.uint64(8), _find(level.runs, level.counts, _low_bytes(longer.runs, n + 1)))[1]
            context = _low_bytes(runs, n + 2) >> np.uint64(8)
            total = total - _find(longer.keys, out, context)
            different = different - _find(longer.keys, longer.different, context)
        count = _find(level.runs, level.counts, key)
        able = open_ & (different > 0)
        result[able] += np.log10(np.where(count > 0, 2 * count - 1, different)[able] / (2 * total[able]))
        open_ &= ~(able & (count > 0))
    result[open_] -= math.log10(max(1, 256 - len(levels[0].runs)))
    return result


def _contents(table: pa.Table, parts: int):
    """A block's symbols and words: for each kind all of them, where each
    text's begin, the different ones by part of the trie, and their parts."""
    texts = table["text"].to_pylist()
    data, begin = _streams(texts)
    train = table["train"].to_numpy()
    runs, first = _runs(data, begin, ORDER + 1)
    size = np.diff(np.append(first, len(runs)))
    # The lowest bit tells training texts apart, so one sort counts both.
    marked = np.sort(runs << np.uint64(1) | np.repeat(train, size).astype(np.uint64))
    new = np.flatnonzero(np.concatenate(([True], marked[1:] != marked[:-1]))) if len(marked) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(marked))) * (marked[new] & np.uint64(1)).astype(np.int64)
    known, counts = _tally(marked[new] >> np.uint64(1), times)
    part = mix(_low_bytes(known >> np.uint64(8), SHARED)) % np.uint64(parts)
    yield RUNS, runs, first, known, counts, part
    edges = np.append(begin, len(data) + ORDER) - ORDER
    found = words(data, edges, PRINTED)
    hashes = np.concatenate([word_hashes(found), np.full(len(texts), END_WORD)])
    row = np.concatenate([found.row, np.arange(len(texts))])
    known, counts = _tally(hashes, train[row])
    yield WORDS, hashes, row, known, counts, known % np.uint64(parts)


def _send(block: int, table: pa.Table, parts: int) -> pa.Table:
    """What a block asks and tells each part of the trie."""
    rows = []
    for kind, _, _, known, counts, part in _contents(table, parts):
        order = np.argsort(part, kind="stable")
        cut = np.searchsorted(part[order], np.arange(parts + 1))
        known, counts = known[order], counts[order]
        rows += [(block, i, kind, known[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(cut, cut[1:], strict=False))]
    return pa.table(list(zip(*rows, strict=True)), schema=pa.schema([("block", pa.int64()), ("part", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))


def _answer(table: pa.Table, short) -> pa.Table:
    """One part's replies: a value for each key of each block, in its order,
    and how many training words the part has in all and how many differ."""
    each = [np.frombuffer(x, dtype=np.uint64) for x in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, dtype=np.int64) for x in table["counts"].to_pylist()])
    known, counts = _tally(np.concatenate(each), counts)
    of_words = table["kind"][0].as_py() == WORDS
    values = counts if of_words else log_probabilities(known, counts, short.value)
    replies = [values[np.searchsorted(known, x)].astype(np.int64 if of_words else np.float32).tobytes() for x in each]
    total, different = (int(counts.sum()), int((counts > 0).sum())) if of_words else (0, 0)
    n = len(each)
    return pa.table(
        [table["block"], table["part"], table["kind"], pa.array(replies, pa.binary()), pa.array([total] * n), pa.array([different] * n)],
        names=["block", "part", "kind", "reply", "total", "different"],
    )


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``_find`` for many short keys that repeat: sorted a page at a time, so
    each different key of a page is looked up once."""
    found, page = np.empty(len(wanted), dtype=values.dtype), 1 << 16
    for i in range(0, len(wanted), page):
        part = np.sort(wanted[i : i + page] << np.uint64(16) | np.arange(len(wanted[i : i + page]), dtype=np.uint64))
        key = part >> np.uint64(16)
        new = np.concatenate(([True], key[1:] != key[:-1]))
        at = np.searchsorted(keys, key[new])
        found[i + (part & np.uint64(0xFFFF)).astype(np.int64)] = values[at][np.cumsum(new) - 1]
    return found


def _score(table: pa.Table, replies: pa.Table, parts: int) -> pa.Table:
    """Scores of a block's texts, from the replies to it."""
    if not table.num_rows:
        return pa.table([table["doc_id"], table["train"], *[pa.array([], t) for t in (pa.int64(),) * 3 + (pa.float64(),) * 2]], names=RESULT)
    out = {}
    order = np.lexsort((replies["part"].to_numpy(), replies["kind"].to_numpy()))
    kinds = replies["kind"].to_numpy()[order]
    blobs = replies["reply"].take(pa.array(order)).to_pylist()
    for kind, every, where, known, _, part in _contents(table, parts):
        own = b"".join(b for b, k in zip(blobs, kinds, strict=True) if k == kind)
        values = np.empty(len(known), dtype=np.int64 if kind == WORDS else np.float32)
        values[np.argsort(part, kind="stable")] = np.frombuffer(own, dtype=values.dtype)
        if kind == RUNS:
            out["score"] = np.add.reduceat(_look_up(known, values, every).astype(np.float64), where)
        else:
            count = values[np.searchsorted(known, every)]
            out["n_tokens"] = np.bincount(where, minlength=table.num_rows)
            out["n_known"] = np.bincount(where, count > 0, table.num_rows).astype(np.int64)
            out["base_score"] = np.bincount(where, np.log10(count + SMOOTHING), table.num_rows)
    total, different = (sum(replies[c].to_pylist()) for c in ("total", "different"))
    out["base_score"] -= out["n_tokens"] * math.log10(total + SMOOTHING * (different + 1))
    out["train_tokens"] = np.full(table.num_rows, total)
    return pa.table([table["doc_id"], table["train"], *(pa.array(out[c]) for c in RESULT[2:])], names=RESULT)


RESULT = ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def _short_runs(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``SHARED`` bytes in training texts, and how often each occurs."""

    def count(batches):
        total = np.zeros(1 << 8 * SHARED, dtype=np.uint32)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                runs = np.sort(_runs(*_streams(batch["text"][i : i + 1000].to_pylist()), SHARED)[0])
                new = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))
                total[runs[new]] += np.diff(np.append(new, len(runs))).astype(np.uint32)
        runs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(total[runs].astype(np.int64))], names=["run", "n"])

    rows = documents.where("train").select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    table = rows.toArrow().sort_by("run")
    return table["run"].to_numpy().astype(np.uint64), table["n"].to_numpy()


def score(documents: DataFrame, is_training: Column) -> DataFrame:
    """One row for each document: doc_id, ``train`` (whether it was learned
    from), ``n_tokens`` (words and one end), ``n_known`` (those that training texts
    have), ``train_tokens`` (all training tokens), ``base_score`` (log10 probability by
    word frequency) and ``score`` (by the trie).

    A null text counts as empty: its end is scored.  A null ``is_training`` counts
    as false.  Repeated rows each return; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.coalesce(is_training, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK
    parts = math.ceil(7 * math.sqrt(blocks))
    short = documents.sparkSession.sparkContext.broadcast(_short_runs(rows))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks).cast("long")))
    sent = dealt.groupBy("block").applyInArrow(
        lambda key, table: _send(key[0].as_py(), table, parts), "block long, part int, kind int, keys binary, counts binary"
    )
    replies = sent.groupBy("part", "kind").applyInArrow(
        lambda table: _answer(table, short), "block long, part int, kind int, reply binary, total long, different long"
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        partial(_score, parts=parts),
        f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
