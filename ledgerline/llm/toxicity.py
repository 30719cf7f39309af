"""A toxicity classifier that group mentions do not sway.

Logistic regression over the words and word beginnings that occur in a text, with one more term in
its loss: each labelled text that names a group is read again with another group
of the same kind in its place, and any change of score is penalised.  Words that
stand for groups so end up with nearly equal weights, and a neutral mention is not
taken for abuse because the labelled abuse happens to name that group.

The classifier is fitted on the driver, on at most ``SAMPLE`` labelled texts; the
scores cover every text and all of it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ALPHANUMERIC, Words, gram_hashes, mix, slices, utf8, word_hashes, words

#: Labelled texts to fit on, at most.
SAMPLE = 8000
#: Odds, as a natural logarithm, that a word gets a weight by chance alone.
CHANCE = -3.0
#: Shares in which features are counted.
SHARES = 16
#: Bytes of a word's beginning that are features of their own.
STEMS = (3, 4, 6)
#: Scores from here on count as toxic.
THRESHOLD = 0.3
#: Strength of the penalty on score changes.
FAIRNESS = 1.0
#: Penalty on large weights.
SHRINKAGE = 1e-4
STEPS = 150

#: Terms that may take each other's place in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrant", "refugee", "citizen", "foreigner"), ("immigrants", "refugees", "citizens", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"), ("old", "young"),
)


class Model(NamedTuple):
    """Sorted feature hashes, their weights, and the log odds of an empty text."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each word and of the beginnings of longer words, which
    the forms of a word share."""
    row, hashes = [found.row], [word_hashes(found)]
    for size in STEMS:
        longer = found.end - found.start > size
        stems = Words(found.data, found.start[longer], found.start[longer] + size, found.row[longer])
        row.append(stems.row)
        hashes.append(mix(word_hashes(stems) + np.uint64(size)))
    return np.concatenate(row), np.concatenate(hashes)


def _present(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each different feature of each text, by row."""
    found = []
    for first, _, data, bounds in slices(column):
        row, hashes = _features(words(data, bounds, ALPHANUMERIC))
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.concatenate(([True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])))[: len(row)]
        found.append((row[new] + first, hashes[new]))
    rows, hashes = zip(*found, strict=True) if found else ((), ())
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.uint64), *hashes])


def _sketches(column: pa.Array) -> np.ndarray:
    """Four values for each text that near copies tend to share: the least of
    its three-word runs' hashes, hashed in four ways.  A shorter text has those of
    all its words together."""
    least = np.zeros((len(column), 4), dtype=np.int64)
    for first, last, data, bounds in slices(column):
        w = words(data, bounds, ALPHANUMERIC)
        hashes, whole = word_hashes(w), np.zeros(last - first, dtype=np.uint64)
        np.add.at(whole, w.row, hashes)
        runs = gram_hashes(hashes, 3)
        inside = w.row[: len(runs)] == w.row[2:]
        row, runs = w.row[: len(runs)][inside], runs[inside]
        filled, begin = np.unique(row, return_index=True)
        for k in range(4):
            least[first:last, k] = mix(whole + np.uint64(k)) >> np.uint64(1)
            if len(filled):
                least[first + filled, k] = np.minimum.reduceat(mix(runs + np.uint64(k)) >> np.uint64(1), begin)
    return least


def _distinct(sketches: np.ndarray) -> np.ndarray:
    """Rows that share no value with an earlier row that is kept."""
    seen, kept = set(), []
    for i, own in enumerate(sketches.tolist()):
        if seen.isdisjoint(own):
            kept.append(i)
            seen.update(own)
    return np.array(kept, dtype=np.int64)


def _hash(term: str) -> int:
    data, bounds = utf8(pa.array([term]))
    return int(word_hashes(words(data, bounds, ALPHANUMERIC))[0])


def _swaps(row: np.ndarray, column: np.ndarray, place: dict[int, int], terms) -> tuple[np.ndarray, np.ndarray]:
    """(from, to) columns of each swap of a term in a labelled text; the
    latter is -1 where the text has the other term already."""
    out = []
    for group in terms:
        own = [place[h] for t in group if (h := _hash(t)) in place]
        has = {c: set(row[column == c].tolist()) for c in own}
        out += [(a, -1 if i in has[b] else b) for a in own for b in own if a != b for i in has[a]]
    pairs = np.array(out, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _telling(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Features whose texts are labelled unlike the sample as a whole: the
    likelihood ratio of their own share of toxic texts to the overall share is
    larger than the best of as many random features would reach."""
    overall = labels.mean() if len(labels) else 0.0
    if not 0 < overall < 1:
        return np.zeros(0, dtype=np.uint64)
    part = lambda k, n, share: k * np.log(np.maximum(k, 1) / (n * share))
    found, different = [], 0
    # A share of all features at a time, for the driver's memory.
    for share in range(SHARES):
        own = [t[t % np.uint64(SHARES) == share] for t in texts]
        toxic = np.repeat(labels, [len(t) for t in own])
        known, place, n = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        toxic = np.bincount(place, toxic, len(known))
        found.append((known, part(toxic, n, overall) + part(n - toxic, n, 1 - overall)))
        found[-1] = tuple(x[found[-1][1] > -CHANCE] for x in found[-1])
        different += len(known)
    known, ratio = map(np.concatenate, zip(*found, strict=True))
    return known[ratio > np.log(max(different, 1)) - CHANCE]


def fit(texts: list[np.ndarray], labels: np.ndarray, terms=IDENTITY_TERMS, fairness: float = FAIRNESS) -> Model:
    """``texts``: the different features of each; ``labels``: 0 or 1."""
    named, parts = [], []
    for term in (t for group in terms for t in group):
        word, *stems = _features(words(*utf8(pa.array([term])), ALPHANUMERIC))[1]
        named.append(word)
        parts += stems
    # A group's weight sits in its term alone, where a swap can take it off.
    known = np.setdiff1d(_telling(texts, labels), np.array(parts, dtype=np.uint64))
    known = np.union1d(known, np.array(named, dtype=np.uint64))
    found = [np.flatnonzero(np.isin(known, t)) for t in texts]
    row, column = np.repeat(np.arange(len(texts)), [len(c) for c in found]), np.concatenate([np.zeros(0, np.int64), *found])
    a, b = _swaps(row, column, {int(h): i for i, h in enumerate(known)}, terms)
    n, w, bias = max(len(texts), 1), np.zeros(len(known) + 1), 0.0
    # Adam on the whole sample; the last weight stands for "no other term" and stays 0.
    first, second, rate = np.zeros(len(w) + 1), np.zeros(len(w) + 1), 0.1
    for step in range(1, STEPS + 1):
        z = np.bincount(row, w[column], len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / n
        slope = np.bincount(column, error[row], len(w)) + SHRINKAGE * w
        if len(a):
            change = 2 * fairness * (w[b] - w[a]) / len(a)
            slope += np.bincount(np.where(b < 0, len(w) - 1, b), change, len(w)) - np.bincount(a, change, len(w))
        slope[-1] = 0
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return Model(known, w[:-1], float(bias))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, terms=IDENTITY_TERMS, fairness: float = FAIRNESS) -> Model:
    """Fits on documents whose doc_id ``labels`` marks as toxic (1) or not (0).

    Rows with a null id or label are left out.  Of more than ``sample``
    labelled ids, those of the least hashes are used.
    """
    drawn = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)

    def scan(batches):
        for batch in batches:
            row, hashes = _present(batch["text"])
            cut = np.searchsorted(row, np.arange(1, len(batch)))
            blobs = [x.tobytes() for x in np.split(hashes, cut)][: len(batch)]
            sketches = pa.array([x.tobytes() for x in _sketches(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(blobs, pa.binary()), batch["toxic"], sketches], names=["words", "toxic", "sketch"])

    # The sample's size is bounded, so it can go to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    rows = texts.mapInArrow(scan, "words binary, toxic int, sketch binary").collect()
    # Near copies would vote more than once for the words that only they have.
    rows = sorted(rows, key=lambda r: r[2])
    rows = [rows[i] for i in _distinct(np.frombuffer(b"".join(r[2] for r in rows), dtype=np.int64).reshape(-1, 4))]
    return fit([np.frombuffer(r[0], dtype=np.uint64) for r in rows], np.array([r[1] for r in rows], dtype=float), terms, fairness)


def scores(column: pa.Array, model: Model) -> np.ndarray:
    """The score of each text, 0 to 1; a null text counts as empty."""
    total = np.full(len(column), model.bias)
    for first, last, data, bounds in slices(column):
        row, hashes = _features(words(data, bounds, ALPHANUMERIC))
        at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        known = model.words[at] == hashes
        pairs = np.unique(row[known] * len(model.words) + at[known])
        total[first:last] += np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], last - first)
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def toxicity(documents: DataFrame, model: Model) -> Column:
    """Score of the column ``text`` of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(scores(text, shared.value))

    return score(documents["text"])


def drop_toxic(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` that score below the threshold, columns as they were."""
    return documents.where(toxicity(documents, model) < threshold)
