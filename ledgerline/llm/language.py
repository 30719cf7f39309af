"""Language identification by cross-parsing entropy.

A text is cut greedily into phrases, each the longest match with the labelled
text of a language.  A suffix automaton of that text knows all its substrings, so
one step per byte finds where each match ends.  The more a text looks like the
labelled text, the longer the matches: the language that needs the fewest phrases,
normalised by the bits that point into its labelled text, wins.

The automata are built on the driver from at most ``SAMPLE`` bytes a language.
Long texts are parsed in segments, all of them, side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import LOWER, slices

#: Bytes of labelled text per language, at most, and characters taken from a document
#: if the language has documents enough.
SAMPLE, PASSAGE = 16_000, 100
#: Bytes parsed from a fresh start.
SEGMENT = 256

UNKNOWN = "und"
#: States of an automaton: no match, and the start, where a match is empty.
NONE, START = 0, 1


class Model(NamedTuple):
    """Languages; the symbol of each byte; for each language an automaton
    (state and symbol to state) and the bits of a phrase."""

    languages: list[str]
    symbols: np.ndarray
    automata: list[np.ndarray]
    bits: list[float]


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the least automaton that accepts all substrings of
    ``text``; the last symbol stands for padding and never moves."""
    size = 2 * len(text) + 2
    step = np.zeros((size, symbols + 1), dtype=np.int32)
    length, link = [0] * size, [0] * size
    last, used = START, START + 1
    for symbol in text.tolist():
        new, used = used, used + 1
        length[new] = length[last] + 1
        at = last
        while at and not step[at, symbol]:
            step[at, symbol] = new
            at = link[at]
        if not at:
            link[new] = START
        else:
            target = int(step[at, symbol])
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy, used = used, used + 1
                step[copy], link[copy], length[copy] = step[target], link[target], length[at] + 1
                while at and step[at, symbol] == target:
                    step[at, symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    step[:, symbols] = np.arange(size)
    return step[:used]


def fit(samples: dict[str, str]) -> Model:
    """One automaton for each language's sample.  ASCII other than letters is
    one symbol, as are all bytes that no sample has."""
    texts = {k: LOWER[np.frombuffer(v.encode(), dtype=np.uint8)] for k, v in sorted(samples.items())}
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *texts.values()]))
    letters = [b for b in seen.tolist() if b >= 128 or 97 <= b <= 122]
    symbols = np.full(256, len(letters) + 1, dtype=np.uint8)
    symbols[:128] = 0
    symbols[letters] = np.arange(1, len(letters) + 1)
    automata = [suffix_automaton(symbols[t], len(letters) + 2) for t in texts.values()]
    return Model([*texts], symbols, automata, [float(np.log2(len(t) + 2)) for t in texts.values()])


def train(labelled: DataFrame, sample: int = SAMPLE, passage: int = PASSAGE) -> Model:
    """Fits on rows of ``text`` and ``lang``; a null in either leaves a row out.

    Of each language's different texts so many are drawn by a hash that passages of
    ``passage`` characters fill the sample, and another hash decides each passage's
    place.  If all texts together are too few for that, all are drawn and the
    passages are longer, up to whole texts.
    """
    rows = labelled.where("lang is not null and text is not null and length(text) > 0").select("lang", "text")
    chance = lambda seed: F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    texts = rows.select("lang", F.xxhash64("text").alias("_hash"), F.length("text").alias("_length")).distinct()
    total = lambda size: F.sum(F.least("_length", F.lit(size)))
    sizes = [passage << i for i in range((sample // passage).bit_length())]
    enough = F.coalesce(*(F.when(total(size) >= sample, size) for size in sizes), F.lit(sample))
    share = texts.groupBy("lang").agg(enough.alias("_passage"), (sample / total(passage)).alias("_share"))
    start = F.floor(chance(2) * F.greatest(F.length("text") - F.col("_passage") + 1, F.lit(1))).cast("int") + 1
    drawn = rows.join(F.broadcast(share), "lang").where(chance(1) < F.col("_share"))
    passages: dict[str, list[str]] = {}
    for lang, text in drawn.select("lang", F.substr("text", start, "_passage").alias("text")).distinct().collect():
        passages.setdefault(lang, []).append(text)
    return fit({k: " ".join(sorted(v))[:sample] for k, v in passages.items()})


def phrases(column: pa.Array, model: Model) -> np.ndarray:
    """Normalised phrases of each text by each language."""
    total = np.zeros((len(column), len(model.languages)))
    padding = model.automata[0].shape[1] - 1 if model.automata else 0
    for first, last, data, bounds in slices(column):
        size = np.diff(bounds)
        pieces = -(-size // SEGMENT)
        row = np.repeat(np.arange(last - first), pieces)
        place = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = bounds[row] + place * SEGMENT
        length = np.minimum(bounds[row + 1] - begin, SEGMENT)
        at = begin + np.arange(SEGMENT)[:, None]
        text = np.where(np.arange(SEGMENT)[:, None] < length, model.symbols[data[np.minimum(at, len(data) - 1)]], padding) if len(row) else at
        for k, (step, bits) in enumerate(zip(model.automata, model.bits, strict=True)):
            flat, width = step.ravel(), step.shape[1]
            state, ends = np.full(len(row), START), np.ones(len(row))
            for symbol in text:
                after = flat[state * width + symbol]
                missed = after == NONE
                ends += missed
                again = flat[START * width + symbol]
                state = np.where(missed, np.where(again == NONE, START, again), after).astype(np.int64)
            total[first:last, k] = np.bincount(row, ends, last - first) * bits
    return total


def language(documents: DataFrame, model: Model) -> Column:
    """(lang, score) of the column ``text`` of ``documents``: the best language
    and by which share it needs fewer phrases than the next.  A text that is null
    or has no letter is ``UNKNOWN`` with score 0; ties go to the first in order."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def parse(text: pa.Array) -> pa.Array:
        model = shared.value
        cost = phrases(text, model)
        if not model.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(text)), pa.array(np.zeros(len(text)))], ["lang", "score"])
        best = cost.argmin(axis=1)
        least = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)
        with np.errstate(invalid="ignore"):
            score = np.nan_to_num(1 - least[:, 0] / least[:, 1])
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(documents["text"].rlike(r"\p{L}"), F.lit(False)), parse(documents["text"])).otherwise(unknown)
