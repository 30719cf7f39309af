"""Words of whole Arrow batches as numpy arrays.

A batch of texts is one run of UTF-8 bytes with an offset for each row, so
lower-casing, splitting and hashing need no loop over rows or words.  Callers
work through a batch in slices of a fixed size (``slices``), which bounds
memory whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of letters and digits: 0-9, a-z and all non-ASCII text.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: Bytes of words between ASCII white space.
PRINTED = np.ones(256, dtype=bool)
PRINTED[[32, *range(9, 14)]] = False

_SEEDS = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Word boundaries in ``data`` and, for each word, the row it is in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; nulls count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0] if len(bounds) else np.zeros(1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, lower-cased bytes, offsets) of each
    slice of whole rows."""
    if not len(column):
        return
    data, bounds = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, last, LOWER[data[bounds[first] : bounds[last]]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes of a kind; no run crosses a row."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    return Words(data, start, end, np.searchsorted(bounds, start, side="right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept for the next slice."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def word_hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words in any batch.

    A polynomial in the bytes: the sum over a word is the difference of two
    prefix sums, brought to a common origin by the inverse power.
    """
    n = len(found.data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_SEEDS[found.data] * _power_table(_BASE, n), dtype=np.uint64, out=sums[1:])
    total = (sums[found.end] - sums[found.start]) * _power_table(_INVERSE, n + 1)[found.start]
    return mix(total + (found.end - found.start).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)
