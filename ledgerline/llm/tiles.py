"""Groups of any size cut into tiles that one task can compare."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a group that meet in one tile at most, twice.
TILE = 4096
#: Large groups that are looked up by broadcast; more than these are joined.
FEW = 1 << 16


def tiles(
    df: DataFrame, key: str, by: str, may_be_large: Column | None = None, size: int = TILE, counted: DataFrame | None = None
) -> DataFrame:
    """``df`` dealt into tiles, named by the new column ``tile``, such that
    any two rows of equal ``key`` share one.

    A group of up to ``size`` rows is in one tile.  The rows of a larger one are
    dealt into parts by the hash of ``by``, and each pair of parts has a tile, so
    its comparisons spread over as many tasks.  Different groups may share a tile.
    ``may_be_large`` is true for all rows of any group above ``size``, if the caller
    knows that of others already.  ``counted`` has the groups' rows too, if they are
    cheaper to count there.
    """
    counted = df if counted is None else counted
    large = (counted if may_be_large is None else counted.where(may_be_large)).groupBy(key).count().where(F.col("count") > size)
    large = large.select(F.col(key).alias("_key"), F.ceil(F.col("count") / size).alias("_parts")).checkpoint()
    if large.count() <= FEW:
        large = F.broadcast(large)
    parts = F.coalesce("_parts", F.lit(1))
    own = F.pmod(F.xxhash64(by), parts)
    return (
        df.join(large, df[key] == large["_key"], "left")
        .select(*df.columns, own.alias("_own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("_other"))
        .select(*df.columns, F.hash(key, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("tile"))
    )


def spanning_pairs(
    tile: np.ndarray,
    linked: Callable[[np.ndarray, np.ndarray], np.ndarray],
    within: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Pairs of places that connect all rows which links within a tile connect.

    ``tile`` is sorted; ``linked(a, b)`` tells which places of ``a`` are linked to
    those of ``b``.  ``within(a, b)``, if given, is false where a place of ``a`` is linked
    neither to that of ``b`` nor to any behind it in the tile.  A tile gives fewer pairs
    than it has rows.
    """
    group = np.arange(len(tile))

    def root(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    pairs, left, step = [], np.arange(len(tile) - 1), 1
    while len(left := left[: np.searchsorted(left, len(tile) - step)]):
        left = left[tile[left] == tile[left + step]]
        if within is not None:
            left = left[within(left, left + step)]
        a = left[group[left] != group[left + step]]
        a = a[linked(a, a + step)]
        for i in a.tolist():
            x, y = root(i), root(i + step)
            if x != y:
                group[max(x, y)] = min(x, y)
                pairs.append((i, i + step))
        while len(a) and (group[group] != group).any():
            group = group[group]
        step += 1
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)
