"""Nearest neighbours by a block matrix join in small integers.

Queries and candidates are dealt into blocks, and each pair of blocks is one task's
work.  Vectors are rounded to 8-bit integers there, so a tile of all their products
is one exact matrix product, and the rounding errors bound how far each product is
off.  Only pairs whose upper bound reaches the ``k``-th best lower bound survive;
they are computed again from the original numbers in double precision.  Each block
keeps a heap of ``k`` for each query, and the heaps are merged at the end.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of candidates; what one task holds.
QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 32768
#: Rows and columns of a tile, and pairs computed again at once.
TILE_ROWS, TILE_COLUMNS, EXACT = 256, 8192, 1 << 16


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, their lengths and those of what was lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None])
    lost = np.linalg.norm(vectors - small * scale[:, None], axis=1)
    # Products of 8-bit numbers add up exactly in floats of 24 bits, up to this width.
    kind = np.float32 if vectors.shape[1] * 127**2 < 2**24 else np.float64
    return small.astype(kind), scale, np.linalg.norm(vectors, axis=1), lost


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best; of equal scores the smaller ids."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order], side="left")
    return order[np.arange(len(order)) - first < k]


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest candidates of a block for each query of a block."""
    found = []
    if queries.num_rows and candidates.num_rows:
        a, b = _matrix(queries["vector"]), _matrix(candidates["vector"])
        own, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
        small_b, scale_b, length_b, lost_b = _rounded(b)
        for i in range(0, len(a), TILE_ROWS):
            rows = slice(i, i + TILE_ROWS)
            small, scale, length, lost = _rounded(a[rows])
            n = len(small)
            heap = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            floor = np.full(n, -np.inf)
            for j in range(0, len(b), TILE_COLUMNS):
                cols = slice(j, j + TILE_COLUMNS)
                about = (small @ small_b[cols].T) * scale[:, None] * scale_b[cols]
                error = length * lost_b[cols].max() + lost * (length_b[cols] + lost_b[cols]).max()
                error += 1e-6 * length * length_b[cols].max()
                # A query may meet its own id any number of times; that takes no place.
                about[own[rows, None] == ids[cols]] = -np.inf
                if about.shape[1] >= k:
                    floor = np.maximum(floor, np.partition(about, -k, axis=1)[:, -k] - error)
                q, c = np.nonzero(about >= (floor - error)[:, None])
                other = own[i + q] != ids[j + c]
                q, c = q[other], c[other]
                exact = [
                    np.einsum("ij,ij->i", a[i + q[s : s + EXACT]], b[j + c[s : s + EXACT]]) for s in range(0, len(q), EXACT)
                ]
                joined = [np.concatenate(x) for x in zip(heap, (q, ids[j + c], np.concatenate([np.zeros(0), *exact])), strict=True)]
                kept = _best(*joined, k)
                heap = tuple(x[kept] for x in joined)
                full = np.bincount(heap[0], minlength=n) == k
                worst = np.full(n, np.inf)
                np.minimum.at(worst, heap[0], heap[2])
                floor = np.where(full, np.maximum(floor, worst), floor)
            found.append((heap[0] + i, heap[1], heap[2]))
    q, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
    named = [queries[c].take(pa.array(q)) for c in ("id", "key")]
    return pa.table([*named, pa.array(ids), pa.array(scores)], names=["query_id", "key", "vec_id", "score"])


def vectors(embeddings: DataFrame) -> DataFrame:
    """(id, vector) of rows fit for search: an id, and finite numbers that are
    not all zero.  All others are left out."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    fit = F.col("vec_id").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    return embeddings.where(fit).select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` selects,
    the ``k`` other rows of largest inner product, nearest first.

    Rows with the query's vec_id are never its neighbours; ties go to the smaller
    vec_id.  Vectors meet only vectors of their own width.  A repeated row is found
    as often as it is there, but as a query it counts once.
    """
    rows = vectors(embeddings).withColumn("width", F.size("vector"))
    asked = vectors(embeddings.where(is_query)).withColumn("width", F.size("vector")).distinct()
    n, m = rows.count(), asked.count()
    across, down = max(1, -(-n // CANDIDATE_BLOCK)), max(1, -(-m // QUERY_BLOCK))
    spread = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    key = F.xxhash64("id", "vector")
    queries = asked.select("id", "vector", "width", key.alias("key"), F.pmod(key, F.lit(down)).alias("down"), spread(across).alias("across"))
    block = F.pmod(F.xxhash64("id"), F.lit(across))
    candidates = rows.select("id", "vector", "width", block.alias("across"), spread(down).alias("down"))
    tiles = ["width", "down", "across"]
    found = queries.groupBy(*tiles).cogroup(candidates.groupBy(*tiles)).applyInArrow(
        partial(_search, k=k), "query_id long, key long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
