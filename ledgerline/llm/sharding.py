"""Shards of nearly equal size from groups that must stay together.

Karmarkar-Karp differencing: every item starts as a partition of its own, with
all of its bytes in one shard.  The two partitions of the widest spread are joined
again and again, the fullest shard of one with the emptiest of the other, until
one partition is left.

Only groups above a ``FINE``-th of all bytes are items by themselves, so there are
fewer than ``FINE``.  The others are bundled by hash, into bundles whose sizes fall
by halves: the large ones fill what large groups leave open, the small ones even
out the rest.  Their number is bounded too, so differencing runs on the driver
whatever the size of the table; documents are only counted, summed and looked up.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.numbering import number_in_groups
from ledgerline.session import checkpoint_root

FINE = 1 << 14
#: Series of bundles; each has one bundle of every size.
SERIES = 128


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item."""
    if not sizes:
        return []
    # A node is an item or joins two nodes; a slot of it holds one slot of each.
    joined: list[tuple] = []
    heap = [(-size, i, (size,) + (0,) * (shards - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, full = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        sums = [x + y for x, y in zip(full, reversed(other), strict=True)]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        least = sums[order[-1]]
        joined.append((a, b, order))
        heapq.heappush(heap, (least - sums[order[0]], len(sizes) + len(joined) - 1, tuple(sums[i] - least for i in order)))
    held = {heap[0][1]: list(range(shards))}
    for node in range(len(sizes) + len(joined) - 1, len(sizes) - 1, -1):
        a, b, order = joined[node - len(sizes)]
        held[a], held[b] = [0] * shards, [0] * shards
        for shard, slot in zip(held.pop(node), order, strict=True):
            held[a][slot] = held[b][shards - 1 - slot] = shard
    return [held[i][0] for i in range(len(sizes))]


def shard_by_bytes(documents: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``documents``.

    A document counts its UTF-8 bytes and one more.  Rows of equal text share a
    shard; a null text counts as empty.  ``slot`` numbers the rows of a shard
    from 0, by doc_id; repeated rows each get one.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text")
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("_text", "text_crc32").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") > total / FINE).orderBy("_text", "text_crc32").collect()
    # The trailing zeros of a hash: each number of them is half as frequent as the one before.
    draw = F.xxhash64("_text", "text_crc32")
    halvings = F.bit_count(draw.bitwiseAND(-draw) - 1)
    bundle = (F.pmod(F.shiftright(F.xxhash64("text_crc32", "_text"), 8), F.lit(SERIES)) * 64 + halvings).cast("int")
    schema = "_large long, _crc long, _shard int"
    spark = documents.sparkSession
    of_large = lambda shard: F.broadcast(spark.createDataFrame([(r[0], r[1], s) for r, s in zip(large, shard, strict=True)], schema))
    same = (F.col("_text") == F.col("_large")) & (F.col("text_crc32") == F.col("_crc"))
    small = rows.join(of_large([0] * len(large)), same, "left_anti").groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("bytes"))
    small = small.orderBy("bundle").collect()
    placed = difference([r["bytes"] for r in large] + [r["bytes"] for r in small], shards)
    of_bundle = spark.createDataFrame(
        [(r["bundle"], s) for r, s in zip(small, placed[len(large):], strict=True)], "_bundle int, _other int"
    )
    found = (
        rows.join(of_large(placed[: len(large)]), same, "left")
        .join(F.broadcast(of_bundle), bundle == F.col("_bundle"), "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_shard", "_other").alias("shard"))
    )
    return number_in_groups(found, "shard", ["doc_id", "text_crc32"], "slot")
