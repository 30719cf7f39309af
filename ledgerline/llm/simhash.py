"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents of equal fingerprint are one node.  Fingerprints at most
``max_distance`` bits apart agree on at least two of ``max_distance + 2`` blocks
of bits, so fingerprints meet in one group for each pair of blocks.  In a group,
each has a table row of its Hamming distances to ``PIVOTS`` reference
fingerprints: by the triangle inequality, two rows that differ by more than
``max_distance`` anywhere cannot belong to a link.  Pairs that survive are
verified bit by bit.  A group returns no more links than it needs to connect its
members, and components of the links are joined across groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tiles import spanning_pairs, tiles
from ledgerline.operators.components import connected_components
from ledgerline.session import checkpoint_root

SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42

#: Reference fingerprints: the more, the fewer pairs are left to verify.
PIVOTS = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 16, dtype=np.uint64)

#: Shingle hashes whose bits are counted at once.
COUNTED = 1 << 15


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit i is 1 if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate(([0], end[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(start[: len(words) - size + 1].tolist(), end[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[i : i + COUNTED].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, keep: list[Column], shingle: int = SHINGLE) -> DataFrame:
    """The ``keep`` columns and ``fingerprint`` (its 64 bits as a long)."""
    kept = documents.select(*keep, F.col("text").alias("_text"))
    names = kept.columns[:-1]

    def scan(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in map(pa.StringScalar.as_py, batch["_text"])), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(found.view(np.int64))], names=[*names, "fingerprint"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(scan, f"{types}, fingerprint long")


def _blocks(max_distance: int) -> list[Column]:
    """A group key for each pair of blocks: the bits of both, and which they are."""
    n = max_distance + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    return [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))
    ]


def _spanning_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """For each tile, links that connect all fingerprints connected in it."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    tile, bits = table["tile"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
    order = np.lexsort((bits, tile))
    tile, bits = tile[order], bits[order]
    distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)

    def linked(a, b):
        able = np.ones(len(a), dtype=bool)
        for pivot in distances.T:
            able[able] = np.abs(pivot[a[able]] - pivot[b[able]]) <= max_distance
        able[able] = np.bitwise_count(bits[a[able]] ^ bits[b[able]]) <= max_distance
        return able

    pairs = bits.view(np.int64)[spanning_pairs(tile, linked)]
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_duplicates(fingerprinted: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Adds ``component_id``, the smallest doc_id that links reach, and ``root``, a
    fingerprint, to rows of ``doc_id`` and ``fingerprint``.

    Only ``root`` tells components apart, as unrelated documents may share a doc_id.
    Equal fingerprints are linked.  A null doc_id takes part but names no
    component, unless all others in it are null too; then the name is null.
    """
    nodes = fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    met = nodes.select("fingerprint", F.explode(F.array(*_blocks(max_distance))).alias("key"))
    dealt = tiles(met, "key", "fingerprint").select("tile", "fingerprint").repartition("tile")
    links = dealt.mapInArrow(partial(_spanning_links, max_distance=max_distance), "a long, b long")
    found = connected_components(links, "a", "b")
    rooted = nodes.join(found, nodes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    return fingerprinted.join(rooted.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def components(documents: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, doc_id, component_id) for every row of ``documents``.

    A null or empty text has fingerprint 0, linked like any other.  Repeated
    rows each return.  Columns other than doc_id and text are ignored.
    """
    checkpoint_root(documents.sparkSession)
    return near_duplicates(fingerprints(documents, [F.col("doc_id")], shingle).checkpoint(), max_distance).drop("root")


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with one row of each component: that of the smallest
    doc_id (null last), and of rows that repeat it, one."""
    checkpoint_root(documents.sparkSession)
    text = F.xxhash64("text", F.col("text").isNull())
    found = near_duplicates(fingerprints(documents, [F.col("doc_id"), text.alias("_hash")], shingle).checkpoint(), max_distance)
    rows = found.groupBy("root", "doc_id", "_hash").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("null"), "doc_id", "_hash", "_rows")).alias("_kept")
    kept = rows.groupBy("root").agg(first).select(
        F.col("_kept.doc_id").alias("_id"), F.col("_kept._hash").alias("_hash"), F.col("_kept._rows").alias("_rows")
    ).checkpoint()
    same = documents["doc_id"].eqNullSafe(kept["_id"]) & (text == kept["_hash"])
    once = documents.join(kept.where("_rows = 1"), same, "left_semi")
    repeated = documents.join(kept.where("_rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(repeated)
