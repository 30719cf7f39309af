"""Token sequences saved in the shuffled order in which training reads them.

Documents are joined end to end and cut into sequences of one length.  A keyed
Feistel network permutes the numbers of all sequences: it maps a power of four onto
itself, and a number that lands beyond the last sequence is mapped again until it
does not.  So every sequence has a slot of its own, found without sorting or moving
anything, and the same key gives the same order.

A shard holds a fixed range of slots: for each, its ids as raw little-endian numbers,
of two bytes if the vocabulary allows, and one zero byte.  All sequences take the same
number of bytes, so a reader finds any slot by arithmetic, reads on from there, and
resumes where it stopped.
"""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.text import mix
from ledgerline.llm.tokens import encoder

LENGTH = 2048
#: Sequences of a shard.
SHARD = 4096
END = 0
ROUNDS = 4


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Maps 0 ... count - 1 onto itself."""
    half = np.uint64(max(1, -(-(max(count, 2) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**64))
    slots = numbers.astype(np.uint64)
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


def id_bytes(tokenizer: str) -> int:
    """Bytes that hold any id of the tokenizer."""
    return 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4


def sequences(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """(part, place, n_tokens, ids): each task's documents, an end after each,
    joined and cut.  The last sequence of a task is filled up with ends, which
    ``n_tokens`` does not count.  A null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    kind = f"<u{id_bytes(tokenizer)}"

    def scan(batches):
        tokens, part, place, rest = encoder(shared.value), TaskContext.get().partitionId(), 0, np.zeros(0, dtype=np.uint32)

        def cut(ids, sizes):
            blobs = [x.tobytes() for x in ids.astype(kind).reshape(-1, length)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(blobs), pa.int64()), pa.array(np.arange(len(blobs)) + place), pa.array(sizes, pa.int64()), pa.array(blobs, pa.binary())],
                names=["part", "place", "n_tokens", "ids"],
            )

        for batch in batches:
            for _, ids, _ in tokens.encode(batch["text"], END):
                rest = np.concatenate([rest, ids])
                whole = len(rest) // length
                yield cut(rest[: whole * length], [length] * whole)
                place, rest = place + whole, rest[whole * length :]
        if len(rest):
            yield cut(np.append(rest, np.full(length - len(rest), END, dtype=np.uint32)), [len(rest)])

    return documents.select("text").mapInArrow(scan, "part long, place long, n_tokens long, ids binary")


def write_in_training_order(documents: DataFrame, tokenizer: str, folder: str, key: int, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """Writes ``folder``/shards and returns a row for each sequence: slot, shard,
    byte_offset in its shard, n_tokens and ids_crc32.

    ``folder`` must be new and in reach of all executors.  ``folder``/sequences
    keeps the sequences in corpus order, so that a lost task reads them again.
    No documents make no shards.
    """
    spark = documents.sparkSession
    sequences(documents, tokenizer, length).write.option("compression", "zstd").parquet(f"{folder}/sequences")
    saved = spark.read.parquet(f"{folder}/sequences")
    # One row for each task that cut sequences.
    sizes = saved.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    count = saved.count()

    @F.arrow_udf("long")
    def slot(number: pa.Array) -> pa.Array:
        return pa.array(permute(number.to_numpy(), count, key))

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x) for x in ids.to_pylist()], pa.int64())

    placed = saved.join(F.broadcast(offsets), "part").withColumn("slot", slot(F.col("_before") + F.col("place")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard))
    # The line writer adds its separator to each row and changes nothing else.
    shards = -(-count // shard) or 1
    stride = id_bytes(tokenizer) * length + 1
    ordered = placed.select("shard", "slot", F.col("ids").cast("string").alias("value")).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
    ordered.select("shard", "value").write.partitionBy("shard").option("lineSep", "\0").text(f"{folder}/shards")
    return placed.select("slot", "shard", (F.col("slot") % shard * stride).alias("byte_offset"), "n_tokens", checksum("ids").alias("ids_crc32"))


def read_from(spark: SparkSession, folder: str, slot: int, width: int, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """(ids) of the sequences of ``slot``'s shard from ``slot`` on, in order;
    ``width`` is the tokenizer's ``id_bytes``."""
    records = spark.sparkContext.binaryRecords(f"{folder}/shards/shard={slot // shard}", width * length + 1)
    return records.zipWithIndex().filter(lambda x: x[1] >= slot % shard).map(lambda x: (bytearray(x[0][:-1]),)).toDF("ids binary")
