"""The jobs of this subpackage over a folder of Parquet tables.

Each takes (spark, folder), applies one operator to the whole table and
returns one row per document, sequence or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import alignment as _alignment
from ledgerline.llm import decontamination as _decontamination
from ledgerline.llm import language as _language
from ledgerline.llm import line_dedup as _line_dedup
from ledgerline.llm import neighbours as _neighbours
from ledgerline.llm import ordered_packing as _ordered_packing
from ledgerline.llm import packing as _packing
from ledgerline.llm import scoring as _scoring
from ledgerline.llm import sharding as _sharding
from ledgerline.llm import simhash as _simhash
from ledgerline.llm import toxicity as _toxicity
from ledgerline.llm import training_order as _training_order
from ledgerline.session import scratch_path


#: Shards that training data is dealt into.
SHARDS = 8
#: Decides the order of training sequences.
ORDER_KEY = 20240607


def tokenizer_file() -> str:
    """The tokenizer that sequences are made with."""
    return _tokenizer("word_bpe_49k.json")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three of four folds."""
    documents = _table(spark, folder, "documents")
    model = _toxicity.train(documents, _table(spark, folder, "labels").where(_fold(4) != 2))
    found = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), _toxicity.toxicity(documents, model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= _toxicity.THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    documents = _table(spark, folder, "documents")
    model = _language.train(documents.where(_fold(4) != 2))
    found = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), _language.language(documents, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts stay together."""
    found = _sharding.shard_by_bytes(_table(spark, folder, "documents"), SHARDS)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return _packing.pack(_packing.pieces(_table(spark, folder, "documents"), tokenizer_file()))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to benchmark passages."""
    found = _decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        _decontamination.is_contaminated().alias("contaminated"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    found = _simhash.components(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return _neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document, learned from nine of ten folds."""
    found = _scoring.score(_table(spark, folder, "documents"), _fold(10) != 0)
    return found.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as shuffled token shards below the shared
    checkpoint folder; returns each sequence's place and checksum."""
    target = scratch_path(spark, "training-order")
    return _training_order.write_in_training_order(_table(spark, folder, "documents"), tokenizer_file(), target, key=ORDER_KEY)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier line resembles."""
    return _line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Where a byte-level tokenizer and one of pieces cut each document alike."""
    documents = _table(spark, folder, "documents")
    return _alignment.link_report(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def sequences_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents, in their order, in sequences of up to 2048 tokens."""
    return _ordered_packing.pack_in_order(_table(spark, folder, "documents"), tokenizer_file())
