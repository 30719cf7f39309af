"""CRM export files.

Each export is one Parquet file (or folder of files) per table under a source
folder, named after the table.  Files are always read with the declared
schemas: a column whose type drifts fails the read instead of being coerced
silently.  Reads are lazy, so filters and projections of the operators reach
the Parquet scan (row-group skipping and column pruning).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import (
    PAYMENT_RECEIPTS,
    RAW_CUSTOMERS,
    RAW_SUBSCRIPTIONS,
    RAW_TRANSACTIONS,
    TRANSACTION_UPDATES,
)

EXPORT_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
    "raw_transactions": RAW_TRANSACTIONS,
    "transaction_updates": TRANSACTION_UPDATES,
    "payment_receipts": PAYMENT_RECEIPTS,
}


def export_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One export file, read with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(export_path(source_dir, name))


@dataclass(frozen=True)
class RawExports:
    """The three raw CRM tables, and the payment correction feed when present."""

    customers: DataFrame
    subscriptions: DataFrame
    transactions: DataFrame
    updates: DataFrame | None = None


def read_exports(spark: SparkSession, source_dir: str, with_updates: bool = True) -> RawExports:
    """All exports under ``source_dir`` as lazy DataFrames."""
    return RawExports(
        customers=read_export(spark, source_dir, "raw_customers"),
        subscriptions=read_export(spark, source_dir, "raw_subscriptions"),
        transactions=read_export(spark, source_dir, "raw_transactions"),
        updates=read_export(spark, source_dir, "transaction_updates") if with_updates else None,
    )
