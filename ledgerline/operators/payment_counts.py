"""Payment counts aggregated below the joins that would multiply them.

The transaction fact is staged payments joined to every staged subscription
row of their sub_id.  Reports that only count fact rows do not need the join
at payment grain: counting staged payments per key first and multiplying by
the number of subscription rows per sub_id gives the same numbers, while a
subscription holding a large share of all payments collapses to a handful of
rows before anything is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subscription_rows(stg_subscriptions: DataFrame, *keys: str) -> DataFrame:
    """Staged subscription rows per sub_id (and optional extra keys)."""
    return stg_subscriptions.groupBy("sub_id", *keys).agg(F.count(F.lit(1)).alias("sub_rows"))


def status_counts(stg_transactions: DataFrame, *keys) -> DataFrame:
    """Staged Success / Failed / Refunded counts per sub_id and keys."""
    return stg_transactions.where(F.col("sub_id").isNotNull()).groupBy("sub_id", *keys).agg(
        F.count_if(F.col("status") == "Success").alias("succ"),
        F.count_if(F.col("status") == "Failed").alias("fail"),
        F.count_if(F.col("status") == "Refunded").alias("refd"),
        F.count(F.lit(1)).alias("rows"),
    )


def fact_status_counts(stg_transactions: DataFrame, stg_subscriptions: DataFrame, *keys, sub_keys: tuple = ()) -> DataFrame:
    """Transaction-fact row counts per (sub_id, keys, sub_keys) by status.

    ``keys`` are payment-side expressions (e.g. a month), ``sub_keys``
    subscription columns (e.g. plan_type or customer_id).
    """
    counts = status_counts(stg_transactions, *keys)
    subs = subscription_rows(stg_subscriptions, *sub_keys)
    m = F.col("sub_rows")
    return counts.join(subs, "sub_id").select(
        *[c for c in counts.columns if c not in ("succ", "fail", "refd", "rows")],
        *sub_keys,
        (F.col("succ") * m).alias("succ"),
        (F.col("fail") * m).alias("fail"),
        (F.col("refd") * m).alias("refd"),
        (F.col("rows") * m).alias("rows"),
    )


def success_sub_ids(payments: DataFrame, on_or_before: Column | None = None) -> DataFrame:
    """Distinct sub_ids with a payment whose status is exactly Success.

    ``payments`` may be the raw, staged or fact transactions: restricted to
    staged subscriptions, all three give the same set of ids.
    """
    ok = F.col("status") == "Success"
    if on_or_before is not None:
        ok = ok & (F.col("tx_date") <= on_or_before)
    return payments.where(ok & F.col("sub_id").isNotNull()).select("sub_id").distinct()
