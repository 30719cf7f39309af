"""Key conflicts and duplicate hot spots in the raw exports, for steward
review.  Every report first collapses identical rows with a counted
aggregate, so repeated rows never travel through a shuffle one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_space
from ledgerline.schemas import VALID_PLANS, VALID_STATUSES


def _counted_rows(df: DataFrame) -> DataFrame:
    """Distinct full rows (NULLs equal) with their multiplicity ``_n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def customer_id_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Customer ids on two or more raw rows, with their distinct stripped
    names (binary order) and whether the names disagree."""
    rows = _counted_rows(raw_customers.where(F.col("customer_id").isNotNull()))
    per_id = rows.groupBy("customer_id").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set(strip_space("company_name"))).alias("names"),
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "customer_id", "row_count", "distinct_rows", "names", (F.size("names") >= 2).alias("conflicting")
    )


def subscription_id_conflicts(raw_subscriptions: DataFrame) -> DataFrame:
    """Subscription ids on two or more raw rows: their distinct owners and how
    many of the rows staging keeps (each inflates MRR, mart and LTV)."""
    rows = _counted_rows(raw_subscriptions.where(F.col("sub_id").isNotNull()))
    staged = F.col("customer_id").isNotNull() & F.coalesce(F.col("plan_type").isin(*VALID_PLANS), F.lit(False))
    per_id = rows.groupBy("sub_id").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        F.sum(F.when(staged, F.col("_n")).otherwise(0)).alias("staged_rows"),
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "sub_id", "row_count", "distinct_rows", "customer_ids", F.col("staged_rows").cast("bigint").alias("staged_rows")
    )


def duplicate_hotspots(raw_transactions: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` subscriptions raising the most duplicate-slot alerts:
    valid-status rows, distinct (date, status) slots and their difference."""
    valid = raw_transactions.where(F.col("status").isin(*VALID_STATUSES) & F.col("sub_id").isNotNull())
    slots = valid.groupBy("sub_id", "tx_date", "status").agg(F.count(F.lit(1)).alias("_n"))
    per_sub = slots.groupBy("sub_id").agg(F.sum("_n").alias("valid_rows"), F.count(F.lit(1)).alias("slots"))
    ranked = per_sub.select(
        "sub_id", F.col("valid_rows").cast("bigint").alias("valid_rows"), "slots",
        (F.col("valid_rows") - F.col("slots")).cast("bigint").alias("duplicate_rows"),
    ).where(F.col("duplicate_rows") > 0)
    order = [F.col("duplicate_rows").desc(), F.col("sub_id").asc()]
    top = ranked.orderBy(*order).limit(top_n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
        "sub_id", "valid_rows", "slots", "duplicate_rows",
    )
