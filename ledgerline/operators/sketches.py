"""Approximate reports: mergeable sketches computed in each task and merged
after the shuffle, each within a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%, so
# the stated 5% bound sits at five standard deviations.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketches: rank error at most n / 10,000, well
# inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10_000

# Subscriptions holding at least this share of all payment rows are heavy.
HEAVY_SHARE = 0.01

# Support of the frequent-items summary: below the heavy share, so that no
# heavy subscription can be missing from the candidates.
CANDIDATE_SUPPORT = 0.005


def approx_paying_customers_by_month(stg_transactions: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Estimated distinct paying customers per payment month."""
    months = stg_transactions.where(
        (F.col("status") == "Success") & F.col("tx_date").isNotNull()
    ).select("sub_id", month_start("tx_date").alias("payment_month")).distinct()
    owners = stg_subscriptions.select("sub_id", "customer_id").distinct()
    return months.join(owners, "sub_id").groupBy("payment_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("paying_customers")
    )


def approx_duration_quantiles_by_plan(fact_subscriptions: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per plan."""
    q = F.percentile_approx("subscription_duration_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact_subscriptions.where(F.col("subscription_duration_days").isNotNull())
        .groupBy("plan_type")
        .agg(q.alias("_q"))
        .select(
            "plan_type",
            F.col("_q")[0].cast("bigint").alias("p50_days"),
            F.col("_q")[1].cast("bigint").alias("p90_days"),
            F.col("_q")[2].cast("bigint").alias("p99_days"),
        )
    )


def approx_monthly_revenue_quantiles(fact_subscriptions: DataFrame) -> DataFrame:
    """Approximate quartiles of monthly revenue per plan, with exact counts."""
    q = F.percentile_approx("monthly_revenue", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        fact_subscriptions.where(F.col("monthly_revenue").isNotNull())
        .groupBy("plan_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "plan_type", "rows",
            F.col("_q")[0].cast("double").alias("p25"),
            F.col("_q")[1].cast("double").alias("p50"),
            F.col("_q")[2].cast("double").alias("p75"),
        )
    )


def approx_heavy_subscriptions(raw_transactions: DataFrame) -> DataFrame:
    """Subscriptions carrying at least 1% of all payment rows with a
    subscription id, with their row counts and share.

    One pass builds a frequent-items summary (``DataFrame.stat.freqItems``,
    a mergeable counter sketch of bounded size): every id above the
    candidate support is in it, possibly with a few others.  Only the
    candidates, at most ``1 / CANDIDATE_SUPPORT`` ids, are then counted
    exactly, through a broadcast of that bounded list; no per-id shuffle of
    all subscriptions happens."""
    ids = raw_transactions.where(F.col("sub_id").isNotNull()).select("sub_id")
    summary = ids.stat.freqItems(["sub_id"], support=CANDIDATE_SUPPORT)
    candidates = summary.select(F.explode("sub_id_freqItems").alias("sub_id"))
    counts = ids.join(F.broadcast(candidates), "sub_id").groupBy("sub_id").agg(
        F.count(F.lit(1)).alias("estimated_rows")
    )
    total = ids.count()
    return counts.where(F.col("estimated_rows") >= F.lit(total * HEAVY_SHARE)).select(
        "sub_id", "estimated_rows", (F.col("estimated_rows") / F.lit(max(total, 1))).cast("double").alias("share")
    )
