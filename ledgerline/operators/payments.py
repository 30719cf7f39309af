"""Payment-outcome reports over the staged payments and transaction fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_index, month_start
from ledgerline.operators.payment_counts import fact_status_counts

# Days after a failed payment within which a success counts as a recovery.
RECOVERY_WINDOW_DAYS = 14


def payment_outcomes_by_month(stg_transactions: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Successful, failed and refunded fact payments per payment month (a
    NULL date forms one NULL month) with success / (success + failed)."""
    counts = fact_status_counts(
        stg_transactions, stg_subscriptions, month_start("tx_date").alias("payment_month")
    )
    monthly = counts.groupBy("payment_month").agg(
        F.sum("succ").alias("successful"), F.sum("fail").alias("failed"), F.sum("refd").alias("refunded")
    )
    decided = F.col("successful") + F.col("failed")
    return monthly.select(
        "payment_month",
        F.col("successful").cast("bigint").alias("successful"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("refunded").cast("bigint").alias("refunded"),
        F.when(decided > 0, F.col("successful") / decided).cast("double").alias("success_rate"),
    )


def refund_rate_by_plan(stg_transactions: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Refunded versus successful fact payments per (plan type, year)."""
    dated = stg_transactions.where(F.col("tx_date").isNotNull())
    counts = fact_status_counts(
        dated, stg_subscriptions, F.year("tx_date").alias("payment_year"), sub_keys=("plan_type",)
    )
    yearly = counts.groupBy("plan_type", "payment_year").agg(
        F.sum("succ").cast("bigint").alias("successful"), F.sum("refd").cast("bigint").alias("refunded")
    )
    return yearly.where((F.col("successful") + F.col("refunded")) > 0).select(
        "plan_type", F.col("payment_year").cast("int").alias("payment_year"), "successful", "refunded",
        F.when(F.col("successful") > 0, F.col("refunded") / F.col("successful")).cast("double").alias("refund_rate"),
    )


def failed_payment_recovery(stg_transactions: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Dunning: per month of failure, failed payments and those followed by a
    success on the same subscription 1..14 days later.

    The range condition is turned into an equi-join: each failure proposes
    its 14 candidate dates and is matched on (sub_id, date) against the
    distinct success dates, so no pair of payments within a subscription is
    ever enumerated.
    """
    known = stg_subscriptions.select("sub_id").distinct()
    payments = stg_transactions.where(F.col("tx_date").isNotNull()).join(known, "sub_id", "left_semi")
    failures = payments.where(F.col("status") == "Failed").select("sub_id", "tx_date").distinct()
    successes = payments.where(F.col("status") == "Success").select(
        "sub_id", F.col("tx_date").alias("_paid_on")
    ).distinct()
    candidates = failures.select(
        "sub_id", "tx_date",
        F.explode(F.sequence(F.lit(1), F.lit(RECOVERY_WINDOW_DAYS))).alias("_lag"),
    ).select("sub_id", "tx_date", F.date_add("tx_date", F.col("_lag")).alias("_paid_on"))
    recovered = candidates.join(successes, ["sub_id", "_paid_on"], "left_semi").select("sub_id", "tx_date").distinct()
    flagged = failures.join(recovered.withColumn("_recovered", F.lit(1)), ["sub_id", "tx_date"], "left")
    monthly = flagged.groupBy(month_start("tx_date").alias("failure_month")).agg(
        F.count(F.lit(1)).alias("failed_payments"),
        F.count("_recovered").alias("recovered_payments"),
    )
    return monthly.select(
        "failure_month", "failed_payments", "recovered_payments",
        (F.col("recovered_payments") / F.col("failed_payments")).cast("double").alias("recovery_rate"),
    )


def first_paid_date_by_subscription(stg_transactions: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Per staged sub_id: its earliest start, its first successful payment
    date and id, and the signed days between them."""
    starts = stg_subscriptions.groupBy("sub_id").agg(F.min("start_date").alias("start_date"))
    first = (
        stg_transactions.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .groupBy("sub_id")
        .agg(F.min(F.struct("tx_date", "tx_id")).alias("_first"))
    )
    return starts.join(first, "sub_id", "left").select(
        "sub_id", "start_date",
        F.col("_first.tx_date").alias("first_success_date"),
        F.col("_first.tx_id").alias("first_success_tx_id"),
        F.datediff(F.col("_first.tx_date"), F.col("start_date")).cast("bigint").alias("days_to_first_payment"),
    )


def unpaid_monthly_periods(
    fact_subscriptions: DataFrame, stg_transactions: DataFrame, as_of: _dt.date
) -> DataFrame:
    """Revenue leakage: per Monthly sub_id, the months it was expected to
    pay (union of its rows' spans, capped at the month of ``as_of``), the
    months with a successful payment, and the difference.

    Spans are merged into disjoint month segments with change events (as
    for MRR), so expected months are counted without expanding them, and
    paid months are matched to the few segments of their own sub_id.
    """
    cap = month_index(F.lit(as_of))
    spans = fact_subscriptions.where(
        (F.col("plan_type") == "Monthly") & F.col("start_date").isNotNull()
    ).select(
        "sub_id",
        month_index("start_date").alias("_first"),
        F.least(month_index(F.coalesce(F.col("end_date"), F.lit(as_of))), cap).alias("_last"),
    ).where(F.col("_first") <= F.col("_last"))
    events = spans.select(
        "sub_id",
        F.inline(F.array(
            F.struct(F.col("_first").alias("m"), F.lit(1).alias("d")),
            F.struct((F.col("_last") + 1).alias("m"), F.lit(-1).alias("d")),
        )),
    ).groupBy("sub_id", "m").agg(F.sum("d").alias("d"))
    order = Window.partitionBy("sub_id").orderBy("m")
    levels = events.select(
        "sub_id", "m",
        F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
        F.lead("m").over(order).alias("_next"),
    )
    segments = levels.where(F.col("_n") > 0).select(
        "sub_id", F.col("m").alias("_seg_first"), (F.col("_next") - 1).alias("_seg_last")
    )
    expected = segments.groupBy("sub_id").agg(
        F.sum(F.col("_seg_last") - F.col("_seg_first") + 1).cast("bigint").alias("expected_months")
    )
    paid_months = stg_transactions.where(
        (F.col("status") == "Success") & F.col("tx_date").isNotNull()
    ).select("sub_id", month_index("tx_date").alias("_m")).distinct()
    paid = (
        paid_months.join(segments, "sub_id")
        .where(F.col("_m").between(F.col("_seg_first"), F.col("_seg_last")))
        .groupBy("sub_id")
        .agg(F.count(F.lit(1)).alias("paid_months"))
    )
    return expected.join(paid, "sub_id", "left").select(
        "sub_id", "expected_months",
        F.coalesce(F.col("paid_months"), F.lit(0)).cast("bigint").alias("paid_months"),
        (F.col("expected_months") - F.coalesce(F.col("paid_months"), F.lit(0))).cast("bigint").alias("missing_months"),
    )
