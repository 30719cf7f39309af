"""Data-quality checks.

The checks read the raw tables, never the staged ones: they can flag rows
that staging drops, one row can raise several alerts, and no alert ever
blocks or filters the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_counted_rows
from ledgerline.operators.replication import replicate
from ledgerline.operators.staging import (
    counted_duplicates,
    duplicate_transactions,
    duplicates_beside,
    duplicates_in_slots,
)
from ledgerline.schemas import (
    CHECK_DUPLICATE,
    CHECK_EARLY_PAYMENT,
    CHECK_END_BEFORE_START,
    CHECK_ORDER,
    VALID_PLANS,
    VALID_STATUSES,
)

ALERT_COLUMNS = ("check_name", "source_table", "record_id", "description")
ALERT_SCHEMA = "check_name string, source_table string, record_id bigint, description string"

# Rows of the table of latest subscription starts, at most.
START_BUCKETS = 1 << 18


def _text(col: str):
    return F.col(col).cast("string")


def dq_transaction_before_start(raw_transactions: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """One alert per (payment row, subscription row) pair with equal sub_id
    where the payment is dated strictly before the subscription starts.

    Any status counts and nothing is deduplicated.  Only the columns the
    check needs are read, and payments that cannot be early are left out
    first (``may_be_early``).  Identical payments and identical
    (subscription, start) rows are counted before the join, whose matches
    are then generated as copies in bounded chunks; a subscription holding
    a large share of all early payments is split at run time by adaptive
    skew-join handling.
    """
    return early_payment_alerts(_counted_payments(may_be_early(raw_transactions, raw_subscriptions)), raw_subscriptions)


def may_be_early(payments: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """The payments dated before the latest start in their subscription's
    bucket; no other payment can be early.

    The table of latest starts has at most ``START_BUCKETS`` rows however many
    subscriptions there are, so every task holds it and the payments left out
    are never shuffled.  More subscriptions in a bucket leave out fewer."""
    bucket = F.pmod(F.xxhash64("sub_id"), F.lit(START_BUCKETS))
    latest = raw_subscriptions.where(F.col("sub_id").isNotNull() & F.col("start_date").isNotNull()).groupBy(
        bucket.alias("_bucket")
    ).agg(F.max("start_date").alias("_latest"))
    dated = payments.where(F.col("sub_id").isNotNull() & F.col("tx_date").isNotNull())
    near = dated.withColumn("_bucket", bucket).join(F.broadcast(latest), "_bucket").where(F.col("tx_date") < F.col("_latest"))
    return near.select(*payments.columns)


def early_payment_alerts(payments: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """Early-payment alerts from payments (tx_id, sub_id, tx_date) carrying
    their number of identical copies in ``_tx_rows``; the payments may be a
    stream, matched against the static subscriptions."""
    return replicate(counted_early_payment_alerts(payments, raw_subscriptions), "_n")


def counted_early_payment_alerts(payments: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """Early-payment alert rows with their number of copies ``_n``."""
    starts = raw_subscriptions.where(F.col("start_date").isNotNull()).groupBy("sub_id", "start_date").agg(
        F.count(F.lit(1)).alias("_sub_rows")
    )
    pairs = payments.join(starts, "sub_id").where(F.col("tx_date") < F.col("start_date"))
    return pairs.select(
        F.lit(CHECK_EARLY_PAYMENT).alias("check_name"),
        F.lit("raw_transactions").alias("source_table"),
        F.col("tx_id").alias("record_id"),
        F.concat(
            F.lit("tx_date ("), _text("tx_date"),
            F.lit(") is before start_date ("), _text("start_date"), F.lit(")"),
        ).alias("description"),
        (F.col("_tx_rows") * F.col("_sub_rows")).alias("_n"),
    )


def _counted_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy("tx_id", "sub_id", "tx_date").agg(F.count(F.lit(1)).alias("_tx_rows"))


def dq_end_before_start(raw_subscriptions: DataFrame) -> DataFrame:
    """One alert per raw subscription row that ends strictly before it starts."""
    return raw_subscriptions.where(
        F.col("end_date").isNotNull()
        & F.col("start_date").isNotNull()
        & (F.col("end_date") < F.col("start_date"))
    ).select(
        F.lit(CHECK_END_BEFORE_START).alias("check_name"),
        F.lit("raw_subscriptions").alias("source_table"),
        F.col("sub_id").alias("record_id"),
        F.concat(
            F.lit("end_date ("), _text("end_date"),
            F.lit(") is before start_date ("), _text("start_date"), F.lit(")"),
        ).alias("description"),
    )


def duplicate_alerts(duplicates: DataFrame) -> DataFrame:
    """Alert rows for duplicate payments; the description is NULL when the
    subscription or date is NULL (``concat`` propagates NULL).  A ``_n``
    column of copy counts, if present, is carried along."""
    extra = ["_n"] if "_n" in duplicates.columns else []
    return duplicates.select(
        F.lit(CHECK_DUPLICATE).alias("check_name"),
        F.lit("raw_transactions").alias("source_table"),
        F.col("tx_id").alias("record_id"),
        F.concat(
            F.lit("Duplicate slot (sub_id="), _text("sub_id"),
            F.lit(", date="), _text("tx_date"),
            F.lit(", status="), F.col("status"), F.lit(")"),
        ).alias("description"),
        *extra,
    )


def dq_duplicate_transaction(raw_transactions: DataFrame) -> DataFrame:
    """One alert per valid-status payment that staging drops as a duplicate."""
    return duplicate_alerts(duplicate_transactions(raw_transactions))


def counted_payment_alerts(
    payments: DataFrame, slot_payments: DataFrame, raw_subscriptions: DataFrame, staged: DataFrame | None = None
) -> DataFrame:
    """Early-payment alerts of some payments and duplicate alerts of some whole slots,
    as rows with their number of copies ``_n``; equal rows may come several times.
    ``staged``: what staging keeps of those slots, if it is saved, or the ``staged_slots``
    of several payments."""
    # Alerts are few, so copies are added up among them and not among all payments.
    near = may_be_early(payments, raw_subscriptions).withColumn("_tx_rows", F.lit(1).cast("bigint"))
    early = counted_early_payment_alerts(near, raw_subscriptions)
    if staged is None:
        repeated = counted_duplicates(slot_payments)
    elif "slot_rows" in staged.columns:
        repeated = duplicates_in_slots(slot_payments, staged)
    else:
        repeated = duplicates_beside(slot_payments, staged)
    return early.unionByName(duplicate_alerts(repeated))


def counted_alerts(raw_transactions: DataFrame, raw_subscriptions: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Distinct alert rows of the three checks with their number of copies
    ``_n``.  Copies are never generated here: repeated payments and
    subscription rows stay counted."""
    ends = dq_end_before_start(raw_subscriptions).withColumn("_n", F.lit(1).cast("bigint"))
    payments = counted_payment_alerts(raw_transactions, raw_transactions, raw_subscriptions, staged)
    return payments.unionByName(ends).groupBy(*ALERT_COLUMNS).agg(F.sum("_n").alias("_n"))


def numbered_alerts(counted: DataFrame) -> DataFrame:
    """The alert log of counted alerts.  Each check is a block of ids, in check order;
    inside it they follow (record_id, description), NULLs first."""
    rank = F.array_position(F.lit(list(CHECK_ORDER)), F.col("check_name"))
    numbered = number_counted_rows(
        counted, "_n", [rank.asc(), F.col("record_id").asc_nulls_first(), F.col("description").asc_nulls_first()], "alert_id"
    )
    return numbered.select("alert_id", *ALERT_COLUMNS)


def dq_alerts(raw_transactions: DataFrame, raw_subscriptions: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """The alert log with gapless ids 1..N, each check a contiguous block in
    check order.  Inside a block ids follow (record_id, description), NULLs
    first, so a rebuild from the same raw tables reproduces every id; see
    ``numbering`` for how this avoids a single-task numbering pass.  With the saved
    ``staged`` payments of the same raw ones, duplicates take less shuffling, and least
    with their ``staged_slots`` of several payments."""
    return numbered_alerts(counted_alerts(raw_transactions, raw_subscriptions, staged))


def dq_alert_summary(raw_transactions: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """Alerts and distinct flagged records per check; all three checks appear,
    with zeros when a check raises nothing."""
    alerts = counted_alerts(raw_transactions, raw_subscriptions)
    spark: SparkSession = alerts.sparkSession
    per_record = alerts.groupBy("check_name", "record_id").agg(F.sum("_n").alias("_n"))
    summary = per_record.groupBy("check_name").agg(
        F.sum("_n").alias("alert_count"),
        F.count("record_id").alias("distinct_records"),
        F.sum(F.when(F.col("record_id").isNull(), F.col("_n")).otherwise(0)).alias("null_records"),
    )
    checks = spark.createDataFrame([(name, rank) for rank, name in enumerate(CHECK_ORDER)], "check_name string, _rank int")
    return (
        F.broadcast(checks)
        .join(summary, "check_name", "left")
        .orderBy("_rank")
        .select(
            "check_name",
            F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"),
            F.coalesce("distinct_records", F.lit(0)).cast("bigint").alias("distinct_records"),
            F.coalesce("null_records", F.lit(0)).cast("bigint").alias("null_records"),
        )
    )


def staging_rejects(raw_customers: DataFrame, raw_subscriptions: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Every raw row staging drops, with the first rule it fails.

    Per table, staged rows plus rejected rows equal raw rows.
    """
    customers = raw_customers.select(
        F.lit("raw_customers").alias("source_table"),
        F.col("customer_id").alias("record_id"),
        F.when(F.col("customer_id").isNull(), "null_customer_id")
        .when(F.col("company_name").isNull(), "null_company_name")
        .alias("reason"),
    )
    plan_ok = F.coalesce(F.col("plan_type").isin(*VALID_PLANS), F.lit(False))
    subscriptions = raw_subscriptions.select(
        F.lit("raw_subscriptions").alias("source_table"),
        F.col("sub_id").alias("record_id"),
        F.when(F.col("sub_id").isNull(), "null_sub_id")
        .when(F.col("customer_id").isNull(), "null_customer_id")
        .when(~plan_ok, "invalid_plan_type")
        .alias("reason"),
    )
    status_ok = F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))
    bad_status = raw_transactions.where(~status_ok).select(
        F.lit("raw_transactions").alias("source_table"),
        F.col("tx_id").alias("record_id"),
        F.lit("invalid_status").alias("reason"),
    )
    duplicates = duplicate_transactions(raw_transactions).select(
        F.lit("raw_transactions").alias("source_table"),
        F.col("tx_id").alias("record_id"),
        F.lit("duplicate_slot").alias("reason"),
    )
    return (
        customers.where(F.col("reason").isNotNull())
        .unionByName(subscriptions.where(F.col("reason").isNotNull()))
        .unionByName(bad_status)
        .unionByName(duplicates)
    )


def dq_orphan_transactions(stg_txs: DataFrame, stg_subs: DataFrame) -> DataFrame:
    """Staged payments that match no staged subscription and so drop out of
    the transaction fact: NULL subscription or unknown subscription."""
    known = stg_subs.select("sub_id").distinct()
    unknown = stg_txs.where(F.col("sub_id").isNotNull()).join(known, "sub_id", "left_anti").select(
        "tx_id", "sub_id", "tx_date", "status", F.lit("unknown_subscription").alias("reason")
    )
    # Payments without a subscription id bypass the join: a NULL key would
    # send all of them to one shuffle partition.
    no_sub = stg_txs.where(F.col("sub_id").isNull()).select(
        "tx_id", "sub_id", "tx_date", "status", F.lit("null_sub_id").alias("reason")
    )
    return unknown.unionByName(no_sub)


__all__ = [
    "dq_alert_summary",
    "dq_alerts",
    "dq_duplicate_transaction",
    "dq_end_before_start",
    "dq_orphan_transactions",
    "dq_transaction_before_start",
    "staging_rejects",
    "counted_alerts",
]
