"""Monthly recurring revenue (MRR).

A paid subscription row (one with at least one successful payment, at any
date) credits its monthly revenue to every calendar month from its start
month to the month of its end date (or of ``as_of`` while open), both
inclusive and without proration.  Repeated rows credit repeatedly; refunds
never reduce MRR; the owner need not exist.

Crediting is not done by exploding every subscription into its months: a
9999-12-31 sentinel end date alone would produce ~96,000 rows.  Each span
instead emits two change events, +revenue at its first month and -revenue
after its last, and the events are summed per month (pre-aggregated in each
task before the shuffle).  A running sum over the months then gives the
revenue in force, and each run of months with the same value is expanded
once.  Work grows with the number of subscriptions plus the number of months
reported, and every window below is bounded by the calendar (at most 12
months x 9999 years per key), never by the row count.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_of_month_index, month_index, month_label
from ledgerline.operators.payment_counts import success_sub_ids
from ledgerline.schemas import MONEY


def paid_subscriptions(fact_subscriptions: DataFrame, payments: DataFrame, paid_by: Column | None = None) -> DataFrame:
    """Subscription fact rows whose sub_id has a successful payment
    (optionally one dated on or before ``paid_by``)."""
    return fact_subscriptions.join(success_sub_ids(payments, paid_by), "sub_id", "left_semi")


def credit_spans(subscriptions: DataFrame, end_cap, keys: Sequence[str] = ()) -> DataFrame:
    """Month-index span ``[_first, _last]`` and revenue ``_rev`` of each
    subscription row with a start date; open rows run to ``end_cap``.
    Spans whose first month lies after their last credit nothing."""
    cap = end_cap if isinstance(end_cap, Column) else F.lit(end_cap)
    return subscriptions.where(F.col("start_date").isNotNull()).select(
        *keys,
        month_index("start_date").alias("_first"),
        month_index(F.coalesce(F.col("end_date"), cap)).alias("_last"),
        F.col("monthly_revenue").alias("_rev"),
    ).where(F.col("_first") <= F.col("_last"))


def credit_deltas(spans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Change events per (keys, month): revenue, non-null credits and credits
    that start minus those that stop in that month."""
    has_rev = F.when(F.col("_rev").isNotNull(), 1).otherwise(0)
    events = F.array(
        F.struct(F.col("_first").alias("m"), F.col("_rev").alias("d_rev"), has_rev.alias("d_nn"), F.lit(1).alias("d_n")),
        F.struct((F.col("_last") + 1).alias("m"), (-F.col("_rev")).alias("d_rev"), (-has_rev).alias("d_nn"), F.lit(-1).alias("d_n")),
    )
    return (
        spans.select(*keys, F.inline(events))
        .groupBy(*keys, "m")
        .agg(F.sum("d_rev").alias("d_rev"), F.sum("d_nn").alias("d_nn"), F.sum("d_n").alias("d_n"))
    )


def credit_periods(deltas: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue in force per keys and period of months without a change, from month
    index ``first`` to ``last``, wherever there is at least one credit: ``mrr`` (NULL
    when every credit is NULL) and ``credits`` (how many subscription rows are credited)."""
    order = Window.partitionBy(*keys).orderBy("m") if keys else Window.orderBy("m")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(
        *keys,
        "m",
        F.sum("d_rev").over(running).alias("_rev"),
        F.sum("d_nn").over(running).alias("_nn"),
        F.sum("d_n").over(running).alias("_n"),
        F.lead("m").over(order).alias("_next"),
    )
    return levels.where(F.col("_n") > 0).select(
        *keys,
        F.col("m").alias("first"),
        (F.col("_next") - 1).alias("last"),
        F.when(F.col("_nn") > 0, F.col("_rev")).cast(MONEY).alias("mrr"),
        F.col("_n").cast("bigint").alias("credits"),
    )


def expand_credits(deltas: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``credit_periods`` with a row for each month index ``m``."""
    return credit_periods(deltas, keys).select(
        *keys, F.explode(F.sequence(F.col("first"), F.col("last"))).alias("m"), "mrr", "credits"
    )


def _monthly(df: DataFrame) -> DataFrame:
    return df.withColumn("report_month", date_of_month_index("m"))


def mrr_by_month(fact_subscriptions: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """MRR per calendar month: report_month (first day), month_label, mrr.

    ``payments`` may be raw, staged or fact transactions (see
    ``success_sub_ids``)."""
    spans = credit_spans(paid_subscriptions(fact_subscriptions, payments), as_of)
    months = _monthly(expand_credits(credit_deltas(spans)))
    return months.select(
        "report_month", month_label("report_month").alias("month_label"), "mrr"
    ).orderBy("report_month")


def mrr_with_running_total(mrr: DataFrame) -> DataFrame:
    """MRR rows plus the cumulative MRR up to and including each month.

    One row per month, so the single ordered window is bounded by the
    calendar."""
    upto = Window.orderBy("report_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return mrr.select(
        "report_month", "month_label", "mrr", F.sum("mrr").over(upto).cast(MONEY).alias("cumulative_mrr")
    ).orderBy("report_month")


def mrr_by_plan(fact_subscriptions: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """MRR and credited subscription rows per (month, plan type)."""
    spans = credit_spans(paid_subscriptions(fact_subscriptions, payments), as_of, ["plan_type"])
    months = _monthly(expand_credits(credit_deltas(spans, ["plan_type"]), ["plan_type"]))
    return months.select("report_month", "plan_type", "mrr", F.col("credits").alias("subscriptions"))


def customer_credit_deltas(fact_subscriptions: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Credit change events per (customer_id of the subscription, month)."""
    spans = credit_spans(paid_subscriptions(fact_subscriptions, payments), as_of, ["customer_id"])
    return credit_deltas(spans, ["customer_id"])


def customer_mrr_by_month(fact_subscriptions: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """MRR and credited subscription rows per (customer, month), the customer
    taken from the subscription whether or not it exists as a customer."""
    deltas = customer_credit_deltas(fact_subscriptions, payments, as_of)
    months = _monthly(expand_credits(deltas, ["customer_id"]))
    return months.select("customer_id", "report_month", "mrr", F.col("credits").alias("subscriptions"))


def customer_mrr_periods(fact_subscriptions: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Like ``customer_mrr_by_month``, with a row per period of months without a change."""
    return credit_periods(customer_credit_deltas(fact_subscriptions, payments, as_of), ["customer_id"])


def customer_mrr_in_month(fact_subscriptions: DataFrame, payments: DataFrame, as_of: _dt.date, month: _dt.date) -> DataFrame:
    """MRR per customer in the single month containing ``month``: the summed
    revenue of paid subscription rows whose span covers it (NULL if every
    such revenue is NULL).  Filters spans instead of expanding them."""
    spans = credit_spans(paid_subscriptions(fact_subscriptions, payments), as_of, ["customer_id"])
    target = month_index(F.lit(month))
    return spans.where((F.col("_first") <= target) & (target <= F.col("_last"))).groupBy("customer_id").agg(
        F.sum("_rev").cast(MONEY).alias("mrr")
    )


def customer_countries(dim_customers: DataFrame) -> DataFrame:
    """One country per customer id: the smallest non-null stripped country
    among its dimension rows (binary order), NULL when it has none."""
    return dim_customers.groupBy("customer_id").agg(F.min("country").alias("country"))


def mrr_by_country(
    fact_subscriptions: DataFrame, payments: DataFrame, dim_customers: DataFrame, as_of: _dt.date
) -> DataFrame:
    """MRR per (month, customer country); subscriptions of unknown customers
    fall under a NULL country.  Repeated customer rows never multiply a
    credit: change events are summed per customer first, joined to one
    country per customer, then re-summed per country."""
    deltas = customer_credit_deltas(fact_subscriptions, payments, as_of)
    by_country = (
        deltas.join(customer_countries(dim_customers), "customer_id", "left")
        .groupBy("country", "m")
        .agg(F.sum("d_rev").alias("d_rev"), F.sum("d_nn").alias("d_nn"), F.sum("d_n").alias("d_n"))
    )
    months = _monthly(expand_credits(by_country, ["country"]))
    return months.select("report_month", "country", "mrr")


def mrr_as_known_on(fact_subscriptions: DataFrame, payments: DataFrame, known_on: _dt.date) -> DataFrame:
    """MRR by month as it stood on ``known_on``: only subscriptions started
    by then, end dates after it treated as still open, paid only by
    successes dated by then, and no month after ``known_on``'s month."""
    day = F.lit(known_on)
    known = fact_subscriptions.where(F.col("start_date") <= day).withColumn(
        "end_date", F.when(F.col("end_date") > day, F.lit(None).cast("date")).otherwise(F.col("end_date"))
    )
    spans = credit_spans(paid_subscriptions(known, payments, paid_by=day), known_on)
    months = _monthly(expand_credits(credit_deltas(spans)))
    return months.select(
        "report_month", month_label("report_month").alias("month_label"), "mrr"
    ).orderBy("report_month")


def mrr_snapshots(fact_subscriptions: DataFrame, payments: DataFrame, snapshot_dates: Sequence[_dt.date]) -> DataFrame:
    """MRR by month as read on each snapshot date (the date standing in for
    today), tagged with ``snapshot_date``.  All dates are computed in one
    pass, keyed by snapshot date; the work grows linearly with the list."""
    dates = F.array(*[F.lit(d) for d in snapshot_dates])
    paid = paid_subscriptions(fact_subscriptions, payments).select(
        "start_date", "end_date", "monthly_revenue", F.explode(dates).alias("snapshot_date")
    )
    spans = credit_spans(paid, F.col("snapshot_date"), ["snapshot_date"])
    months = _monthly(expand_credits(credit_deltas(spans, ["snapshot_date"]), ["snapshot_date"]))
    return months.select(
        "snapshot_date", "report_month", month_label("report_month").alias("month_label"), "mrr"
    )
