"""Retention reports built on customer MRR.

``v(c, m)`` is a customer's MRR in a month, 0 when absent or NULL.  It stays the
same over long periods, so the reports work on its changes: a row for each month in
which a customer's MRR changes, with the new value ``v`` and the one before, ``p``.
Running sums over the months give the totals in between.  The customer MRR may have a
row per month or, which takes far fewer rows, per period.  Month calendars span the
data's first to last month plus one, bounded by the calendar, not by the rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_of_month_index, month_index
from ledgerline.functions.money import money_minus
from ledgerline.operators.revenue import credit_spans, credit_deltas, expand_credits
from ledgerline.schemas import MONEY

# Month index of 9999-12, the last month a report may show.
LAST_MONTH = 9999 * 12 + 11



def _zero():
    return F.lit(0).cast(MONEY)


def _periods(customer_mrr: DataFrame) -> DataFrame:
    """(customer_id, month indexes ``first`` and ``last``, ``v``) from rows per month or period."""
    v = F.coalesce(F.col("mrr"), _zero()).alias("v")
    if "report_month" in customer_mrr.columns:
        month = month_index("report_month")
        return customer_mrr.select("customer_id", month.alias("first"), month.alias("last"), v)
    return customer_mrr.select("customer_id", "first", "last", v)


def _changes(customer_mrr: DataFrame) -> DataFrame:
    """(customer_id, m, v, p, seen) for the months in which a period begins or the
    last of adjoining ones has ended; ``seen``: v was not zero in some earlier month."""
    order = Window.partitionBy("customer_id").orderBy("first")
    follows = F.lag("last").over(order) + 1 == F.col("first")
    periods = _periods(customer_mrr).select(
        "customer_id", "first", "last", "v",
        F.when(follows, F.lag("v").over(order)).otherwise(_zero()).alias("p"),
        F.coalesce(F.lead("first").over(order) == F.col("last") + 1, F.lit(False)).alias("_goes_on"),
        F.coalesce(F.max(F.col("v") != 0).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("seen"),
    )
    begins = F.struct(F.col("first").alias("m"), "v", "p", "seen")
    ended = F.struct((F.col("last") + 1).alias("m"), _zero().alias("v"), F.col("v").alias("p"), F.lit(True).alias("seen"))
    return periods.select("customer_id", F.inline(F.when(F.col("_goes_on"), F.array(begins)).otherwise(F.array(begins, ended))))


def _calendar(monthly: DataFrame) -> DataFrame:
    """Every month index from the first month of ``monthly`` to its
    last, capped at 9999-12: at most ~120,000 rows, computed from the
    per-month result, which is itself bounded by the calendar."""
    bounds = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.least(F.col("hi"), F.lit(LAST_MONTH)))).alias("m")
    )


def _with_months_between(monthly: DataFrame) -> DataFrame:
    """``monthly`` with a row for every month, NULL where nothing changed."""
    return F.broadcast(_calendar(monthly)).join(monthly, "m", "left")


def _running(amount, last: int = Window.currentRow):
    """Sum up to each month, or up to the one before (-1), over one row per month."""
    return F.sum(amount).over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, last))


def mrr_movements(customer_mrr: DataFrame) -> DataFrame:
    """Monthly MRR bridge across customers: new, reactivated, expansion,
    contraction and churned MRR, plus the month's total.  For every month,
    total(m) - total(m-1) = new + reactivation + expansion - contraction - churned."""
    v, p, seen = F.col("v"), F.col("p"), F.col("seen")
    moved = v != 0
    was = p != 0

    def part(cond, amount):
        return F.sum(F.when(cond, amount).otherwise(_zero())).cast(MONEY)

    monthly = _changes(customer_mrr).groupBy("m").agg(
        part(~was & moved & ~seen, v).alias("new_mrr"),
        part(~was & moved & seen, v).alias("reactivation_mrr"),
        part(was & moved & (v > p), money_minus(v, p)).alias("expansion_mrr"),
        part(was & moved & (v < p), money_minus(p, v)).alias("contraction_mrr"),
        part(was & ~moved, p).alias("churned_mrr"),
        F.sum(money_minus(v, p)).cast(MONEY).alias("_change"),
    )
    cols = ["new_mrr", "reactivation_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    return (
        _with_months_between(monthly)
        .select(
            date_of_month_index("m").alias("report_month"),
            *[F.coalesce(F.col(c), _zero()).cast(MONEY).alias(c) for c in cols],
            _running(F.coalesce(F.col("_change"), _zero())).cast(MONEY).alias("total_mrr"),
        )
        .orderBy("report_month")
    )


def _paying(customer_mrr: DataFrame) -> DataFrame:
    """Per month with changes: customers who stop having MRR, by how many those with MRR
    grow, and by how much their MRR does."""
    left = F.count_if((F.col("p") != 0) & (F.col("v") == 0))
    return _changes(customer_mrr).groupBy("m").agg(
        left.alias("_left"),
        (F.count_if((F.col("p") == 0) & (F.col("v") != 0)) - left).alias("_more"),
        F.sum(money_minus("v", "p")).cast(MONEY).alias("_change"),
    )


def customer_churn_by_month(customer_mrr: DataFrame) -> DataFrame:
    """Logo churn: customers with MRR last month, those without MRR this
    month, and the churn rate (NULL when nobody had MRR last month)."""
    months = _with_months_between(_paying(customer_mrr)).select(
        date_of_month_index("m").alias("report_month"),
        _running(F.coalesce("_more", F.lit(0)), -1).cast("bigint").alias("customers_at_start"),
        F.coalesce("_left", F.lit(0)).cast("bigint").alias("churned_customers"),
    )
    # The first month has none before it.
    return (
        months.where(F.col("customers_at_start").isNotNull())
        .withColumn(
            "churn_rate",
            F.when(F.col("customers_at_start") > 0, F.col("churned_customers") / F.col("customers_at_start"))
            .cast("double"),
        )
        .orderBy("report_month")
    )


def net_revenue_retention_by_cohort(customer_mrr: DataFrame) -> DataFrame:
    """Revenue retention of cohorts of customers grouped by their first month
    with MRR, for each later month in which a member still has MRR."""
    paying = _periods(customer_mrr).where(F.col("v") != 0).withColumn(
        "first_m", F.min("first").over(Window.partitionBy("customer_id"))
    )
    sizes = paying.where(F.col("first") == F.col("first_m")).groupBy("first_m").agg(F.count(F.lit(1)).alias("cohort_customers"))
    spans = paying.select(
        "first_m", (F.col("first") - F.col("first_m")).alias("_first"), (F.col("last") - F.col("first_m")).alias("_last"),
        F.col("v").alias("_rev"),
    )
    per_k = expand_credits(credit_deltas(spans, ["first_m"]), ["first_m"]).select(
        "first_m", F.col("m").alias("months_since"), F.col("mrr").alias("cohort_mrr")
    )
    base = per_k.where(F.col("months_since") == 0).select("first_m", F.col("cohort_mrr").alias("_base"))
    return (
        per_k.join(sizes, "first_m")
        .join(base, "first_m", "left")
        .select(
            date_of_month_index("first_m").alias("cohort_month"),
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_customers",
            "cohort_mrr",
            F.when(F.col("_base") != 0, F.col("cohort_mrr").cast("double") / F.col("_base").cast("double"))
            .alias("retention"),
        )
    )


def active_subscriptions_by_month(fact_subscriptions: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per month: subscription rows running (start month to end month or the
    month of ``as_of``), starting and ending; payment is not required."""
    dated = fact_subscriptions.where(F.col("start_date").isNotNull()).withColumn(
        "monthly_revenue", F.lit(None).cast(MONEY)
    )
    running = expand_credits(credit_deltas(credit_spans(dated, as_of))).select(
        "m", F.col("credits").alias("a"), F.lit(0).cast("bigint").alias("s"), F.lit(0).cast("bigint").alias("e")
    )
    started = dated.select(month_index("start_date").alias("m"), F.lit(0).cast("bigint").alias("a"),
                           F.lit(1).cast("bigint").alias("s"), F.lit(0).cast("bigint").alias("e"))
    ended = dated.where(F.col("end_date").isNotNull()).select(
        month_index("end_date").alias("m"), F.lit(0).cast("bigint").alias("a"),
        F.lit(0).cast("bigint").alias("s"), F.lit(1).cast("bigint").alias("e"),
    )
    monthly = running.unionByName(started).unionByName(ended).groupBy("m").agg(
        F.sum("a").alias("active_subscriptions"),
        F.sum("s").alias("started_subscriptions"),
        F.sum("e").alias("ended_subscriptions"),
    )
    return monthly.select(
        date_of_month_index("m").alias("report_month"),
        F.col("active_subscriptions").cast("bigint").alias("active_subscriptions"),
        F.col("started_subscriptions").cast("bigint").alias("started_subscriptions"),
        F.col("ended_subscriptions").cast("bigint").alias("ended_subscriptions"),
    ).orderBy("report_month")


__all__ = [
    "active_subscriptions_by_month",
    "arpa_by_month",
    "customer_churn_by_month",
    "mrr_movements",
    "net_revenue_retention_by_cohort",
]


def arpa_by_month(customer_mrr: DataFrame) -> DataFrame:
    """Average revenue per paying account: per month, the customers with
    non-zero MRR, their summed MRR and its mean per customer."""
    months = _with_months_between(_paying(customer_mrr)).select(
        date_of_month_index("m").alias("report_month"),
        _running(F.coalesce("_more", F.lit(0))).cast("bigint").alias("paying_customers"),
        _running(F.coalesce(F.col("_change"), _zero())).cast(MONEY).alias("mrr"),
    )
    return months.where(F.col("paying_customers") > 0).withColumn(
        "arpa", F.col("mrr").cast("double") / F.col("paying_customers")
    ).orderBy("report_month")
