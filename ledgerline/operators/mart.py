"""Sales mart: one row per subscription of a known customer with its
payment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.payment_counts import fact_status_counts
from ledgerline.schemas import MONEY

MART_KEYS = (
    "sub_id", "customer_id", "customer_name", "customer_country", "plan_type", "start_date",
    "end_date", "subscription_status", "subscription_duration_days", "total_amount", "monthly_revenue",
)


def dm_sales_performance(
    fact_subscriptions: DataFrame,
    dim_customers: DataFrame,
    stg_transactions: DataFrame,
    stg_subscriptions: DataFrame,
) -> DataFrame:
    """Subscriptions joined to their customers (inner) and payments (left),
    grouped by the eleven subscription and customer attributes, with counts
    of successful, failed and refunded payments (0 when none).

    Equivalent to grouping the three-way join at payment grain, but every
    input is counted first: identical subscription rows and identical
    customer rows collapse to one row with a count, and payments are counted
    per sub_id (see ``payment_counts``).  Each group's count is then
    (subscription rows) x (customer rows) x (fact payments of its sub_id),
    so repeated rows multiply the counts exactly as the row-level join
    would, without ever forming the repeated rows.
    """
    customers = dim_customers.groupBy(
        "customer_id",
        F.col("company_name").alias("customer_name"),
        F.col("country").alias("customer_country"),
    ).agg(F.count(F.lit(1)).alias("_customer_rows"))
    subs = fact_subscriptions.groupBy(
        "sub_id", "customer_id", "plan_type", "start_date", "end_date", "subscription_status",
        "subscription_duration_days", F.col("amount").alias("total_amount"), "monthly_revenue",
    ).agg(F.count(F.lit(1)).alias("_sub_rows"))
    groups = subs.join(customers, "customer_id").select(
        *MART_KEYS, (F.col("_sub_rows") * F.col("_customer_rows")).alias("_pairs")
    )
    counts = fact_status_counts(stg_transactions, stg_subscriptions).select("sub_id", "succ", "fail", "refd")
    joined = groups.join(counts, "sub_id", "left")

    def scaled(c: str):
        return (F.col("_pairs") * F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return joined.select(
        *MART_KEYS,
        scaled("succ").alias("successful_payments"),
        scaled("fail").alias("failed_payments"),
        scaled("refd").alias("refunded_payments"),
    )


def customer_360(
    dim_customers: DataFrame,
    fact_subscriptions: DataFrame,
    stg_transactions: DataFrame,
    stg_subscriptions: DataFrame,
    current_mrr: DataFrame,
    ltv_summary: DataFrame,
) -> DataFrame:
    """One row per customer id of the dimension: smallest name and country,
    name variants, subscription counts, current MRR (``current_mrr``: one
    row per customer with its ``mrr``), LTV and failed and refunded fact
    payments.  Every input is first reduced to
    one row per customer, so the final joins are one-to-one."""
    profile = dim_customers.groupBy("customer_id").agg(
        F.min("company_name").alias("company_name"),
        F.min("country").alias("country"),
        F.countDistinct("company_name").alias("name_variants"),
    )
    subs = fact_subscriptions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("end_date").isNull()).alias("active_subscriptions"),
    )
    current = current_mrr.select("customer_id", F.col("mrr").alias("current_mrr"))
    problems = (
        fact_status_counts(stg_transactions, stg_subscriptions, sub_keys=("customer_id",))
        .groupBy("customer_id")
        .agg(F.sum("fail").alias("failed_payments"), F.sum("refd").alias("refunded_payments"))
    )
    zero = F.lit(0).cast(MONEY)
    return (
        profile.join(subs, "customer_id", "left")
        .join(current, "customer_id", "left")
        .join(ltv_summary.select("customer_id", "ltv"), "customer_id", "left")
        .join(problems, "customer_id", "left")
        .select(
            "customer_id", "company_name", "country", "name_variants",
            F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
            F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions"),
            F.coalesce(F.col("current_mrr"), zero).cast(MONEY).alias("current_mrr"),
            F.coalesce(F.col("ltv"), zero).cast(MONEY).alias("ltv"),
            F.coalesce("failed_payments", F.lit(0)).cast("bigint").alias("failed_payments"),
            F.coalesce("refunded_payments", F.lit(0)).cast("bigint").alias("refunded_payments"),
        )
    )
