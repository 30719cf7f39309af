"""Customer lifetime value (LTV).

Each successful fact payment credits one month of its subscription's revenue
(so paying an annual plan adds one twelfth of its price); refunds never
subtract.  The fact-grain joins (payment x subscription row x subscription
row x customer row) are replaced by joins of per-key counts: successes are
counted per (sub_id, month) first, so a subscription with a huge share of all
payments is a few rows by the time anything joins, and each group's revenue
is an exact decimal sum times the number of row combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label, month_start
from ledgerline.functions.money import money_times
from ledgerline.operators.revenue import customer_countries
from ledgerline.schemas import MONEY


def _successes(stg_transactions: DataFrame) -> DataFrame:
    return stg_transactions.where((F.col("status") == "Success") & F.col("sub_id").isNotNull())


def _owners(stg_subscriptions: DataFrame) -> DataFrame:
    """Staged rows per (sub_id, owner): the transaction fact's customer."""
    return stg_subscriptions.groupBy("sub_id", "customer_id").agg(F.count(F.lit(1)).alias("_owner_rows"))


def _revenue_per_sub(fact_subscriptions: DataFrame) -> DataFrame:
    """Summed monthly revenue (NULL if all NULL) and row count per sub_id."""
    return fact_subscriptions.groupBy("sub_id").agg(
        F.sum("monthly_revenue").alias("_sub_rev"), F.count(F.lit(1)).alias("_sub_rows")
    )


def monthly_ltv_revenue(
    success_counts: DataFrame,
    stg_subscriptions: DataFrame,
    fact_subscriptions: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Revenue credited per (customer, company name, payment month) from
    successful staged payments counted per (sub_id, ``spend_month``) in
    column ``_cnt``.  Linear in the counts, so disjoint sets of payments
    can be credited separately and summed."""
    owned = success_counts.join(_owners(stg_subscriptions), "sub_id").select(
        "sub_id", "customer_id", "spend_month", (F.col("_cnt") * F.col("_owner_rows")).alias("_cnt")
    )
    return _named_revenue(owned, fact_subscriptions, dim_customers)


def _named_revenue(counts: DataFrame, fact_subscriptions: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue per (customer, company name, month) of payments counted per
    (sub_id, customer_id, ``spend_month``)."""
    credited = (
        counts.join(_revenue_per_sub(fact_subscriptions), "sub_id")
        .select("customer_id", "spend_month", money_times("_sub_rev", "_cnt").alias("_part"))
        .groupBy("customer_id", "spend_month")
        .agg(F.sum("_part").alias("_rev"))
    )
    names = dim_customers.groupBy("customer_id", "company_name").agg(F.count(F.lit(1)).alias("_name_rows"))
    return credited.join(names, "customer_id").select(
        "customer_id", "company_name", "spend_month",
        money_times("_rev", "_name_rows").alias("revenue_this_month"),
    )


def success_counts_by_month(stg_transactions: DataFrame) -> DataFrame:
    """Successful staged payments per (sub_id, spend_month)."""
    return _successes(stg_transactions).groupBy(
        "sub_id", month_start("tx_date").alias("spend_month")
    ).agg(F.count(F.lit(1)).alias("_cnt"))


def running_ltv(monthly: DataFrame) -> DataFrame:
    """Label months and add the running total per customer, ordered by month
    (NULL first) then company name.  One row per customer and month and
    name, so each customer's window is bounded by the calendar."""
    upto = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("spend_month").asc_nulls_first(), F.col("company_name").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "customer_id", "company_name", "spend_month",
        month_label("spend_month").alias("month_label"),
        "revenue_this_month",
        F.sum("revenue_this_month").over(upto).cast(MONEY).alias("cumulative_ltv"),
    )


def cumulative_ltv_by_customer(
    stg_transactions: DataFrame,
    stg_subscriptions: DataFrame,
    fact_subscriptions: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Revenue credited per (customer, company name, payment month) and its
    running total per customer, ordered by month (NULL month first) then
    name.  Customers without a successful payment have no rows."""
    monthly = monthly_ltv_revenue(
        success_counts_by_month(stg_transactions), stg_subscriptions, fact_subscriptions, dim_customers
    )
    return running_ltv(monthly)


def cumulative_ltv_from_facts(
    fact_transactions: DataFrame, fact_subscriptions: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """``cumulative_ltv_by_customer`` from the saved star schema alone."""
    counts = fact_transactions.where(F.col("status") == "Success").groupBy(
        "sub_id", "customer_id", month_start("tx_date").alias("spend_month")
    ).agg(F.count(F.lit(1)).alias("_cnt"))
    return running_ltv(_named_revenue(counts, fact_subscriptions, dim_customers))


def customer_ltv_summary(
    stg_transactions: DataFrame, stg_subscriptions: DataFrame, fact_subscriptions: DataFrame
) -> DataFrame:
    """Per customer of the transaction fact: LTV, successful fact payments
    joined to subscription rows, distinct subscriptions paid, and first and
    last payment dates.  Customers need not exist in the dimension."""
    per_sub = _successes(stg_transactions).groupBy("sub_id").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("tx_date").alias("_first"),
        F.max("tx_date").alias("_last"),
    )
    joined = per_sub.join(_owners(stg_subscriptions), "sub_id").join(_revenue_per_sub(fact_subscriptions), "sub_id")
    combos = F.col("_cnt") * F.col("_owner_rows")
    return joined.groupBy("customer_id").agg(
        F.sum(money_times("_sub_rev", combos)).cast(MONEY).alias("ltv"),
        F.sum(combos * F.col("_sub_rows")).cast("bigint").alias("successful_payments"),
        F.count(F.lit(1)).alias("paid_subscriptions"),
        F.min("_first").alias("first_payment_date"),
        F.max("_last").alias("last_payment_date"),
    )


def top_customers_by_ltv(ltv_summary: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` customers by LTV (ties by customer_id), ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one
    merge of n rows per task, so no full sort of all customers happens."""
    top = ltv_summary.where(F.col("ltv").isNotNull()).orderBy(
        F.col("ltv").desc(), F.col("customer_id").asc()
    ).limit(top_n)
    rank = Window.orderBy(F.col("ltv").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(rank).alias("rank_no"), "customer_id", "ltv", "successful_payments"
    )


def ltv_by_country(ltv_summary: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """LTV and paying customers per customer country (NULL when unknown)."""
    return (
        ltv_summary.join(customer_countries(dim_customers), "customer_id", "left")
        .groupBy("country")
        .agg(F.sum("ltv").cast(MONEY).alias("ltv"), F.count(F.lit(1)).alias("paying_customers"))
    )


def paying_customer_months(stg_transactions: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with a successful fact payment."""
    months = _successes(stg_transactions).where(F.col("tx_date").isNotNull()).select(
        "sub_id", month_start("tx_date").alias("pay_month")
    ).distinct()
    owners = stg_subscriptions.select("sub_id", "customer_id").distinct()
    return months.join(owners, "sub_id").select("customer_id", "pay_month").distinct()


def signup_cohort_retention(
    dim_customers: DataFrame, stg_transactions: DataFrame, stg_subscriptions: DataFrame
) -> DataFrame:
    """Share of each signup-month cohort paying successfully in each month,
    by whole calendar months since signup (negative before signup)."""
    members = dim_customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", month_start("signup_date").alias("signup_month")
    ).distinct()
    sizes = members.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (
        F.year("pay_month") * 12 + F.month("pay_month") - F.year("signup_month") * 12 - F.month("signup_month")
    ).cast("int")
    paying = (
        members.join(paying_customer_months(stg_transactions, stg_subscriptions), "customer_id")
        .groupBy("signup_month", since.alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("paying_customers"))
    )
    return paying.join(sizes, "signup_month").select(
        "signup_month", "months_since_signup", "cohort_size", "paying_customers",
        (F.col("paying_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )
