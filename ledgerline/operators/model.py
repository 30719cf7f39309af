"""Star schema: the customer and plan dimensions and the two facts."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import monthly_revenue
from ledgerline.schemas import DIM_PLANS, PLAN_ROWS


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension: the staged customers as they are, without a
    surrogate key or history; repeated rows and ids stay."""
    return stg_customers.select("customer_id", "company_name", "country", "signup_date")


def dim_plans(spark: SparkSession) -> DataFrame:
    """Two-row plan lookup.  Revenue is computed from each subscription's own
    amount; this table documents the plans and is not joined."""
    rows = [(plan, cycle, Decimal(value)) for plan, cycle, value in PLAN_ROWS]
    return spark.createDataFrame(rows, DIM_PLANS)


def fact_subscriptions(stg_subscriptions: DataFrame, as_of: _dt.date) -> DataFrame:
    """Staged subscriptions plus duration, status and monthly revenue.

    Duration is the signed day count from start to end, or to ``as_of`` while
    open.  Any end date, even a future one, makes a subscription Expired.
    """
    end = F.coalesce(F.col("end_date"), F.lit(as_of))
    return stg_subscriptions.select(
        "sub_id", "customer_id", "plan_type", "start_date", "end_date", "amount",
        F.datediff(end, F.col("start_date")).cast("bigint").alias("subscription_duration_days"),
        F.when(F.col("end_date").isNull(), "Active").otherwise("Expired").alias("subscription_status"),
        monthly_revenue().alias("monthly_revenue"),
    )


def fact_transactions(stg_transactions: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """Staged payments joined to every staged subscription row with their
    sub_id (inner): the owner, the subscription's start and its plan."""
    subs = stg_subscriptions.select(
        "sub_id", "customer_id", F.col("start_date").alias("sub_start_date"), "plan_type"
    )
    return stg_transactions.join(subs, "sub_id").select(
        "tx_id", "sub_id", "tx_date", "status", "customer_id", "sub_start_date", "plan_type"
    )
