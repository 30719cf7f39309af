"""Physical plans: no Python UDFs, no Cartesian products, filters and
projections reach the Parquet scan."""

import os

import pytest

from ledgerline import jobs

BATCH_REPORTS = [
    "stg_customers", "stg_subscriptions", "stg_transactions", "dq_transaction_before_start",
    "dq_end_before_start", "dq_duplicate_transaction", "dq_alert_summary", "staging_rejects",
    "dq_orphan_transactions", "dim_customers", "fact_subscriptions", "fact_transactions",
    "dm_sales_performance", "mrr_by_month", "mrr_with_running_total", "mrr_by_plan", "mrr_by_country",
    "customer_mrr_by_month", "mrr_as_known_on", "mrr_movements", "customer_churn_by_month",
    "net_revenue_retention_by_cohort", "active_subscriptions_by_month", "cumulative_ltv_by_customer",
    "customer_ltv_summary", "top_customers_by_ltv", "ltv_by_country", "signup_cohort_retention",
    "payment_outcomes_by_month", "failed_payment_recovery", "refund_rate_by_plan", "unpaid_monthly_periods",
    "first_paid_date_by_subscription", "customer_id_conflicts", "subscription_id_conflicts",
    "duplicate_hotspots", "subscription_renewal_chains", "plan_conversions", "merge_transaction_updates",
    "latest_transaction_status", "status_transitions_from_updates", "update_lag_by_month",
    "stg_transactions_after_updates", "mrr_after_updates", "approx_paying_customers_by_month",
    "approx_duration_quantiles_by_plan", "approx_monthly_revenue_quantiles", "customer_360",
    "raw_data_profile",
]

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_plan_has_no_python_or_cartesian_steps(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for word in BANNED:
        assert word not in text, f"{name} plans a {word}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.stg_subscriptions(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(sub_id), IsNotNull(customer_id), In(plan_type" in text
    df = jobs.dq_end_before_start(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<sub_id:bigint,start_date:date,end_date:date>" in text
