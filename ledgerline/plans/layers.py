"""The warehouse layers as lazy DataFrames over one set of raw tables."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerline.operators import ltv, mart, model, quality, revenue, staging
from ledgerline.sources.exports import RawExports


class Layers:
    """Staging, star schema, mart and report frames, built lazily.

    Nothing is computed until an action runs; frames used by several
    reports are defined once so that their plans share a lineage.
    """

    def __init__(self, raw: RawExports, as_of: _dt.date):
        self.raw = raw
        self.as_of = as_of

    @property
    def spark(self):
        return self.raw.transactions.sparkSession

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.raw.subscriptions)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw.transactions)

    # data quality
    @cached_property
    def dq_alerts(self) -> DataFrame:
        return quality.dq_alerts(self.raw.transactions, self.raw.subscriptions)

    # star schema
    @cached_property
    def dim_customers(self) -> DataFrame:
        return model.dim_customers(self.stg_customers)

    @cached_property
    def dim_plans(self) -> DataFrame:
        return model.dim_plans(self.spark)

    @cached_property
    def fact_subscriptions(self) -> DataFrame:
        return model.fact_subscriptions(self.stg_subscriptions, self.as_of)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return model.fact_transactions(self.stg_transactions, self.stg_subscriptions)

    # mart and reports
    @cached_property
    def dm_sales_performance(self) -> DataFrame:
        return mart.dm_sales_performance(
            self.fact_subscriptions, self.dim_customers, self.stg_transactions, self.stg_subscriptions
        )

    @cached_property
    def mrr_by_month(self) -> DataFrame:
        return revenue.mrr_by_month(self.fact_subscriptions, self.raw.transactions, self.as_of)

    @cached_property
    def cumulative_ltv_by_customer(self) -> DataFrame:
        return ltv.cumulative_ltv_by_customer(
            self.stg_transactions, self.stg_subscriptions, self.fact_subscriptions, self.dim_customers
        )

    @cached_property
    def customer_mrr_by_month(self) -> DataFrame:
        return revenue.customer_mrr_by_month(self.fact_subscriptions, self.raw.transactions, self.as_of)

    @cached_property
    def customer_mrr_periods(self) -> DataFrame:
        return revenue.customer_mrr_periods(self.fact_subscriptions, self.raw.transactions, self.as_of)

    @cached_property
    def customer_ltv_summary(self) -> DataFrame:
        return ltv.customer_ltv_summary(self.stg_transactions, self.stg_subscriptions, self.fact_subscriptions)
