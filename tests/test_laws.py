"""Laws that tie the reports together, checked on the odd tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import ltv, quality, retention, revenue, staging
from ledgerline.plans.layers import Layers
from ledgerline.sources.exports import read_exports
from tests.compare import normalize

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(read_exports(spark, os.path.join(data_root, "odd")), AS_OF)


def _by_month(rows, value="mrr"):
    out = defaultdict(Decimal)
    for r in rows:
        if getattr(r, value) is not None:
            out[r.report_month] += getattr(r, value)
    return dict(out)


def test_split_reports_sum_to_mrr(layers):
    total = _by_month(layers.mrr_by_month.collect())
    pays = layers.raw.transactions
    by_plan = revenue.mrr_by_plan(layers.fact_subscriptions, pays, AS_OF).collect()
    by_country = revenue.mrr_by_country(layers.fact_subscriptions, pays, layers.dim_customers, AS_OF).collect()
    by_customer = layers.customer_mrr_by_month.collect()
    assert _by_month(by_plan) == total
    assert _by_month(by_country) == total
    assert _by_month(by_customer) == total


def test_mrr_equals_revenue_times_months(layers):
    paid = {r.sub_id for r in layers.raw.transactions.where(F.col("status") == "Success").select("sub_id").collect()}
    expected = Decimal(0)
    for r in layers.fact_subscriptions.collect():
        if r.sub_id in paid and r.start_date is not None and r.monthly_revenue is not None:
            end = r.end_date or AS_OF
            months = (end.year * 12 + end.month) - (r.start_date.year * 12 + r.start_date.month) + 1
            expected += r.monthly_revenue * max(months, 0)
    got = sum((r.mrr for r in layers.mrr_by_month.collect() if r.mrr is not None), Decimal(0))
    assert got == expected


def test_mrr_bridge_balances(layers):
    rows = retention.mrr_movements(layers.customer_mrr_by_month).collect()
    previous = Decimal(0)
    for r in rows:
        change = r.new_mrr + r.reactivation_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr
        assert r.total_mrr - previous == change, r.report_month
        previous = r.total_mrr
    assert rows[-1].total_mrr == 0 or rows[-1].report_month.year == 9999


def test_retention_is_the_same_by_month_and_by_period(layers):
    months, periods = layers.customer_mrr_by_month, layers.customer_mrr_periods
    assert periods.count() < months.count() / 2
    for report in (retention.mrr_movements, retention.net_revenue_retention_by_cohort,
                   retention.customer_churn_by_month, retention.arpa_by_month):
        assert sorted(report(periods).collect()) == sorted(report(months).collect())


def test_rejects_and_staged_partition_raw(layers):
    raw = layers.raw
    rejects = Counter(r.source_table for r in quality.staging_rejects(raw.customers, raw.subscriptions,
                                                                      raw.transactions).collect())
    assert layers.stg_customers.count() + rejects["raw_customers"] == raw.customers.count()
    assert layers.stg_subscriptions.count() + rejects["raw_subscriptions"] == raw.subscriptions.count()
    assert layers.stg_transactions.count() + rejects["raw_transactions"] == raw.transactions.count()


def test_orphans_and_matched_partition_staged(layers):
    orphans = quality.dq_orphan_transactions(layers.stg_transactions, layers.stg_subscriptions).count()
    known = layers.stg_subscriptions.select("sub_id").distinct()
    matched = layers.stg_transactions.join(known, "sub_id", "left_semi").count()
    assert orphans + matched == layers.stg_transactions.count()


def test_ltv_summary_meets_running_total(layers):
    summary = {r.customer_id: r.ltv for r in layers.customer_ltv_summary.collect()}
    names = Counter(r.customer_id for r in layers.dim_customers.collect())
    last = {}
    for r in layers.cumulative_ltv_by_customer.collect():
        key = (r.spend_month or dt.date.min, r.company_name or "")
        if r.customer_id not in last or key > last[r.customer_id][0]:
            last[r.customer_id] = (key, r.cumulative_ltv)
    checked = 0
    for cid, (_, cumulative) in last.items():
        if names[cid] == 1:
            assert summary[cid] == cumulative
            checked += 1
    assert checked > 100


def test_known_on_after_all_data_equals_mrr(layers):
    # A payment without a date is never "made by" a given day, so the law
    # holds for the payments that carry a date.
    later = dt.date(9999, 12, 31)
    dated = layers.raw.transactions.where(F.col("tx_date").isNotNull())
    known = revenue.mrr_as_known_on(layers.fact_subscriptions, layers.raw.transactions, later).collect()
    plain = revenue.mrr_by_month(layers.fact_subscriptions, dated, later).collect()
    assert normalize(known) == normalize(plain)


def test_stripping_is_idempotent(layers):
    once = layers.stg_customers
    twice = staging.stg_customers(once)
    assert normalize(once.collect()) == normalize(twice.collect())


def test_top_customers_follow_summary(layers):
    top = ltv.top_customers_by_ltv(layers.customer_ltv_summary).collect()
    ranked = sorted((r for r in layers.customer_ltv_summary.collect() if r.ltv is not None),
                    key=lambda r: (-r.ltv, r.customer_id))[:100]
    assert [(r.rank_no, r.customer_id) for r in top] == [(i + 1, r.customer_id) for i, r in enumerate(ranked)]


def test_each_snapshot_equals_mrr_read_on_its_date(layers):
    dates = [dt.date(2024, 3, 31), dt.date(2025, 6, 30)]
    snaps = revenue.mrr_snapshots(layers.fact_subscriptions, layers.raw.transactions, dates).collect()
    for day in dates:
        got = [(r.report_month, r.month_label, r.mrr) for r in snaps if r.snapshot_date == day]
        plain = revenue.mrr_by_month(layers.fact_subscriptions, layers.raw.transactions, day).collect()
        assert normalize(got) == normalize(plain)
