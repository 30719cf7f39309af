"""The small load end to end, against results worked out by hand."""

from decimal import Decimal

import pytest

from ledgerline.plans.layers import Layers
from tests import scenario


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(scenario.raw_exports(spark), scenario.AS_OF)


def test_staged_rows(layers):
    names = {r.customer_id: r.company_name for r in layers.stg_customers.collect()}
    assert names == {501: "Harbour Books", 502: "Fjord Optics", 503: "Mesa Tools", 505: "Quiet Studio"}
    assert sorted(r.sub_id for r in layers.stg_subscriptions.collect()) == [71, 72, 72, 73, 74, 77]
    staged = sorted(r.tx_id for r in layers.stg_transactions.collect())
    assert staged == [9001, 9003, 9004, 9005, 9006, 9008, 9009, 9010, 9011]


def test_alerts(layers):
    rows = sorted(layers.dq_alerts.collect(), key=lambda r: r.alert_id)
    assert [(r.alert_id, r.record_id) for r in rows] == [(1, 9008), (2, 73), (3, 9002)]
    assert rows[0].description == "tx_date (2023-02-01) is before start_date (2023-02-10)"
    assert rows[2].description == "Duplicate slot (sub_id=71, date=2023-02-10, status=Success)"


def test_mart_counts_repeated_subscriptions_with_each_of_their_payments(layers):
    rows = {
        r.sub_id: (r.subscription_duration_days, r.subscription_status, r.monthly_revenue,
                   r.successful_payments, r.failed_payments, r.refunded_payments)
        for r in layers.dm_sales_performance.collect()
    }
    assert rows == {
        71: (88, "Expired", Decimal("83.33"), 3, 1, 0),
        72: (77, "Active", Decimal("45.5"), 4, 0, 4),
        73: (-15, "Expired", Decimal("30"), 1, 0, 0),
        74: (122, "Active", Decimal("60"), 0, 1, 0),
    }


def test_mrr(layers):
    rows = [(r.month_label, r.mrr) for r in layers.mrr_by_month.collect()]
    credited = ["83.33", "83.33", "103.33", "83.33", "91", "91", "91"]
    assert rows == [(f"2023-{m:02d}", Decimal(v)) for m, v in enumerate(credited, start=2)]


def test_ltv(layers):
    rows = {
        (r.customer_id, r.month_label): (r.revenue_this_month, r.cumulative_ltv)
        for r in layers.cumulative_ltv_by_customer.collect()
    }
    assert rows == {
        (501, "2023-02"): (Decimal("166.66"), Decimal("166.66")),
        (501, "2023-03"): (Decimal("83.33"), Decimal("249.99")),
        (502, "2023-06"): (Decimal("182"), Decimal("182")),
        (503, "2023-07"): (Decimal("30"), Decimal("30")),
    }


def test_transaction_fact(layers):
    assert layers.fact_transactions.count() == 11
