"""Edge cases on small hand-built tables (as_of 2025-04-30)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality, staging
from ledgerline.plans.layers import Layers
from ledgerline.schemas import RAW_CUSTOMERS, RAW_SUBSCRIPTIONS, RAW_TRANSACTIONS
from ledgerline.sources.exports import RawExports

AS_OF = dt.date(2025, 4, 30)
D = dt.date.fromisoformat


def build(spark, customers=None, subs=None, txs=None):
    customers = customers if customers is not None else [(1, "Acme", "US", D("2024-01-01"))]
    subs = [
        (s[0], s[1], s[2], D(s[3]) if s[3] else None, D(s[4]) if s[4] else None,
         Decimal(s[5]) if s[5] is not None else None)
        for s in (subs or [])
    ]
    txs = [(t[0], t[1], D(t[2]) if t[2] else None, t[3]) for t in (txs or [])]
    raw = RawExports(
        customers=spark.createDataFrame(customers, RAW_CUSTOMERS),
        subscriptions=spark.createDataFrame(subs, RAW_SUBSCRIPTIONS),
        transactions=spark.createDataFrame(txs, RAW_TRANSACTIONS),
    )
    return Layers(raw, AS_OF)


def mrr(layers):
    return {r.month_label: r.mrr for r in layers.mrr_by_month.collect()}


def alerts(layers):
    return sorted((r.check_name, r.record_id) for r in layers.dq_alerts.collect())


def test_names_are_stripped_of_unicode_space(spark):
    # Made-up names, padded with assorted white space for the test.
    layers = build(spark, customers=[
        (1, " \tAcme Corp　", " US\n", None),
        (2, "   ", None, None),
        (3, "Café 東京", " de ", None),
    ])
    rows = {r.customer_id: (r.company_name, r.country) for r in layers.stg_customers.collect()}
    assert rows == {1: ("Acme Corp", "US"), 2: ("", None), 3: ("Café 東京", "de")}


def test_dirty_enumerations_drop_without_alert(spark):
    layers = build(spark, subs=[
        (1, 1, "monthly", "2024-01-01", None, "10"),
        (2, 1, None, "2024-01-01", None, "10"),
        (None, 1, "Monthly", "2024-01-01", None, "10"),
        (4, 1, "Annual ", "2024-01-01", None, "10"),
    ], txs=[(1, 1, "2024-02-01", "success"), (2, 1, "2024-02-01", None)])
    assert layers.stg_subscriptions.count() == 0
    assert layers.stg_transactions.count() == 0
    assert alerts(layers) == []


def test_monthly_revenue_rounding(spark):
    layers = build(spark, subs=[
        (1, 1, "Annual", "2024-01-01", None, "1000"),
        (2, 1, "Annual", "2024-01-01", None, "0.30"),
        (3, 1, "Annual", "2024-01-01", None, "-0.30"),
        (4, 1, "Monthly", "2024-01-01", None, "1.123456789"),
        (5, 1, "Annual", "2024-01-01", None, "0.000000001"),
    ])
    got = {r.sub_id: r.monthly_revenue for r in layers.fact_subscriptions.collect()}
    assert got == {1: Decimal("83.33"), 2: Decimal("0.03"), 3: Decimal("-0.03"),
                   4: Decimal("1.123456789"), 5: Decimal("0")}
    assert layers.fact_subscriptions.schema["monthly_revenue"].dataType.simpleString() == "decimal(38,9)"


def test_null_amount_alone_gives_null_mrr(spark):
    layers = build(spark, subs=[(1, 1, "Monthly", "2024-01-10", "2024-01-20", None)],
                   txs=[(1, 1, "2024-01-10", "Success")])
    assert mrr(layers) == {"2024-01": None}


def test_reversed_periods(spark):
    layers = build(spark, subs=[
        (1, 1, "Monthly", "2024-05-20", "2024-03-10", "10"),
        (2, 1, "Monthly", "2024-05-20", "2024-05-10", "20"),
    ], txs=[(1, 1, "2024-05-20", "Success"), (2, 2, "2024-05-20", "Success")])
    durations = {r.sub_id: r.subscription_duration_days for r in layers.fact_subscriptions.collect()}
    assert durations == {1: -71, 2: -10}
    assert mrr(layers) == {"2024-05": Decimal("20")}
    assert alerts(layers) == [("end_before_start", 1), ("end_before_start", 2)]


def test_same_day_period_and_future_start(spark):
    layers = build(spark, subs=[
        (1, 1, "Monthly", "2024-06-05", "2024-06-05", "10"),
        (2, 1, "Monthly", "2025-06-01", None, "20"),
        (3, 1, "Monthly", "2025-01-01", "2025-12-31", "30"),
    ], txs=[(1, 1, "2024-06-05", "Success"), (2, 2, "2025-06-01", "Success"), (3, 3, "2025-01-01", "Success")])
    facts = {r.sub_id: r for r in layers.fact_subscriptions.collect()}
    assert facts[1].subscription_duration_days == 0
    assert (facts[2].subscription_status, facts[2].subscription_duration_days) == ("Active", -32)
    assert facts[3].subscription_status == "Expired"
    months = mrr(layers)
    assert months["2024-06"] == Decimal("10")
    assert "2025-06" in months and months["2025-12"] == Decimal("30")
    assert all(v == Decimal("30") for k, v in months.items() if k >= "2025-01")
    assert alerts(layers) == []


def test_null_start_counts_in_ltv_only(spark):
    layers = build(spark, subs=[(1, 1, "Monthly", None, None, "10")], txs=[(1, 1, "2024-02-01", "Success")])
    assert [r.subscription_duration_days for r in layers.fact_subscriptions.collect()] == [None]
    assert mrr(layers) == {}
    assert [(r.month_label, r.cumulative_ltv) for r in layers.cumulative_ltv_by_customer.collect()] == [
        ("2024-02", Decimal("10"))
    ]


def test_unpaid_unknown_customer_and_unknown_subscription(spark):
    layers = build(spark, subs=[
        (1, 1, "Monthly", "2024-01-01", "2024-01-31", "10"),
        (2, 99, "Monthly", "2024-01-01", "2024-02-15", "20"),
    ], txs=[(1, 2, "2024-01-01", "Success"), (2, 7, "2024-01-01", "Success")])
    mart = {r.sub_id: r for r in layers.dm_sales_performance.collect()}
    assert list(mart) == [1]
    assert (mart[1].successful_payments, mart[1].failed_payments, mart[1].refunded_payments) == (0, 0, 0)
    assert mrr(layers) == {"2024-01": Decimal("20"), "2024-02": Decimal("20")}
    assert layers.cumulative_ltv_by_customer.count() == 0
    assert layers.stg_transactions.count() == 2
    assert layers.fact_transactions.count() == 1
    assert alerts(layers) == []


def test_refund_does_not_reduce(spark):
    layers = build(spark, subs=[(1, 1, "Monthly", "2024-01-01", "2024-01-31", "10")],
                   txs=[(1, 1, "2024-01-05", "Success"), (2, 1, "2024-01-05", "Refunded")])
    assert layers.stg_transactions.count() == 2
    assert mrr(layers) == {"2024-01": Decimal("10")}
    assert [r.revenue_this_month for r in layers.cumulative_ltv_by_customer.collect()] == [Decimal("10")]


def test_early_payments_and_duplicates(spark):
    layers = build(spark, subs=[(1, 1, "Monthly", "2024-05-01", None, "10")], txs=[
        (1, 1, "2024-04-01", "Pending"),
        (2, 1, "2024-04-10", "Success"),
        (3, 1, "2024-04-10", "Success"),
        (None, 1, "2024-06-01", "Success"),
        (4, 1, "2024-06-01", "Success"),
    ])
    assert alerts(layers) == [
        ("duplicate_transaction", 3), ("duplicate_transaction", 4),
        ("transaction_before_subscription_start", 1),
        ("transaction_before_subscription_start", 2),
        ("transaction_before_subscription_start", 3),
    ]
    kept = sorted((r.tx_id or 0) for r in layers.stg_transactions.collect())
    assert kept == [0, 2]
    ids = sorted((r.alert_id, r.check_name) for r in layers.dq_alerts.collect())
    assert [i for i, _ in ids] == [1, 2, 3, 4, 5]
    assert [c for _, c in ids][:3] == ["transaction_before_subscription_start"] * 3


def test_null_dates_and_null_descriptions(spark):
    layers = build(spark, subs=[(1, 1, "Monthly", "2024-05-01", None, "10")],
                   txs=[(1, 1, None, "Success"), (2, 1, None, "Success"), (3, 1, "2024-05-02", "Success")])
    dup = [(r.record_id, r.description) for r in quality.dq_duplicate_transaction(layers.raw.transactions).collect()]
    assert dup == [(2, None)]
    ltv = sorted(layers.cumulative_ltv_by_customer.collect(), key=lambda r: r.cumulative_ltv)
    assert [(r.spend_month, r.cumulative_ltv) for r in ltv] == [(None, Decimal("10")), (D("2024-05-01"), Decimal("20"))]


def test_repeated_subscription_row_multiplies(spark):
    row = (1, 1, "Monthly", "2024-01-01", "2024-01-31", "10")
    layers = build(spark, subs=[row, row], txs=[(1, 1, "2024-01-05", "Success")])
    assert mrr(layers) == {"2024-01": Decimal("20")}
    assert [r.successful_payments for r in layers.dm_sales_performance.collect()] == [4]
    assert [r.revenue_this_month for r in layers.cumulative_ltv_by_customer.collect()] == [Decimal("40")]


def test_one_id_two_names(spark):
    layers = build(spark, customers=[(1, "Beta", "US", None), (1, "Alpha", "DE", None)],
                   subs=[(1, 1, "Monthly", "2024-01-01", "2024-01-31", "10")],
                   txs=[(1, 1, "2024-01-05", "Success")])
    assert sorted(r.customer_name for r in layers.dm_sales_performance.collect()) == ["Alpha", "Beta"]
    ltv = [(r.company_name, r.cumulative_ltv) for r in layers.cumulative_ltv_by_customer.collect()]
    assert sorted(ltv) == [("Alpha", Decimal("10")), ("Beta", Decimal("20"))]


def test_sentinel_end_date_credits_every_month(spark):
    layers = build(spark, subs=[(1, 1, "Monthly", "2024-11-15", "9999-12-31", "10")],
                   txs=[(1, 1, "2024-11-15", "Success")])
    months = mrr(layers)
    assert len(months) == (9999 - 2024) * 12 + 2
    assert months["9999-12"] == Decimal("10")


def test_empty_inputs(spark):
    layers = build(spark, customers=[])
    for name in ("stg_customers", "stg_subscriptions", "stg_transactions", "dq_alerts", "dim_customers",
                 "fact_subscriptions", "fact_transactions", "dm_sales_performance", "mrr_by_month",
                 "cumulative_ltv_by_customer"):
        assert getattr(layers, name).count() == 0, name
    assert layers.dim_plans.count() == 2


def test_staged_plus_duplicates_equal_valid(spark, data_root):
    import os
    from ledgerline.sources.exports import read_exports
    raw = read_exports(spark, os.path.join(data_root, "odd"))
    valid = staging.valid_transactions(raw.transactions).count()
    assert staging.stg_transactions(raw.transactions).count() + staging.duplicate_transactions(raw.transactions).count() == valid


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_results_ignore_partitioning(spark, data_root, parts):
    import os
    from ledgerline.sources.exports import read_exports
    from tests.compare import normalize
    raw = read_exports(spark, os.path.join(data_root, "sf0.001"))
    shuffled = RawExports(raw.customers.repartition(parts), raw.subscriptions.repartition(parts),
                          raw.transactions.repartition(parts))
    a, b = Layers(raw, AS_OF), Layers(shuffled, AS_OF)
    for name in ("dq_alerts", "mrr_by_month", "dm_sales_performance", "cumulative_ltv_by_customer"):
        assert normalize(getattr(a, name).collect()) == normalize(getattr(b, name).collect()), name


def test_numbering_splits_long_runs_of_identical_rows(spark):
    from ledgerline.operators.numbering import number_rows
    rows = [("a", 1)] * 25 + [("b", 2)] * 3 + [(None, 3)] + [("c", None)] * 7
    df = spark.createDataFrame(rows, "k string, v int").repartition(4)
    numbered = number_rows(df, [F.col("k").asc_nulls_first()], "row_id", chunk=4).collect()
    ids = sorted(r.row_id for r in numbered)
    assert ids == list(range(1, len(rows) + 1))
    by_key = {}
    for r in numbered:
        by_key.setdefault(r.k, []).append(r.row_id)
    assert sorted(by_key[None]) == [1]
    assert sorted(by_key["a"]) == list(range(2, 27))
    assert sorted(by_key["b"]) == [27, 28, 29]
    assert sorted(by_key["c"]) == list(range(30, 37))


def test_replicate_spreads_long_runs(spark):
    from ledgerline.operators.replication import replicate
    df = spark.createDataFrame([("a", 11), ("b", 3), ("c", 0), ("d", None)], "k string, n bigint")
    rows = replicate(df, "n", chunk=4).collect()
    assert sorted(r.k for r in rows) == ["a"] * 11 + ["b"] * 3


def test_duplicates_of_one_heavily_repeated_payment(spark):
    # One payment row repeated many times: all copies but one are duplicates.
    layers = build(spark, subs=[(1, 1, "Monthly", "2024-01-01", None, "10")],
                   txs=[(7, 1, "2024-01-05", "Success")] * 50 + [(3, 1, "2024-01-05", "Success")])
    dup = sorted(r.record_id for r in quality.dq_duplicate_transaction(layers.raw.transactions).collect())
    assert dup == [7] * 50
    assert [r.tx_id for r in layers.stg_transactions.collect()] == [3]


def test_duplicates_beside_saved_staged_payments(spark):
    # Slots with copies, with null ids and with null parts, and one of a single payment.
    rows = [(7, 1, "2024-01-05", "Success")] * 3 + [(3, 1, "2024-01-05", "Success"), (9, 2, "2024-01-05", "Failed")]
    rows += [(None, 2, "2024-02-05", "Failed")] * 2 + [(4, 2, "2024-02-05", "Failed"), (5, None, None, "Refunded"), (6, None, None, "Refunded")]
    raw = build(spark, subs=[(1, 1, "Monthly", "2024-01-01", None, "10")], txs=[*rows, (8, 1, "2024-01-05", "Other")]).raw
    staged = staging.stg_transactions(raw.transactions)
    found = staging.duplicates_beside(raw.transactions, staged)
    left = {(r.tx_id, r.sub_id, r.status): r["_n"] for r in found.collect()}
    assert left == {(7, 1, "Success"): 3, (None, 2, "Failed"): 1, (4, 2, "Failed"): 1, (6, None, "Refunded"): 1}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    logs = [quality.dq_alerts(raw.transactions, raw.subscriptions, s).orderBy("alert_id").collect() for s in (None, staged)]
    assert logs[0] == logs[1]


def test_duplicates_from_saved_slots_shuffle_few_payments(spark, tmp_path):
    from tests.compare import normalize
    # Slots of one to four payments, with copies, with null ids and with null parts.
    rows = [(7, 1, "2024-01-05", "Success")] * 3 + [(3, 1, "2024-01-05", "Success"), (9, 2, "2024-01-05", "Failed")]
    rows += [(None, 2, "2024-02-05", "Failed")] * 2 + [(4, 2, "2024-02-05", "Failed"), (5, None, None, "Refunded"), (6, None, None, "Refunded")]
    rows += [(11, 3, "2024-03-05", "Failed")] * 2 + [(None, 3, "2023-03-05", "Failed"), (12, 3, "2023-03-05", "Failed")]
    rows += [(None, 4, None, "Failed")] * 2 + [(8, 1, "2024-01-05", "Other")] * 2
    raw = build(spark, subs=[(s, 1, "Monthly", "2024-01-10", None, "10") for s in (1, 1, 3)], txs=rows).raw
    staging.staged_slots(raw.transactions).where("slot_rows > 1").write.parquet(f"{tmp_path}/slots")
    slots = spark.read.parquet(f"{tmp_path}/slots")
    found = staging.duplicates_in_slots(raw.transactions, slots)
    assert normalize(found.collect()) == normalize(staging.counted_duplicates(raw.transactions).collect())
    # The payments meet the few large slots where they are, before anything is grouped.
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    logs = [quality.dq_alerts(raw.transactions, raw.subscriptions, s).orderBy("alert_id").collect() for s in (None, slots)]
    assert logs[0] == logs[1] and any(r.record_id == 7 for r in logs[0])


def test_early_payments_are_shuffled_once(spark):
    raw = build(spark, subs=[(1, 1, "Monthly", "2024-01-10", None, "10")] * 2, txs=[(7, 1, "2024-01-05", "Other")] * 3).raw
    none = raw.transactions.where("false")
    alerts = quality.counted_payment_alerts(raw.transactions, none, raw.subscriptions)
    assert alerts.agg(F.sum("_n")).first()[0] == 6
    assert "Aggregate [tx_id" not in alerts._jdf.queryExecution().optimizedPlan().toString()
