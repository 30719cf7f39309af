"""Generated small tables (NULLs, repeated rows, reused ids) against plain
Python versions of staging, duplicate and early-payment alerts, and MRR."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerline.operators import quality
from ledgerline.plans.layers import Layers
from ledgerline.schemas import RAW_CUSTOMERS, RAW_SUBSCRIPTIONS, RAW_TRANSACTIONS
from ledgerline.sources.exports import RawExports

AS_OF = dt.date(2025, 6, 30)
VALID = ("Success", "Failed", "Refunded")


def _maybe(rng, value, p=0.1):
    return None if rng.random() < p else value


def _tables(seed):
    rng = random.Random(seed)
    day0 = dt.date(2024, 1, 1)
    subs = []
    for _ in range(rng.randint(5, 25)):
        start = day0 + dt.timedelta(days=rng.randint(0, 500))
        end = _maybe(rng, start + dt.timedelta(days=rng.randint(-60, 400)), 0.4)
        row = (_maybe(rng, rng.randint(1, 12)), _maybe(rng, rng.randint(1, 5)),
               rng.choice(["Monthly", "Annual", "monthly", None]), _maybe(rng, start, 0.05), end,
               _maybe(rng, Decimal(rng.randint(-5, 3000)) / Decimal(rng.choice([1, 100, 1000000000])), 0.1))
        subs.extend([row] * rng.choice([1, 1, 1, 2]))
    txs = []
    for _ in range(rng.randint(10, 60)):
        row = (_maybe(rng, rng.randint(1, 40)), _maybe(rng, rng.randint(1, 12)),
               _maybe(rng, day0 + dt.timedelta(days=rng.randint(-30, 550))),
               rng.choice(["Success", "Success", "Failed", "Refunded", "Pending", "success", None]))
        txs.extend([row] * rng.choice([1, 1, 2, 3]))
    customers = [(i, f"Customer {i}", "US", day0) for i in range(1, 6)]
    return customers, subs, txs


def _stg(txs):
    slots = defaultdict(list)
    for t in txs:
        if t[3] in VALID:
            slots[(t[1], t[2], t[3])].append(t[0])
    kept = []
    for (sub, day, status), ids in slots.items():
        low = None if None in ids else min(ids)
        kept.append((low, sub, day, status))
    return kept, slots


def _month(d):
    return d.year * 12 + d.month - 1


def _monthly_revenue(plan, amount):
    if amount is None:
        return None
    if plan != "Annual":
        return amount
    cents = (abs(amount) * 100 / 12).quantize(Decimal("1"), rounding="ROUND_HALF_UP")
    return (cents if amount >= 0 else -cents) / 100


@pytest.mark.parametrize("seed", range(6))
def test_against_brute_force(spark, seed):
    customers, subs, txs = _tables(seed)
    raw = RawExports(
        customers=spark.createDataFrame(customers, RAW_CUSTOMERS),
        subscriptions=spark.createDataFrame(subs, RAW_SUBSCRIPTIONS),
        transactions=spark.createDataFrame(txs, RAW_TRANSACTIONS),
    )
    layers = Layers(raw, AS_OF)

    kept, slots = _stg(txs)
    assert Counter(tuple(r) for r in layers.stg_transactions.collect()) == Counter(kept)

    dups = Counter()
    for (sub, day, status), ids in slots.items():
        remaining = Counter(ids)
        remaining[None if None in ids else min(ids)] -= 1
        for tx_id, n in remaining.items():
            dups[tx_id] += n
    got_dups = Counter(r.record_id for r in quality.dq_duplicate_transaction(raw.transactions).collect())
    assert got_dups == +dups

    early = Counter()
    for t in txs:
        for s in subs:
            if t[1] is not None and t[1] == s[0] and t[2] is not None and s[3] is not None and t[2] < s[3]:
                early[(t[0], f"tx_date ({t[2]}) is before start_date ({s[3]})")] += 1
    got_early = Counter((r.record_id, r.description)
                        for r in quality.dq_transaction_before_start(raw.transactions, raw.subscriptions).collect())
    assert got_early == early

    paid = {t[1] for t in txs if t[3] == "Success" and t[1] is not None}
    credits = defaultdict(list)
    for s in subs:
        if s[0] is None or s[1] is None or s[2] not in ("Monthly", "Annual") or s[0] not in paid or s[3] is None:
            continue
        last = s[4] if s[4] is not None else AS_OF
        for m in range(_month(s[3]), _month(last) + 1):
            credits[m].append(_monthly_revenue(s[2], s[5]))
    expected = {}
    for m, values in credits.items():
        present = [v for v in values if v is not None]
        expected[dt.date(m // 12, m % 12 + 1, 1)] = sum(present, Decimal(0)) if present else None
    got = {r.report_month: r.mrr for r in layers.mrr_by_month.collect()}
    assert got == expected

    ids = sorted(r.alert_id for r in layers.dq_alerts.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert len(ids) == sum(early.values()) + sum(dups.values()) + sum(
        1 for s in subs if s[3] is not None and s[4] is not None and s[4] < s[3]
    )


@pytest.mark.parametrize("seed", range(6, 10))
def test_mart_and_ltv_against_brute_force(spark, seed):
    _, subs, txs = _tables(seed)
    rng = random.Random(seed)
    day0 = dt.date(2024, 1, 1)
    customers = []
    for i in range(1, 6):
        names = [f"Customer {i}"] + ([f"Customer {i} Ltd"] if rng.random() < 0.3 else [])
        for name in names:
            customers.extend([(i, name, rng.choice(["US", "DE", None]), day0)] * rng.choice([1, 1, 2]))
    raw = RawExports(
        customers=spark.createDataFrame(customers, RAW_CUSTOMERS),
        subscriptions=spark.createDataFrame(subs, RAW_SUBSCRIPTIONS),
        transactions=spark.createDataFrame(txs, RAW_TRANSACTIONS),
    )
    layers = Layers(raw, AS_OF)
    kept, _ = _stg(txs)
    stg_subs = [s for s in subs if s[0] is not None and s[1] is not None and s[2] in ("Monthly", "Annual")]
    facts = [t + (s[1], s[3], s[2]) for t in kept for s in stg_subs if t[1] is not None and t[1] == s[0]]

    mart = Counter()
    for s in stg_subs:
        for c in customers:
            if c[0] != s[1]:
                continue
            key = (s[0], s[1], c[1], c[2], s[2], s[3], s[4], s[5])
            matches = [f for f in facts if f[1] == s[0]]
            mart[key + ("S",)] += sum(1 for f in matches if f[3] == "Success")
            mart[key + ("F",)] += sum(1 for f in matches if f[3] == "Failed")
            mart[key + ("R",)] += sum(1 for f in matches if f[3] == "Refunded")
    got = Counter()
    for r in layers.dm_sales_performance.collect():
        key = (r.sub_id, r.customer_id, r.customer_name, r.customer_country, r.plan_type, r.start_date,
               r.end_date, r.total_amount)
        got[key + ("S",)] += r.successful_payments
        got[key + ("F",)] += r.failed_payments
        got[key + ("R",)] += r.refunded_payments
    assert +got == +mart

    revenue = defaultdict(list)
    for f in facts:
        if f[3] != "Success":
            continue
        for s in stg_subs:
            if s[0] != f[1]:
                continue
            for c in customers:
                if c[0] == f[4]:
                    month = dt.date(f[2].year, f[2].month, 1) if f[2] else None
                    revenue[(c[0], c[1], month)].append(_monthly_revenue(s[2], s[5]))
    expected = {}
    for key, values in revenue.items():
        present = [v for v in values if v is not None]
        expected[key] = sum(present, Decimal(0)) if present else None
    got_ltv = {(r.customer_id, r.company_name, r.spend_month): r.revenue_this_month
               for r in layers.cumulative_ltv_by_customer.collect()}
    assert got_ltv == expected
