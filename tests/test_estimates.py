"""Reports without reference SQL, against brute-force versions."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.text import UNICODE_WHITE_SPACE
from ledgerline.operators.profiling import profile_table
from ledgerline.plans.layers import Layers
from ledgerline.sources.exports import read_exports

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "odd")


def test_paying_customers_within_five_percent(spark, source):
    layers = Layers(read_exports(spark, source), AS_OF)
    exact = {
        r.m: r.n
        for r in layers.fact_transactions.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .groupBy(F.trunc("tx_date", "month").alias("m"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    got = {r.payment_month: r.paying_customers for r in jobs.approx_paying_customers_by_month(spark, source).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_quantiles_within_rank_error(spark, source):
    fact = Layers(read_exports(spark, source), AS_OF).fact_subscriptions
    durations, revenue = defaultdict(list), defaultdict(list)
    for r in fact.collect():
        if r.subscription_duration_days is not None:
            durations[r.plan_type].append(r.subscription_duration_days)
        if r.monthly_revenue is not None:
            revenue[r.plan_type].append(float(r.monthly_revenue))
    for r in jobs.approx_duration_quantiles_by_plan(spark, source).collect():
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert _rank_ok(durations[r.plan_type], q, v)
    for r in jobs.approx_monthly_revenue_quantiles(spark, source).collect():
        assert r.rows == len(revenue[r.plan_type])
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(revenue[r.plan_type], q, v)


def test_heavy_subscriptions(spark, source):
    counts = Counter(r.sub_id for r in read_exports(spark, source).transactions.collect() if r.sub_id is not None)
    n = sum(counts.values())
    got = {r.sub_id: r for r in jobs.approx_heavy_subscriptions(spark, source).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n for s in got)
    assert all(abs(got[s].estimated_rows - counts[s]) <= 0.001 * n for s in got)


def _normalize(name):
    stripped = name.strip(UNICODE_WHITE_SPACE)
    return " ".join(filter(None, (part for part in _split_space(stripped)))).lower()


def _split_space(text):
    word = []
    for ch in text:
        if ch in UNICODE_WHITE_SPACE:
            yield "".join(word)
            word = []
        else:
            word.append(ch)
    yield "".join(word)


def test_name_clusters_match_union_find(spark, source):
    rows = read_exports(spark, source).customers.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = set()
    for r in rows:
        if r.customer_id is None or r.company_name is None:
            continue
        name = _normalize(r.company_name)
        if name:
            links.add((r.customer_id, name))
    for cid, name in links:
        a, b = find(("id", cid)), find(("name", name))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    names = defaultdict(set)
    for cid, name in links:
        members[find(("id", cid))].add(cid)
        names[find(("id", cid))].add(name)
    expected = {}
    for root, ids in members.items():
        for cid in ids:
            expected[cid] = (min(ids), len(ids), len(names[root]))
    got = {r.customer_id: (r.cluster_id, r.cluster_size, r.names_in_cluster)
           for r in jobs.customer_name_clusters(spark, source).collect()}
    assert got == expected


def test_raw_data_profile(spark, source):
    raw = read_exports(spark, source)
    got = {(r.table_name, r.column_name): r for r in jobs.raw_data_profile(spark, source).collect()}
    assert len(got) == 19
    for table, df in (("raw_customers", raw.customers), ("raw_transactions", raw.transactions),
                      ("transaction_updates", raw.updates)):
        rows = df.collect()
        for col in df.columns:
            values = [r[col] for r in rows]
            present = [v for v in values if v is not None]
            r = got[(table, col)]
            assert (r.row_count, r.null_count, r.distinct_count) == (len(rows), len(values) - len(present), len(set(present)))
            if present and not isinstance(present[0], dt.datetime):
                assert r.min_text == str(min(present)) and r.max_text == str(max(present))


def test_update_counts_by_hour_emit_closed_hours(spark, source):
    updates = read_exports(spark, source).updates.where(F.col("exported_at").isNotNull()).collect()
    hours = Counter(r.exported_at.replace(minute=0, second=0, microsecond=0) for r in updates)
    newest = max(r.exported_at for r in updates)
    got = {r.hour_start: r.revisions for r in jobs.stream_update_counts_by_hour(spark, source).collect()}
    closed = {h: n for h, n in hours.items() if h + dt.timedelta(hours=1) <= newest - dt.timedelta(hours=2)}
    assert got == closed


def test_profile_times_are_in_utc(spark):
    times = spark.sql("SELECT explode(array(timestamp_micros(0), timestamp_micros(1741000000500000), NULL)) AS at")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = profile_table(times, "times").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.min_text, row.max_text) == ("1970-01-01 00:00:00", "2025-03-03 11:06:40.5")
