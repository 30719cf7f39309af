"""Audit by name, releases, merged companies, payment history and the laws of receipts."""

import datetime as dt
import os
import tempfile

import pytest

from ledgerline import jobs
from ledgerline.plans import  warehouse
from ledgerline.plans.warehouse import Warehouse
from tests.compare import normalize

AS_OF = dt.date(2025, 6, 30)


def rows(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def test_warehouse_found_by_name_passes_all_checks(spark, source):
    found = jobs.saved_warehouse_audit(spark, source).collect()
    assert len(found) == 10 and all(r.passed for r in found), found


def test_each_customer_id_is_in_one_company(spark, source):
    root = tempfile.mkdtemp(prefix="ledgerline-wh-")
    spark.conf.set("ledgerline.warehouse", root)
    try:
        merged = jobs.merge_duplicate_customers(spark, source).collect()
    finally:
        spark.conf.unset("ledgerline.warehouse")
    customers = jobs.dim_customers(spark, source).collect()
    company = {i: r for r in merged for i in r.customer_ids}
    assert sum(len(r.customer_ids) for r in merged) == len(company) and set(company) == {c.customer_id for c in customers}
    clusters = {r.customer_id: r.cluster_id for r in jobs.customer_name_clusters(spark, source).collect()}
    by_group = {}
    for i in company:
        by_group.setdefault(clusters.get(i, i), set()).add(i)
    assert sorted(map(sorted, by_group.values())) == sorted(r.customer_ids for r in merged)
    facts = [r.customer_id for r in jobs.fact_subscriptions(spark, source).collect()]
    ltv = {r.customer_id: r.ltv or 0 for r in jobs.customer_ltv_summary(spark, source).collect()}
    for r in merged:
        mine = [c for c in customers if c.customer_id in r.customer_ids]
        least = lambda values: min((v for v in values if v), default="" if "" in values else None)
        assert r.company_id == min(r.customer_ids) and r.subscriptions == sum(facts.count(i) for i in r.customer_ids)
        assert (r.company_name, r.country) == (least([c.company_name for c in mine]), least([c.country for c in mine]))
        assert r.ltv == sum(ltv.get(i, 0) for i in r.customer_ids)
    moved = Warehouse(spark, root).read("company_subscriptions")
    expected = [
        (s.sub_id, company[s.customer_id].company_id if s.customer_id in company else s.customer_id, *s[2:])
        for s in jobs.stg_subscriptions(spark, source).collect()
    ]
    assert rows(moved) == normalize(expected)
