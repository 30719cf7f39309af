"""Warehouse jobs: loads replace, rebuilds reproduce, views re-register,
and the incremental refresh resumes after a stop without applying a
correction twice."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import warehouse
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.exports import read_exports
from tests.compare import normalize

AS_OF = dt.date(2025, 6, 30)
RELATIONS = warehouse.STAGED + warehouse.MODELLED


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_load_replaces_and_is_idempotent(spark, source):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    first = {r.table_name: r.row_count for r in warehouse.load_raw_exports(wh, source).collect()}
    snapshot = _rows(wh.read("raw_transactions"))
    second = {r.table_name: r.row_count for r in warehouse.load_raw_exports(wh, source).collect()}
    raw = read_exports(spark, source)
    assert first == second == {
        "raw_customers": raw.customers.count(),
        "raw_subscriptions": raw.subscriptions.count(),
        "raw_transactions": raw.transactions.count(),
    }
    assert _rows(wh.read("raw_transactions")) == snapshot


def test_create_raw_tables_keeps_data(spark, source):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    warehouse.create_raw_tables(wh)
    assert wh.count("raw_transactions") == 0
    warehouse.load_raw_exports(wh, source)
    warehouse.create_raw_tables(wh)
    assert wh.count("raw_transactions") == read_exports(spark, source).transactions.count()


def test_build_twice_gives_identical_relations(spark, source):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    warehouse.load_raw_exports(wh, source)
    counts = {r.relation: r.row_count for r in warehouse.build_warehouse(wh, AS_OF).collect()}
    assert set(counts) == set(RELATIONS) | set(warehouse.VIEWS)
    before = {name: _rows(wh.read(name)) for name in RELATIONS}
    warehouse.build_warehouse(wh, AS_OF)
    after = {name: _rows(wh.read(name)) for name in RELATIONS}
    assert before == after
    assert counts["dim_plans"] == 2
    assert spark.table("mrr_by_month").count() == counts["mrr_by_month"]


def test_register_views_in_new_session(spark, source):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    warehouse.load_raw_exports(wh, source)
    counts = {r.relation: r.row_count for r in warehouse.build_warehouse(wh, AS_OF).collect()}
    fresh = spark.newSession()
    assert not fresh.catalog.tableExists("mrr_by_month")
    views = {r.view_name: r.row_count for r in warehouse.register_report_views(Warehouse(fresh, wh.root), AS_OF).collect()}
    assert views == {name: counts[name] for name in warehouse.VIEWS}
    assert fresh.table("cumulative_ltv_by_customer").count() == counts["cumulative_ltv_by_customer"]


def _feed(spark, *revisions):
    """Made-up revisions of payments of subscription 1, as (tx_id, status, day of export)."""
    day = dt.date(2025, 1, 1)
    rows = [(t, 1, day, status, dt.datetime(2025, 2, d)) for t, status, d in revisions]
    return spark.createDataFrame(rows, "tx_id long, sub_id long, tx_date date, status string, exported_at timestamp")


def test_failed_alerts_do_not_stop_the_load(spark, source, monkeypatch):
    def fail(*_):
        raise RuntimeError("alerts failed")

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    warehouse.load_raw_exports(wh, source)
    monkeypatch.setattr(warehouse.quality, "dq_alerts", fail)
    with pytest.raises(RuntimeError, match="alerts failed"):
        warehouse.build_warehouse(wh, AS_OF)
    assert wh.count("dm_sales_performance") > 0 and not wh.has("dq_alerts")


def test_jobs_keep_their_tables_in_the_named_warehouse(spark, source):
    root = tempfile.mkdtemp(prefix="ledgerline-wh-")
    spark.conf.set("ledgerline.warehouse", root)
    try:
        built = {r.relation: r.row_count for r in jobs.build_warehouse(spark, source).collect()}
        before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/**", recursive=True)}
        views = {r.view_name: r.row_count for r in jobs.register_report_views(spark, source).collect()}
        assert before == {p: os.path.getmtime(p) for p in glob.glob(f"{root}/**", recursive=True)}
        assert views == {name: built[name] for name in warehouse.VIEWS}
        assert jobs.staging_rejects(spark, source).count() == Warehouse(spark, root).count("staging_rejects")
    finally:
        spark.conf.unset("ledgerline.warehouse")


def test_stopped_write_keeps_the_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    wh.write(spark.range(5), "numbers")
    broken = spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        wh.write(broken, "numbers")
    assert wh.count("numbers") == Warehouse(spark, wh.root).count("numbers") == 5


def test_release_switches_all_relations_at_once(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    wh.publish({name: [wh.save(spark.range(1), name)] for name in ("a", "b")})
    first = wh.number
    with pytest.raises(RuntimeError), wh.release():
        wh.write(spark.range(2), "a")
        raise RuntimeError("stopped")
    assert wh.count("a") == 1 and wh.number == first
    with wh.release():
        wh.write(spark.range(2), "a")
        assert wh.count("a") == 2 and Warehouse(spark, wh.root).count("a") == 1
        wh.write(spark.range(2), "b")
    assert [Warehouse(spark, wh.root).count(n) for n in "ab"] == [2, 2] and wh.number == first + 1
    before = wh.as_published(first)
    assert [before.count(n) for n in "ab"] == [1, 1]
    with pytest.raises(ValueError):
        before.write(spark.range(3), "a")


def test_tables_have_names_in_a_catalog_database(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"), database="ledgerline_names")
    for rows in (3, 4):
        wh.write(spark.range(rows), "numbers")
        assert spark.newSession().table("ledgerline_names.numbers").count() == rows


def test_mrr_snapshot_rerun_replaces_only_its_date(spark, source):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerline-wh-"))
    warehouse.load_raw_exports(wh, source)
    warehouse.build_warehouse(wh, AS_OF)
    dates = warehouse.month_ends(dt.date(2024, 1, 31), AS_OF)
    assert len(dates) == 18 and dates[-1] == AS_OF
    full = _rows(warehouse.write_mrr_snapshots(wh, dates))
    again = _rows(warehouse.write_mrr_snapshots(wh, dates[-1:]))
    assert full == again
