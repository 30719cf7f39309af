"""Report jobs: each reads the CRM exports under ``source_dir`` and returns
one report as a DataFrame.

Every job takes ``(spark, source_dir)``; reports that depend on the date of
reading also take ``as_of`` (default: the ``ledgerline.asOf`` session setting,
else today).  Jobs that write tables put them below the folder that the
session setting ``ledgerline.warehouse`` names; without it each run writes to
a new folder below the checkpoint root.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    conflicts,
    corrections,
    entity,
    lifecycle,
    ltv,
    mart,
    payments,
    predictive,
    profiling,
    quality,
    receipts,
    retention,
    revenue,
    sketches,
    staging,
)
from ledgerline.plans import audit, refresh, warehouse
from ledgerline.plans.layers import Layers
from ledgerline.session import checkpoint_root, resolve_as_of, scratch_path, warehouse_path
from ledgerline.sources.exports import RawExports, read_export, read_exports
from ledgerline.streaming import jobs as streams
from ledgerline.streaming.sources import stream_export


def _layers(spark: SparkSession, source_dir: str, as_of=None) -> Layers:
    return Layers(read_exports(spark, source_dir), resolve_as_of(spark, as_of))


def _saved(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replaces the warehouse table ``name`` by these rows and returns it."""
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    wh.write(rows, name)
    return wh.read(name)


# staging


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with an id and a name, name and country stripped."""
    return _layers(spark, source_dir).stg_customers


def stg_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions with both ids and a Monthly or Annual plan."""
    return _layers(spark, source_dir).stg_subscriptions


def stg_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid-status payments, one per (subscription, date, status) slot."""
    return _layers(spark, source_dir).stg_transactions


# data quality


def dq_transaction_before_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for payments dated before their subscription starts."""
    raw = read_exports(spark, source_dir)
    return quality.dq_transaction_before_start(raw.transactions, raw.subscriptions)


def dq_end_before_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for subscriptions that end before they start."""
    return quality.dq_end_before_start(read_exports(spark, source_dir).subscriptions)


def dq_duplicate_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for the duplicate payments staging drops."""
    return quality.dq_duplicate_transaction(read_exports(spark, source_dir).transactions)


def dq_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the numbered alert log of all three checks."""
    return _saved(spark, "dq_alerts", _layers(spark, source_dir).dq_alerts)


def dq_alert_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert and flagged-record counts per check."""
    raw = read_exports(spark, source_dir)
    return quality.dq_alert_summary(raw.transactions, raw.subscriptions)


def staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every raw row staging drops, with the first rule it fails."""
    raw = read_exports(spark, source_dir)
    return _saved(
        spark, "staging_rejects", quality.staging_rejects(raw.customers, raw.subscriptions, raw.transactions)
    )


def dq_orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments without a staged subscription."""
    layers = _layers(spark, source_dir)
    return quality.dq_orphan_transactions(layers.stg_transactions, layers.stg_subscriptions)


# star schema and mart


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension."""
    return _layers(spark, source_dir).dim_customers


def fact_subscriptions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The subscription fact."""
    return _layers(spark, source_dir, as_of).fact_subscriptions


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction fact."""
    return _layers(spark, source_dir).fact_transactions


def dm_sales_performance(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Write payment outcomes per subscription of a known customer."""
    return _saved(spark, "dm_sales_performance", _layers(spark, source_dir, as_of).dm_sales_performance)


# revenue


def mrr_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly recurring revenue per calendar month."""
    return _layers(spark, source_dir, as_of).mrr_by_month


def mrr_with_running_total(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """MRR per month with its cumulative total."""
    return revenue.mrr_with_running_total(_layers(spark, source_dir, as_of).mrr_by_month)


def mrr_by_plan(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """MRR per month and plan type."""
    layers = _layers(spark, source_dir, as_of)
    return revenue.mrr_by_plan(layers.fact_subscriptions, layers.raw.transactions, layers.as_of)


def mrr_by_country(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """MRR per month and customer country."""
    layers = _layers(spark, source_dir, as_of)
    return revenue.mrr_by_country(layers.fact_subscriptions, layers.raw.transactions, layers.dim_customers, layers.as_of)


def customer_mrr_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """MRR per customer and month."""
    return _layers(spark, source_dir, as_of).customer_mrr_by_month


def mrr_as_known_on(spark: SparkSession, source_dir: str, known_on=None) -> DataFrame:
    """MRR by month as known on a past date (default: the reporting date)."""
    layers = _layers(spark, source_dir, known_on)
    return revenue.mrr_as_known_on(layers.fact_subscriptions, layers.raw.transactions, layers.as_of)


# lifetime value


def cumulative_ltv_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer and payment month with a running total."""
    return _layers(spark, source_dir).cumulative_ltv_by_customer


def customer_ltv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """LTV, payments and payment dates per customer."""
    return _layers(spark, source_dir).customer_ltv_summary


def top_customers_by_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the highest LTV."""
    return ltv.top_customers_by_ltv(_layers(spark, source_dir).customer_ltv_summary)


def ltv_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """LTV and paying customers per country."""
    layers = _layers(spark, source_dir)
    return ltv.ltv_by_country(layers.customer_ltv_summary, layers.dim_customers)


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying share of each signup-month cohort by months since signup."""
    layers = _layers(spark, source_dir)
    return ltv.signup_cohort_retention(layers.dim_customers, layers.stg_transactions, layers.stg_subscriptions)


def customer_360(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Profile, subscriptions, current MRR, LTV and payment problems per customer."""
    layers = _layers(spark, source_dir, as_of)
    current = revenue.customer_mrr_in_month(
        layers.fact_subscriptions, layers.raw.transactions, layers.as_of, layers.as_of
    )
    return mart.customer_360(
        layers.dim_customers, layers.fact_subscriptions, layers.stg_transactions, layers.stg_subscriptions,
        current, layers.customer_ltv_summary,
    )


# retention


def mrr_movements(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly MRR bridge: new, reactivation, expansion, contraction, churn."""
    return retention.mrr_movements(_layers(spark, source_dir, as_of).customer_mrr_periods)


def arpa_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Average MRR per paying customer per month."""
    return retention.arpa_by_month(_layers(spark, source_dir, as_of).customer_mrr_periods)


def customer_churn_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Logo churn per month."""
    return retention.customer_churn_by_month(_layers(spark, source_dir, as_of).customer_mrr_periods)


def net_revenue_retention_by_cohort(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue retention of first-MRR-month cohorts."""
    return retention.net_revenue_retention_by_cohort(_layers(spark, source_dir, as_of).customer_mrr_periods)


def active_subscriptions_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Running, started and ended subscriptions per month."""
    layers = _layers(spark, source_dir, as_of)
    return retention.active_subscriptions_by_month(layers.fact_subscriptions, layers.as_of)


# payments


def payment_outcomes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful, failed and refunded payments per month."""
    layers = _layers(spark, source_dir)
    return payments.payment_outcomes_by_month(layers.stg_transactions, layers.stg_subscriptions)


def failed_payment_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of failed payments recovered within 14 days, per failure month."""
    layers = _layers(spark, source_dir)
    return payments.failed_payment_recovery(layers.stg_transactions, layers.stg_subscriptions)


def refund_rate_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds versus successes per plan and year."""
    layers = _layers(spark, source_dir)
    return payments.refund_rate_by_plan(layers.stg_transactions, layers.stg_subscriptions)


def unpaid_monthly_periods(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Months a running Monthly subscription recorded no successful payment."""
    layers = _layers(spark, source_dir, as_of)
    return payments.unpaid_monthly_periods(layers.fact_subscriptions, layers.stg_transactions, layers.as_of)


def first_paid_date_by_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    """First successful payment of every staged subscription."""
    layers = _layers(spark, source_dir)
    return payments.first_paid_date_by_subscription(layers.stg_transactions, layers.stg_subscriptions)


# money received


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each staged payment with the money received for it, and the receipts that
    no payment explains to the table ``unmatched_receipts``."""
    layers, money = _layers(spark, source_dir), read_export(spark, source_dir, "payment_receipts")
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    matched = receipts.payment_reconciliation(layers.raw.transactions, layers.stg_subscriptions, money)
    wh.publish({
        "payment_reconciliation": [wh.save(matched, "payment_reconciliation")],
        "unmatched_receipts": [wh.save(receipts.unmatched_receipts(layers.raw.transactions, money), "unmatched_receipts")],
    })
    return wh.read("payment_reconciliation")


def recognized_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash, earned revenue and the deferred balance per month."""
    layers = _layers(spark, source_dir)
    money = read_export(spark, source_dir, "payment_receipts")
    return receipts.recognized_revenue_by_month(layers.raw.transactions, layers.stg_subscriptions, money)


def cash_ltv_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money received and paid back per customer, beside the list-price LTV."""
    layers, money = _layers(spark, source_dir), read_export(spark, source_dir, "payment_receipts")
    return receipts.cash_ltv_by_customer(
        layers.raw.transactions, layers.stg_subscriptions, money, layers.customer_ltv_summary
    )


def accounts_receivable(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Every bill due so far, with what was paid of it and what is owed."""
    layers, money = _layers(spark, source_dir, as_of), read_export(spark, source_dir, "payment_receipts")
    return receipts.accounts_receivable(layers.raw.transactions, layers.stg_subscriptions, money, layers.as_of)


# key conflicts and lifecycle


def customer_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on several raw rows, with their names."""
    return conflicts.customer_id_conflicts(read_exports(spark, source_dir).customers)


def subscription_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription ids on several raw rows."""
    return conflicts.subscription_id_conflicts(read_exports(spark, source_dir).subscriptions)


def duplicate_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 subscriptions with the most duplicate-slot alerts."""
    return conflicts.duplicate_hotspots(read_exports(spark, source_dir).transactions)


def customer_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked through shared normalized company names."""
    return entity.customer_name_clusters(read_exports(spark, source_dir).customers)


def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one customer record per company, and the subscriptions moved to their
    company to the table ``company_subscriptions``."""
    layers = _layers(spark, source_dir)
    members = _saved(spark, "company_members", entity.companies(
        layers.dim_customers, entity.customer_name_clusters(layers.raw.customers)
    ))
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    merged = entity.merged_customers(members, layers.dim_customers, layers.fact_subscriptions, layers.customer_ltv_summary)
    moved = entity.subscriptions_of_companies(layers.stg_subscriptions, members)
    wh.publish({
        "merged_customers": [wh.save(merged, "merged_customers")],
        "company_subscriptions": [wh.save(moved, "company_subscriptions")],
    })
    return wh.read("merged_customers")


def subscription_renewal_chains(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Unbroken runs of coverage per customer."""
    layers = _layers(spark, source_dir, as_of)
    return lifecycle.subscription_renewal_chains(layers.fact_subscriptions, layers.as_of)


def plan_conversions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly-to-annual upgrades per month."""
    layers = _layers(spark, source_dir, as_of)
    return lifecycle.plan_conversions(layers.fact_subscriptions, layers.as_of)


# correction feed


def merge_transaction_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the payments with the correction feed upserted."""
    raw = read_exports(spark, source_dir)
    return _saved(
        spark, "merged_transactions", corrections.merge_transaction_updates(raw.transactions, raw.updates)
    )


def transaction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every state of every payment with the time it held."""
    raw = read_exports(spark, source_dir)
    return _saved(spark, "transaction_history", corrections.transaction_history(raw.transactions, raw.updates))


def latest_transaction_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revision of every corrected payment."""
    return corrections.latest_transaction_status(read_exports(spark, source_dir).updates)


def status_transitions_from_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment status changes made by the correction feed."""
    raw = read_exports(spark, source_dir)
    return corrections.status_transitions_from_updates(raw.transactions, raw.updates)


def update_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correction-feed freshness per export month."""
    return corrections.update_lag_by_month(read_exports(spark, source_dir).updates)


def _merged_layers(spark: SparkSession, source_dir: str, as_of=None) -> Layers:
    raw = read_exports(spark, source_dir)
    merged = corrections.merge_transaction_updates(raw.transactions, raw.updates)
    return Layers(
        RawExports(raw.customers, raw.subscriptions, merged, raw.updates), resolve_as_of(spark, as_of)
    )


def stg_transactions_after_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments after the correction feed is merged."""
    return _merged_layers(spark, source_dir).stg_transactions


def mrr_after_updates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """MRR by month after the correction feed is merged."""
    return _merged_layers(spark, source_dir, as_of).mrr_by_month


# approximate reports


def approx_paying_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct paying customers per month."""
    layers = _layers(spark, source_dir)
    return sketches.approx_paying_customers_by_month(layers.stg_transactions, layers.stg_subscriptions)


def approx_duration_quantiles_by_plan(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Approximate duration percentiles per plan."""
    return sketches.approx_duration_quantiles_by_plan(_layers(spark, source_dir, as_of).fact_subscriptions)


def approx_monthly_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate monthly-revenue quartiles per plan."""
    return sketches.approx_monthly_revenue_quantiles(_layers(spark, source_dir).fact_subscriptions)


def approx_heavy_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions carrying at least 1% of all payment rows."""
    return sketches.approx_heavy_subscriptions(read_exports(spark, source_dir).transactions)


def raw_data_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL and distinct counts and value range of every raw column."""
    raw = read_exports(spark, source_dir)
    return profiling.raw_data_profile({
        "raw_customers": raw.customers,
        "raw_subscriptions": raw.subscriptions,
        "raw_transactions": raw.transactions,
        "transaction_updates": raw.updates,
    })


# warehouse jobs


def _loaded_warehouse(spark: SparkSession, source_dir: str) -> warehouse.Warehouse:
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    warehouse.load_raw_exports(wh, source_dir)
    return wh


def load_raw_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the warehouse's raw tables by the exports; row counts per table."""
    return warehouse.load_raw_exports(warehouse.Warehouse(spark, warehouse_path(spark)), source_dir)


def build_warehouse(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Load the exports and build every relation; row counts per relation."""
    wh = _loaded_warehouse(spark, source_dir)
    return warehouse.build_warehouse(wh, resolve_as_of(spark, as_of))


def register_report_views(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Name the report views in this session, over the saved tables, writing nothing;
    builds the warehouse first where there is none."""
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    day = resolve_as_of(spark, as_of)
    if not wh.has(*warehouse.STAGED, *warehouse.MODELLED):
        warehouse.load_raw_exports(wh, source_dir)
        warehouse.build_warehouse(wh, day)
    return warehouse.register_report_views(wh, day)


def incremental_warehouse_refresh(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Merge the correction feed into the warehouse's payments and refresh every
    relation; loads the exports first where that has not been done."""
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    if not warehouse.is_loaded(wh):
        warehouse.load_raw_exports(wh, source_dir)
    updates = read_exports(spark, source_dir).updates
    return refresh.incremental_warehouse_refresh(wh, updates, resolve_as_of(spark, as_of))


def incremental_stg_transactions_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the saved staged payments up to date with the correction feed; one row per
    slot whose staged payment changed.  Loads and stages the exports first where that has
    not been done."""
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    if not warehouse.is_loaded(wh):
        warehouse.load_raw_exports(wh, source_dir)
    if not wh.has("stg_transactions"):
        wh.write(staging.stg_transactions(wh.read("raw_transactions")), "stg_transactions")
    return refresh.refresh_staged_transactions(wh, read_exports(spark, source_dir).updates)


def incremental_dq_alerts_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the saved alert log up to date with the correction feed; one row per alert
    raised or resolved.  Loads and checks the exports first where that has not been done."""
    wh = warehouse.Warehouse(spark, warehouse_path(spark))
    if not warehouse.is_loaded(wh):
        warehouse.load_raw_exports(wh, source_dir)
    if not wh.has("dq_alerts"):
        wh.write(quality.dq_alerts(wh.read("raw_transactions"), wh.read("raw_subscriptions")), "dq_alerts")
    return refresh.refresh_alert_log(wh, read_exports(spark, source_dir).updates)


def saved_warehouse_audit(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Build a warehouse under a new name, open it by that name in another session, and
    check each layer against the raw tables."""
    name, day = f"audited_{uuid.uuid4().hex}", resolve_as_of(spark, as_of)
    built = warehouse.Warehouse.named(spark, name)
    warehouse.load_raw_exports(built, source_dir)
    warehouse.build_warehouse(built, day)
    return audit.warehouse_audit(warehouse.Warehouse.named(spark.newSession(), name), read_exports(spark, source_dir), day)


def publish_warehouse_release(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Publish the warehouse, then a new release with the correction feed in one step;
    what changed in each relation.  The first release stays readable by its number."""
    wh, day = warehouse.Warehouse(spark, warehouse_path(spark)), resolve_as_of(spark, as_of)
    if not wh.has(*audit.RELATIONS):
        with wh.release():
            warehouse.load_raw_exports(wh, source_dir)
            warehouse.build_warehouse(wh, day)
    before = wh.number
    refresh.incremental_warehouse_refresh(wh, read_exports(spark, source_dir).updates, day)
    return audit.release_changes(wh.as_published(before), wh)


def mrr_snapshots(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """MRR history on every month end from January 2024 to the reporting date."""
    layers = _layers(spark, source_dir, as_of)
    dates = warehouse.month_ends(SNAPSHOTS_FROM, layers.as_of)
    return warehouse.write_snapshot_history(
        layers.fact_subscriptions, layers.raw.transactions, dates, scratch_path(spark, "mrr-snapshots")
    )


# streaming: each job streams the exports under source_dir to completion
# (trigger availableNow) into its folder of the warehouse, then reads the
# resulting table back; with a lasting warehouse a rerun takes only what is new


def _run(spark: SparkSession, purpose: str, start) -> str:
    run = f"{warehouse_path(spark)}/{purpose}"
    query = start(f"{run}/output", f"{run}/checkpoint")
    query.awaitTermination()
    return f"{run}/output"


def stream_stg_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged transactions maintained from the payment stream."""
    txs = stream_export(spark, source_dir, "raw_transactions")
    out = _run(spark, "stream-slot-minima",
               lambda o, c: streams.start_staged_transactions(txs, o, c, available_now=True))
    return streams.read_staged_transactions(spark, out)


def stream_duplicate_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate-slot alerts maintained from the payment stream."""
    txs = stream_export(spark, source_dir, "raw_transactions")
    out = _run(spark, "stream-id-counts",
               lambda o, c: streams.start_duplicate_alerts(txs, o, c, available_now=True))
    return streams.read_duplicate_alerts(spark, out)


def stream_payment_counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment attempts per day and status from the payment stream."""
    txs = stream_export(spark, source_dir, "raw_transactions")
    out = _run(spark, "stream-payment-counts",
               lambda o, c: streams.start_payment_counts_by_day(txs, o, c, available_now=True))
    return streams.read_payment_counts_by_day(spark, out)


def stream_merge_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with the streamed correction feed upserted."""
    feed = stream_export(spark, source_dir, "transaction_updates")
    out = _run(spark, "stream-merge-updates",
               lambda o, c: streams.start_merge_updates(feed, o, c, available_now=True))
    return streams.read_merged_transactions(spark, out, read_exports(spark, source_dir).transactions)


def stream_latest_transaction_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revision per payment from the streamed correction feed."""
    feed = stream_export(spark, source_dir, "transaction_updates")
    out = _run(spark, "stream-latest-status",
               lambda o, c: streams.start_latest_transaction_status(feed, o, c, available_now=True))
    return streams.read_latest_transaction_status(spark, out)


def stream_mrr_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """MRR by month maintained from the payment stream."""
    layers = _layers(spark, source_dir, as_of)
    txs = stream_export(spark, source_dir, "raw_transactions")
    out = _run(spark, "stream-mrr", lambda o, c: streams.start_mrr_by_month(
        txs, layers.fact_subscriptions, o, c, available_now=True))
    return streams.read_mrr_by_month(spark, out, layers.as_of)


def stream_cumulative_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative LTV maintained from the payment stream."""
    layers = _layers(spark, source_dir)
    txs = stream_export(spark, source_dir, "raw_transactions")
    out = _run(spark, "stream-ltv", lambda o, c: streams.start_cumulative_ltv(
        txs, layers.stg_subscriptions, layers.fact_subscriptions, layers.dim_customers, o, c,
        available_now=True))
    return streams.read_cumulative_ltv(spark, out)


def stream_early_payment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early-payment alerts raised from the payment stream."""
    txs = stream_export(spark, source_dir, "raw_transactions")
    subs = read_exports(spark, source_dir).subscriptions
    out = _run(spark, "stream-early-alerts", lambda o, c: streams.start_early_payment_alerts(
        txs, subs, o, c, available_now=True))
    return streams.read_early_payment_alerts(spark, out)


def stream_update_counts_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed hourly windows of correction-feed revisions by export time."""
    feed = stream_export(spark, source_dir, "transaction_updates")
    out = _run(spark, "stream-update-counts", lambda o, c: streams.start_update_counts_by_hour(
        feed, o, c, available_now=True))
    return streams.read_update_counts_by_hour(spark, out)


# predictive reports


def churn_prediction(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Probability that each active subscription ends within a quarter without renewal."""
    layers = _layers(spark, source_dir, as_of)
    checkpoint_root(spark)
    return predictive.churn_prediction(
        layers.fact_subscriptions, layers.stg_transactions, layers.dim_customers, layers.as_of
    )


def payment_failure_prediction(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Failure probability of each active subscription's next payment."""
    layers = _layers(spark, source_dir, as_of)
    return predictive.payment_failure_prediction(
        layers.fact_subscriptions, layers.stg_transactions, layers.stg_subscriptions, layers.as_of
    )


def customer_segments(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """K-means segments of customers."""
    layers = _layers(spark, source_dir, as_of)
    checkpoint_root(spark)
    return predictive.customer_segments(
        layers.dim_customers, layers.fact_subscriptions, layers.stg_transactions, layers.stg_subscriptions,
        layers.customer_ltv_summary, layers.as_of,
    )


def mrr_forecast(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Twelve-month MRR forecast with 95% prediction intervals."""
    layers = _layers(spark, source_dir, as_of)
    return predictive.mrr_forecast(layers.mrr_by_month, layers.as_of)


# First snapshot date of the MRR history job.
SNAPSHOTS_FROM = _dt.date(2024, 1, 31)
