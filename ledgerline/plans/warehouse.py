"""Warehouse jobs: the only code that writes.

The warehouse is a folder of Parquet tables, optionally named in a catalog
database.  A write replaces a relation in one step, so rerunning a job with the
same inputs, including after a stop midway, leaves identical relations.
Each layer is written before the next one reads it: later layers read the
saved tables, which cuts lineage and lets a lost executor recompute only
from the last written layer.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators import corrections, ltv, mart, model, quality, revenue, staging
from ledgerline.plans import catalog
from ledgerline.schemas import RAW_TABLES, RAW_TRANSACTIONS, TRANSACTION_UPDATES
from ledgerline.sources.exports import EXPORT_SCHEMAS, read_export

STAGED = ("stg_customers", "stg_subscriptions", "stg_transactions")
MODELLED = ("dq_alerts", "dim_customers", "dim_plans", "fact_subscriptions", "fact_transactions",
            "dm_sales_performance")
VIEWS = ("mrr_by_month", "cumulative_ltv_by_customer")
# Batches of winning revisions: all of them, those merged into the raw payments, and
# those that the staged payments and the alert log reflect.
CORRECTIONS, MERGED = "_corrections", "_merged_corrections"
STAGED_CORRECTIONS, ALERTED_CORRECTIONS = "_staged_corrections", "_alerted_corrections"
LOADED = "_loaded"
# How Spark names the folder of rows without a value.
NO_PART = "__HIVE_DEFAULT_PARTITION__"
# Slots of several payments, with what staging leaves out of them.
REPEATED_SLOTS = "_repeated_slots"
TABLE_SCHEMAS = {CORRECTIONS: TRANSACTION_UPDATES, "stg_transactions": RAW_TRANSACTIONS}
JOURNAL = "relation string, folders array<string>, as_of date"


class Warehouse:
    """A warehouse folder and, optionally, the catalog database naming it.

    Every write goes to a new folder.  A journal of small entries then names the
    folders that each relation consists of; the newest entry counts.  An entry appears
    in one step, so readers see a relation as it was or as it is, and a write that
    stops midway changes nothing.  Folders named by earlier entries stay, and with them
    every earlier state (``as_published``).  One job at a time may write.

    Views are entries too: a name and the reporting date they were published with.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, number: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.fixed = number is not None
        self._lock = threading.RLock()
        self._held: dict[str, tuple[list[str], _dt.date | None]] | None = None
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self._load(number)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Warehouse:
        """The warehouse of this name below ``spark.sql.warehouse.dir``, from any session."""
        return cls(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}.ledgerline")

    def _load(self, number: int | None = None) -> None:
        self.number, self._relations = 0, {}
        try:
            entries = self.spark.read.schema(JOURNAL + ", number bigint").parquet(self.path("_journal"))
        except AnalysisException:
            return
        upto = entries if number is None else entries.where(F.col("number") <= number)
        newest = upto.groupBy("relation").agg(F.max_by(F.struct("folders", "as_of", "number"), "number").alias("e"))
        for row in newest.select("relation", "e.*").collect():
            self._relations[row["relation"]] = (row["folders"], row["as_of"])
            self.number = max(self.number, row["number"])

    def as_published(self, number: int) -> Warehouse:
        """This warehouse as its journal entry ``number`` left it, for reading."""
        return Warehouse(self.spark, self.root, number=number)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folders(self, name: str) -> list[str]:
        """The folders that a table consists of; none if it doesn't exist."""
        return self._relations.get(name, ([], None))[0]

    def read(self, name: str) -> DataFrame:
        if name in VIEWS and name in self._relations:
            return _view(self, name, self._relations[name][1])
        if not self.has(name):
            raise KeyError(f"{self.root} has no table {name}")
        return self.read_folders(name, self.folders(name))

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Rows of some folders of the table ``name``."""
        schema = self._schema(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*map(self.path, folders))

    @staticmethod
    def _schema(name: str) -> StructType | None:
        """The columns of a table that are declared; its files may hold more."""
        return EXPORT_SCHEMAS.get(name) or TABLE_SCHEMAS.get(name)

    def save(self, df: DataFrame, name: str) -> str:
        """Writes rows to a new folder, which belongs to no relation yet."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(self.path(folder))
        return folder

    def save_parts(self, df: DataFrame, name: str, part: Column) -> list[str]:
        """Like ``save``, with a folder for each value of an integer column."""
        folder = f"{name}/{uuid.uuid4().hex}"
        parted = df.withColumn("part", part.cast("int")).hint("rebalance", "part")
        parted.write.option("compression", "zstd").partitionBy("part").parquet(self.path(folder))
        found = self.spark.read.schema(f"{df.schema.fields[0].name} string, part int").parquet(self.path(folder))
        parts = sorted((r["part"] for r in found.select("part").distinct().collect()), key=lambda p: (p is None, p))
        return [f"{folder}/part={NO_PART if p is None else p}" for p in parts]

    def parts(self, name: str) -> dict[int | None, str] | None:
        """The folder of each part of a table; null if it is saved as a whole."""
        found = [(folder.rpartition("/part="), folder) for folder in self.folders(name)]
        if not all(mark for (_, mark, _), _ in found):
            return None
        return {None if part == NO_PART else int(part): folder for (_, _, part), folder in found}

    def write(self, df: DataFrame, name: str) -> None:
        """Replaces the table ``name``."""
        self.publish({name: [self.save(df, name)]})

    def publish(self, tables: dict[str, list[str]], views: dict[str, _dt.date] | None = None) -> None:
        """Lets relations consist of these folders, and views have these reporting
        dates, from now on: all of them at once."""
        if self.fixed:
            raise ValueError("an earlier state of a warehouse can't be changed")
        found = {n: (folders, None) for n, folders in tables.items()} | {n: ([], day) for n, day in (views or {}).items()}
        with self._lock:
            if self._held is None:
                rows = [(name, *entry) for name, entry in found.items()]
                entry = self.spark.createDataFrame(rows, JOURNAL).coalesce(1)
                entry.write.parquet(self.path(f"_journal/number={self.number + 1}"))
                self.number += 1
            else:
                self._held |= found
            self._relations |= found
            if self.database and self._held is None:
                self._name_in_catalog(tables, views or {})

    def _name_in_catalog(self, tables: dict[str, list[str]], views: dict[str, _dt.date]) -> None:
        """A catalog view over the folders of each table and one of each report."""
        for name, folders in tables.items():
            if folders and not name.startswith("_"):
                columns = ", ".join(schema.names) if (schema := self._schema(name)) else "*"
                files = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{self.path(f)}`" for f in folders)
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {files}")
        for name, day in views.items():
            query = catalog.VIEWS[name].format(db=self.database, as_of=day)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    @contextmanager
    def release(self) -> Iterator[None]:
        """Publishes everything written inside in one step at the end.  Until then only
        this object sees it; after an error, nobody does."""
        self._held = {}
        try:
            yield
        except BaseException:
            self._held = None
            self._load()
            raise
        held, self._held = self._held, None
        tables = {name: folders for name, (folders, day) in held.items() if day is None}
        self.publish(tables, {name: day for name, (_, day) in held.items() if day is not None})

    def count(self, name: str) -> int:
        return self.read(name).count()

    def has(self, *names: str) -> bool:
        """Whether all these relations exist."""
        return all(name in self._relations for name in names)


def run_together(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs concurrently from driver threads.

    Jobs of one warehouse layer do not depend on each other; submitting them
    together lets the scheduler fill the cluster with the tasks of all of
    them instead of waiting for each job's last straggler.  The first error
    is raised after every job has finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _counts(spark: SparkSession, label: str, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, f"{label} string, row_count bigint")


def create_raw_tables(wh: Warehouse) -> None:
    """Create the three typed raw tables if missing; existing data stays."""
    missing = [name for name in RAW_TABLES if not wh.has(name)]
    if missing:
        wh.publish({name: [wh.save(wh.spark.createDataFrame([], RAW_TABLES[name]), name)] for name in missing})


def load_raw_exports(wh: Warehouse, source_dir: str) -> DataFrame:
    """Replace the raw tables with the export files, dirty rows included,
    read with the declared schemas.  Returns (table_name, row_count).

    The three tables change in one step.  Corrections merged earlier stay on record,
    so the next refresh applies them to the new exports too."""
    saved = run_together({
        name: (lambda n=name: [wh.save(read_export(wh.spark, source_dir, n), n)]) for name in RAW_TABLES
    })
    wh.publish(saved | {LOADED: [], MERGED: []})
    counts = run_together({name: (lambda n=name: wh.count(n)) for name in RAW_TABLES})
    return _counts(wh.spark, "table_name", [(name, counts[name]) for name in RAW_TABLES])


def _view(wh: Warehouse, name: str, as_of: _dt.date) -> DataFrame:
    """A report over the saved fact and dimension tables."""
    subscriptions, payments = wh.read("fact_subscriptions"), wh.read("fact_transactions")
    if name == "mrr_by_month":
        return revenue.mrr_by_month(subscriptions, payments, as_of)
    return ltv.cumulative_ltv_from_facts(payments, subscriptions, wh.read("dim_customers"))


def publish_report_views(wh: Warehouse, as_of: _dt.date) -> dict[str, DataFrame]:
    """Publish the MRR and cumulative LTV views over the saved tables, and name
    them in the session."""
    wh.publish({}, dict.fromkeys(VIEWS, as_of))
    return name_report_views(wh)


def name_report_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The published views, as temporary views of the session."""
    views = {name: wh.read(name) for name in VIEWS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def repeated_slots(wh: Warehouse) -> DataFrame:
    """The ``staged_slots`` of several payments, from the staged payments just written."""
    slots = wh.spark.read.parquet(*map(wh.path, wh.folders("stg_transactions"))).where("slot_rows > 1")
    return wh.spark.read.schema(slots.schema).parquet(wh.path(wh.save(slots, REPEATED_SLOTS)))


def build_warehouse(wh: Warehouse, as_of: _dt.date) -> DataFrame:
    """Full refresh from the raw tables: staging, the alert log, dimensions,
    facts and the mart, then the two report views.  The alert log is written
    beside the layers after staging, which neither wait for it nor stop if it
    fails; its error is raised once everything else is in place.  Returns (relation,
    row_count) for all 11 relations."""
    raw_c, raw_s, raw_t = (wh.read(n) for n in RAW_TABLES)
    run_together({
        "stg_customers": lambda: wh.write(staging.stg_customers(raw_c), "stg_customers"),
        "stg_subscriptions": lambda: wh.write(staging.stg_subscriptions(raw_s), "stg_subscriptions"),
        "stg_transactions": lambda: wh.publish({
            "stg_transactions": [wh.save(staging.staged_slots(raw_t), "stg_transactions")],
            STAGED_CORRECTIONS: wh.folders(MERGED),
        }),
    })
    stg_c, stg_s, stg_t = (wh.read(n) for n in STAGED)
    with ThreadPoolExecutor(max_workers=1) as beside:
        alerts = beside.submit(lambda: wh.publish({
            "dq_alerts": [wh.save(quality.dq_alerts(raw_t, raw_s, repeated_slots(wh)), "dq_alerts")],
            ALERTED_CORRECTIONS: wh.folders(MERGED),
        }))
        # The mart derives the subscription fact from the saved staging tables
        # itself, so it is built alongside the star schema, not after it.
        run_together({
            "dim_customers": lambda: wh.write(model.dim_customers(stg_c), "dim_customers"),
            "dim_plans": lambda: wh.write(model.dim_plans(wh.spark), "dim_plans"),
            "fact_subscriptions": lambda: wh.write(model.fact_subscriptions(stg_s, as_of), "fact_subscriptions"),
            "fact_transactions": lambda: wh.write(model.fact_transactions(stg_t, stg_s), "fact_transactions"),
            "dm_sales_performance": lambda: wh.write(
                mart.dm_sales_performance(
                    model.fact_subscriptions(stg_s, as_of), model.dim_customers(stg_c), stg_t, stg_s
                ),
                "dm_sales_performance",
            ),
        })
        views = publish_report_views(wh, as_of)
        done = run_together({name: (lambda n=name: views[n].count()) for name in VIEWS})
        alerts.result()
    counts = run_together({name: (lambda n=name: wh.count(n)) for name in STAGED + MODELLED})
    rows = [(name, counts[name]) for name in STAGED + MODELLED] + [(name, done[name]) for name in VIEWS]
    return _counts(wh.spark, "relation", rows)


def register_report_views(wh: Warehouse, as_of: _dt.date) -> DataFrame:
    """Name both views in the session, as of a reporting date, over the saved tables,
    writing nothing.  Returns (view_name, row_count)."""
    views = {name: _view(wh, name, as_of) for name in VIEWS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return _counts(wh.spark, "view_name", [(name, views[name].count()) for name in VIEWS])


def is_loaded(wh: Warehouse) -> bool:
    """Whether the raw tables hold a whole load of the exports."""
    return wh.has(LOADED)


def known_corrections(wh: Warehouse, which: str) -> DataFrame:
    """The winning revision of each payment over the batches that a record names."""
    return corrections.winning_revisions(wh.read_folders(CORRECTIONS, wh.folders(which)))


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Last days of the months from ``first``'s month through ``last``'s,
    ending at ``last`` itself when it is not a month end."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(min(nxt - _dt.timedelta(days=1), last))
        year, month = nxt.year, nxt.month
    return out


def write_mrr_snapshots(wh: Warehouse, snapshot_dates: Sequence[_dt.date], name: str = "mrr_snapshots") -> DataFrame:
    """Add MRR as read on each snapshot date to the warehouse's history
    table (see ``write_snapshot_history``)."""
    return write_snapshot_history(
        wh.read("fact_subscriptions"), wh.read("fact_transactions"), snapshot_dates, wh.path(name)
    )


def write_snapshot_history(fact_subscriptions: DataFrame, payments: DataFrame,
                           snapshot_dates: Sequence[_dt.date], path: str) -> DataFrame:
    """Write MRR as read on each snapshot date to a history table at
    ``path``, partitioned by snapshot date.  Dynamic partition overwrite
    replaces only the dates being written; other snapshots stay untouched.
    Returns the whole history as read back."""
    snaps = revenue.mrr_snapshots(fact_subscriptions, payments, snapshot_dates)
    (
        snaps.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    history = fact_subscriptions.sparkSession.read.parquet(path)
    return history.select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"), "report_month", "month_label", "mrr"
    )
