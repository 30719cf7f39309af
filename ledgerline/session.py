"""Session settings and job parameters shared by every job."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session setting and environment variable that give the reporting date to
# every job that takes one; without them it is today.
AS_OF_CONF = "ledgerline.asOf"
AS_OF_VARIABLE = "LEDGERLINE_AS_OF"

# Session setting that names a lasting folder for the tables jobs write.
WAREHOUSE_CONF = "ledgerline.warehouse"

# Settings every ledgerline job expects: UTC dates, adaptive execution with
# runtime skew handling (a hot subscription or customer may own a large share
# of all rows) and partition coalescing, and a disk-backed state store.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming state (slots, paid subscriptions) grows with the data and is
    # never expired, so keep it in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Lets Spark remove the shuffle files of each action when it ends.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.date:
    """The reporting date: the argument, else the session's or the
    environment's setting, else today."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE) or _dt.date.today()
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and job scratch tables live below it, so
    that they survive the loss of any executor.  On a cluster the setting is
    required: a machine-local folder would vanish with its executor.  A
    session in local mode (one machine, whose executors all share its disk)
    without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex}"


def warehouse_path(spark: SparkSession) -> str:
    """The folder for tables that jobs write: the one the session's
    ``ledgerline.warehouse`` setting names, where reruns replace the same tables
    and stopped streams go on, else a fresh one for this run."""
    return spark.conf.get(WAREHOUSE_CONF, None) or scratch_path(spark, "warehouse")


@contextmanager
def removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each action inside as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, so a job
    of many saved steps needs disk for all of them at once.  A frame that several
    actions use is computed again for each: save it first.
    """
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_CONF, before)
