"""Staging: clean the raw exports without auditing them.

Staging never raises alerts; the data-quality checks in
``ledgerline.operators.quality`` read the raw tables themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_space
from ledgerline.operators.replication import replicate
from ledgerline.schemas import VALID_PLANS, VALID_STATUSES

SLOT = ("sub_id", "tx_date", "status")
TX_COLUMNS = ("tx_id", "sub_id", "tx_date", "status")

# Slots that every task can hold, about 100 MB of them.
FEW_SLOTS = 1 << 20


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with an id and a name; name and country stripped of outer
    white space of every Unicode kind.  Repeats are kept."""
    return raw_customers.where(
        F.col("customer_id").isNotNull() & F.col("company_name").isNotNull()
    ).select(
        "customer_id",
        strip_space("company_name").alias("company_name"),
        strip_space("country").alias("country"),
        "signup_date",
    )


def stg_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with both ids and a plan of exactly Monthly or Annual,
    copied unchanged (dates and amounts are not checked)."""
    return raw_subscriptions.where(
        F.col("sub_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("plan_type").isin(*VALID_PLANS)
    ).select("sub_id", "customer_id", "plan_type", "start_date", "end_date", "amount")


def valid_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Raw payments whose status is exactly Success, Failed or Refunded."""
    return raw_transactions.where(F.col("status").isin(*VALID_STATUSES)).select(*TX_COLUMNS)


def stg_transactions(raw_transactions: DataFrame) -> DataFrame:
    """One payment per slot (subscription, date, status): the lowest ``tx_id``.

    NULL equals NULL in every slot part and a NULL ``tx_id`` counts as lowest.
    Because the kept row is fully determined by the slot and its lowest id,
    this is a hash aggregate, not a ranking window: each task pre-aggregates
    its rows before the shuffle, so a subscription holding a large share of
    all payments never lands whole in one task.
    """
    return staged_slots(raw_transactions).select(*TX_COLUMNS)


def staged_slots(raw_transactions: DataFrame) -> DataFrame:
    """``stg_transactions`` with what their slots leave out: ``slot_rows`` counts the
    payments of a slot that has several, and ``other_id`` is the id that a slot of
    two does not keep."""
    slots = valid_transactions(raw_transactions).groupBy(*SLOT).agg(
        F.max(F.col("tx_id").isNull()).alias("_null_id"), F.min("tx_id").alias("_min_id"),
        F.max("tx_id").alias("_max_id"), F.count(F.lit(1)).alias("_rows"),
    )
    # Ids without a value are the lowest, so of two payments the other has the greatest id.
    return slots.select(
        F.when(~F.col("_null_id"), F.col("_min_id")).alias("tx_id"), *SLOT,
        F.when(F.col("_rows") > 1, F.col("_rows")).alias("slot_rows"),
        F.when(F.col("_rows") == 2, F.col("_max_id")).alias("other_id"),
    )


def drop_kept(id_counts: DataFrame, kept: DataFrame) -> DataFrame:
    """From rows per (slot, tx_id) with their copies ``_n``, remove the one
    copy each slot keeps; returns (tx_id, slot..., _n) with the copies left.

    The slots are matched NULL-safely; a slot holding very many ids is split
    at run time by adaptive skew-join handling."""
    k = kept.select(*[F.col(c).alias(f"_k_{c}") for c in SLOT], "_null_id", "_min_id")
    joined = id_counts.join(k, [id_counts[c].eqNullSafe(k[f"_k_{c}"]) for c in SLOT])
    is_kept = F.when(F.col("_null_id"), F.col("tx_id").isNull()).otherwise(F.col("tx_id") == F.col("_min_id"))
    return joined.select(*TX_COLUMNS, (F.col("_n") - F.when(is_kept, 1).otherwise(0)).alias("_n"))


def duplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Every valid-status payment except the one its slot keeps.

    Copies are counted per (slot, tx_id) first (pre-aggregated in every
    task), the kept copy is subtracted per slot, and the remaining copies
    are generated in bounded chunks, so neither a slot with many ids nor a
    payment repeated very many times is ever held by one task."""
    return replicate(counted_duplicates(raw_transactions), "_n")


def counted_duplicates(raw_transactions: DataFrame) -> DataFrame:
    """Duplicate payments as distinct rows with their number of copies
    ``_n`` (rows with no copies left are dropped).

    Both sides of the join come from one count per (slot, tx_id), so the
    payments are read once, and only slots of several payments are joined."""
    valid = valid_transactions(raw_transactions)
    return copies_to_drop(valid.groupBy(*TX_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))


def duplicates_beside(raw_transactions: DataFrame, staged: DataFrame) -> DataFrame:
    """``counted_duplicates`` where the staged payments of the same raw ones are saved already.

    What staging leaves out is the difference of the two: one sum per (slot, tx_id),
    without finding each slot's kept payment again and joining it to the others."""
    valid = valid_transactions(raw_transactions).select("*", F.lit(1).alias("_n"))
    both = valid.union(staged.select(*TX_COLUMNS, F.lit(-1)))
    return both.groupBy(*TX_COLUMNS).agg(F.sum("_n").alias("_n")).where(F.col("_n") > 0)


def duplicates_in_slots(raw_transactions: DataFrame, slots: DataFrame) -> DataFrame:
    """``counted_duplicates`` where the ``staged_slots`` of several payments are saved already.

    Slots of two name their duplicate themselves, so only the payments of larger ones are
    looked up.  As long as these are few, every task holds them and no others are shuffled."""
    pairs = slots.where("slot_rows = 2").select(F.col("other_id").alias("tx_id"), *SLOT, F.lit(1).cast("bigint").alias("_n"))
    larger = slots.where("slot_rows > 2").select(*TX_COLUMNS)
    keys = larger.select(*[F.col(c).alias(f"_k_{c}") for c in SLOT])
    if larger.count() <= FEW_SLOTS:
        keys = F.broadcast(keys)
    payments = valid_transactions(raw_transactions)
    within = payments.join(keys, [payments[c].eqNullSafe(keys[f"_k_{c}"]) for c in SLOT], "left_semi")
    return pairs.unionByName(duplicates_beside(within, larger))


def copies_to_drop(id_counts: DataFrame) -> DataFrame:
    """From rows per (slot, tx_id) with their copies ``_n``, the copies that no slot keeps."""
    repeated = id_counts.groupBy(*SLOT).agg(
        F.max(F.col("tx_id").isNull()).alias("_null_id"), F.min("tx_id").alias("_min_id"), F.sum("_n").alias("_rows")
    ).where(F.col("_rows") > 1)
    return drop_kept(id_counts, repeated).where(F.col("_n") > 0)
