"""Gapless numbers within groups, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def number_in_groups(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name`` = 0, 1, ... within each value of ``group``.

    Rows are range-sorted by group and ``order``, so a large group spans
    several tasks, and saved in the checkpoint folder, which fixes their
    places.  A row's number is its place in its partition, moved by where
    its group begins there and by the group's rows in earlier partitions.
    The table of those beginnings has at most one row for each group and one
    for each partition.
    """
    checkpoint_root(df.sparkSession)
    kept = df.orderBy(group, *order).checkpoint()
    place = F.monotonically_increasing_id()
    placed = kept.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND(2**33 - 1).alias("_place"))
    runs = placed.groupBy("_part", F.col(group).alias("_group")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_part", "_group", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    same = (placed["_part"] == runs["_part"]) & placed[group].eqNullSafe(runs["_group"])
    return placed.join(F.broadcast(runs), same).select(
        *(placed[c] for c in df.columns), (F.col("_place") + F.col("_shift")).alias(name)
    )
