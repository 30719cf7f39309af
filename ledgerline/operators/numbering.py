"""Gapless, deterministic row numbering without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task,
and ``monotonically_increasing_id`` leaves gaps.  Instead:

1. identical rows are collapsed into one row with a count (a hash
   aggregate, pre-aggregated in every task), so no key, however often it
   repeats, is ever held by one task;
2. the distinct rows are range-sorted and checkpointed to the shared
   checkpoint folder, which fixes partition contents (both passes below see
   the same partitions) and cuts lineage;
3. each row's first id is its partition's offset (from one total per
   partition, a table bounded by the partition count) plus the counts of
   the rows before it in its partition;
4. each row expands into its run of ids; when some run is longer than
   ``chunk`` (read from the checkpointed counts), runs are cut into chunks
   that are spread over tasks before they are generated (see
   ``replication``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.replication import CHUNK, chunk_runs
from ledgerline.session import checkpoint_root


def number_rows(df: DataFrame, order_by: list[Column], id_col: str, start: int = 1, chunk: int = CHUNK) -> DataFrame:
    """Return ``df`` with ``id_col`` = start, start+1, ... following
    ``order_by`` (all remaining columns break ties, so the ids are
    reproducible; identical rows receive consecutive ids)."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return number_counted_rows(counted, "_n", order_by, id_col, start, chunk)


def number_counted_rows(
    counted: DataFrame, count_col: str, order_by: list[Column], id_col: str, start: int = 1, chunk: int = CHUNK
) -> DataFrame:
    """Like ``number_rows`` for rows that stand for ``count_col`` identical
    copies each; the copies are generated with consecutive ids.  Rows must
    be distinct apart from their counts."""
    checkpoint_root(counted.sparkSession)
    columns = [c for c in counted.columns if c != count_col]
    fixed = counted.where(F.col(count_col) > 0).orderBy(*order_by, *columns).checkpoint(eager=True)
    positioned = fixed.select(
        *columns, F.col(count_col).alias("_n"),
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"),
    )
    totals = positioned.groupBy("_part").agg(F.sum("_n").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    earlier = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    firsts = positioned.join(F.broadcast(offsets), "_part").select(
        *columns, "_n",
        (F.col("_offset") + F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + F.lit(start)).alias("_first"),
    )
    longest = fixed.agg(F.max(count_col)).first()[0] or 0
    if longest <= chunk:
        # Every run fits in one chunk: generate the ids where the rows are.
        end = F.col("_first") + F.col("_n") - 1
        return firsts.select(F.explode(F.sequence(F.col("_first"), end)).alias(id_col), *columns)
    runs = chunk_runs(firsts, "_n", chunk)
    first_id = F.col("_first") + F.col("_offset")
    return runs.select(F.explode(F.sequence(first_id, first_id + F.col("_len") - 1)).alias(id_col), *columns)
