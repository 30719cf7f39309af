"""Expanding counted rows back into copies without overloading one task.

Reports collapse identical rows into (row, count) pairs before shuffling;
some must later emit the copies again.  A single row with a huge count
would make one task generate, and hold, all of its copies, so counts are cut
into chunks of at most ``CHUNK`` copies, which are spread over all tasks before
the copies are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies one generated row may expand into.
CHUNK = 100_000


def chunk_runs(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Cut each row's run of ``count_col`` copies into chunks: one output row
    per chunk, with ``_offset`` (copies before it in the run) and ``_len``.
    Rows whose count is 0 or NULL disappear."""
    others = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    runs = df.where(n > 0).select(
        *others, count_col,
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))).alias("_chunk"),
    ).select(
        *others,
        (F.col("_chunk") * chunk).alias("_offset"),
        F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk).alias("_len"),
    )
    return runs.repartition(df.sparkSession.sparkContext.defaultParallelism, *others, "_offset")


def replicate(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (the count column dropped)."""
    others = [c for c in df.columns if c != count_col]
    return chunk_runs(df, count_col, chunk).select(
        *others, F.explode(F.sequence(F.lit(1), F.col("_len"))).alias("_copy")
    ).select(*others)
