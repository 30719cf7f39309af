"""Column profiles of the raw exports, to watch data quality over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_text


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row, NULL and distinct counts and least and greatest value (in the
    column's own order, as text, times in UTC) of every column of one table.

    One aggregate computes every column's counts in a single scan; the wide
    result is then unpivoted into one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        c = F.col(name)
        text = utc_text if df.schema[name].dataType.typeName() == "timestamp" else lambda x: x.cast("string")
        aggs += [
            F.count_if(c.isNull()).alias(f"_null{i}"),
            F.countDistinct(c).alias(f"_dist{i}"),
            text(F.min(c)).alias(f"_min{i}"),
            text(F.max(c)).alias(f"_max{i}"),
        ]
    wide = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_null{i}").alias("null_count"),
            F.col(f"_dist{i}").alias("distinct_count"),
            F.col(f"_min{i}").alias("min_text"),
            F.col(f"_max{i}").alias("max_text"),
        )
        for i, name in enumerate(df.columns)
    ])
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(per_column)
    ).select("table_name", "column_name", "row_count", "null_count", "distinct_count", "min_text", "max_text")


def raw_data_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row per (table, column)."""
    out = None
    for name, df in tables.items():
        part = profile_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out
