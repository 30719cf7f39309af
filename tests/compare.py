"""Multiset comparison of Spark results with DuckDB reference statements."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("raw_customers", "raw_subscriptions", "raw_transactions", "transaction_updates", "payment_receipts")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (1, f"{v:.9f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, int):
        return (1, f"{v:.9f}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x) for x in v]))
    return (1, str(v))


def normalize(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, con, sql, context=""):
    got = normalize(tuple(r) for r in spark_df.collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = normalize(rel.fetchall())
    assert list(spark_df.columns) == names, f"{context}: columns {spark_df.columns} != {names}"
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{context}: {len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
