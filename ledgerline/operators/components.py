"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its
    least node.  Links have no direction, may repeat, and may join a node to
    itself; a link with a null end is ignored.

    Each round links every node's greater neighbours to its least neighbour,
    then its lesser ones, until each component is a star around its least
    node.  Rounds grow with the logarithm of the longest path.  A node's
    neighbours are never held together: a round is a minimum per node and a
    join, whose hot nodes adaptive execution can split.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null").distinct().checkpoint()
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        lesser = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = lesser.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        # The links as a whole: how many, and an order-free sum over them.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges, nodes["node"] == edges["u"], "left").select("node", F.coalesce("v", "node").alias("component"))
