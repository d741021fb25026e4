"""Connected components of a graph kept as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roomflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node `a` or `b` of the edges with `root`, the smallest node it is connected to.

    Alternates two steps until no edge changes: every node ties its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows. Rows stay in proportion to the edges, whatever the size of a component, and hot
    nodes meet only in sums and joins that Spark can split. Loops and rows with null nodes are dropped; no edges
    give no rows.
    """
    edges = edges.select("a", "b").where("a <> b")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _tie(both, F.col("b") > F.col("a"))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = materialize(_tie(down, F.lit(True)).unionByName(_own(down)).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def _own(edges: DataFrame) -> DataFrame:
    """Every node with the smallest of its neighbours and itself, where that is another node."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("b")).where("a <> b")


def _tie(edges: DataFrame, which) -> DataFrame:
    """For every node, its chosen neighbours tied to the smallest of its neighbours and itself."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b"))
