"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import discard_staged, stage_with_path


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Link each neighbour b of a to the least node known at a."""
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of the undirected edges (a, b), both long.

    Returns (node, component), component being its smallest node. Rounds of
    star contraction: each node's larger neighbours, then its smaller ones,
    are linked to the smallest node that it knows, until nothing changes. A
    round is written to the staging folder, so lost executors cost one round.
    Loops and repeated edges are allowed; no edges give no rows.
    """
    spark = edges.sparkSession
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).alias("state")
    # an edge runs from the larger node to the smaller one
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, path = stage_with_path(edges, "links")
    before = edges.agg(state).first()
    while True:
        both = _both_ways(edges)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _star(both.where("b > a"), least).unionByName(
            # the node itself keeps its own smallest neighbour
            least.where("least < a").select("a", F.col("least").alias("b"))
        ).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _star(large, least).unionByName(least.select("a", F.col("least").alias("b")))
        edges, new_path = stage_with_path(small.where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        after = edges.agg(state).first()
        discard_staged(spark, path)
        path = new_path
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()
