"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.session import materialize


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself: all
    larger neighbours, or the node itself and its smaller ones."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.where("b > a") if larger else both.union(edges.select("a", F.col("a").alias("b"))).distinct()
    return near.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge at most to a smaller one, which itself has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where(F.col("up") + F.col("down") > 1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node it is connected with, for every node of ``edges``
    (columns ``a`` and ``b``; loops, repeats and NULLs are ignored).

    Every pass links a node's neighbours straight to the least of them, so paths shrink
    geometrically. A node with very many neighbours only ever meets them in aggregates
    and joins, which Spark combines and splits; passes are written to the shared folder.
    """
    edges = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(edges):
        edges = materialize(_to_least(_to_least(edges, larger=True), larger=False), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("least")) \
        .union(edges.select(F.col("b").alias("node"), F.col("b").alias("least")).distinct())
