"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link all neighbours ``v`` of each ``u``, and ``u`` itself, to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionAll(smallest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, which has none itself."""
    smaller = edges.select("u", F.lit(1).alias("n")).unionAll(edges.select("v", F.lit(0)))
    return smaller.groupBy("u").agg(F.sum("n").alias("n"), F.min("n").alias("least")).filter("n > 1 OR n > least").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node connected with it, for every node of an edge.

    ``edges`` has two columns of nodes. Rounds alternate between linking larger
    neighbours and linking smaller ones to the smallest neighbour, which turns
    each component into a star; a chain of n nodes takes about log n rounds.
    Neighbours are never gathered: a node with very many is a grouped minimum
    and a join, both of which split it.
    """
    edges = materialize(edges.toDF("u", "v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes, edges = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct(), edges.filter("u <> v")
    while not _are_stars(edges):
        both = edges.unionAll(edges.select("v", "u").toDF("u", "v"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = materialize(_to_smallest(larger))
    return nodes.join(edges.toDF("node", "component"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
