"""Connected components of links between ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a`` and ``b``).

    The component is the smallest id that can be reached. Each pass links
    every neighbour of an id to the smallest of them, first the larger
    neighbours, then the smaller ones (Kiveris et al. 2014), until each
    component is a star. Minima are taken before rows are shuffled, so an id
    with many links does not gather them in one task.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = materialize(small.select("e.*").filter("u <> v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each id has one smaller neighbour, which has none itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("below")), F.struct(F.col("v").alias("id"), F.lit(0).alias("below")))).alias("e"))
    below = ends.groupBy("e.id").agg(F.sum("e.below").alias("below"), F.min("e.below").alias("least"))
    return below.filter("below > 1 OR below > least").isEmpty()


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of the component of each of ``n`` places linked by ``a[i]`` and ``b[i]``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
