"""How often two items share a basket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that a task pairs with each other at once.
BLOCK = 512


def shared_baskets(rows: DataFrame, basket: Sequence[str], item: str, block: int = BLOCK) -> DataFrame:
    """``first``, ``second`` and the number of ``baskets`` that hold both, for ``first < second``.

    ``rows`` are distinct. Items of a basket are dealt to blocks, and every two
    blocks meet in a task of their own choosing, so that a basket of any size
    is spread out. Small baskets are one block and meet only themselves.
    """
    basket = list(basket)
    sizes = rows.groupBy(*basket).count().filter("count > 1").withColumn("_last", F.floor((F.col("count") - 1) / block)).drop("count")
    blocks = (rows.join(sizes, basket).withColumn("_block", F.pmod(F.xxhash64(item), F.col("_last") + 1))
              .groupBy(*basket, "_last", "_block").agg(F.collect_list(item).alias("_items")))
    low = blocks.select(*basket, F.col("_block").alias("_low"), F.explode(F.sequence("_block", "_last")).alias("_high"), F.col("_items").alias("_left"))
    high = blocks.select(*basket, F.explode(F.sequence(F.lit(0), "_block")).alias("_low"), F.col("_block").alias("_high"), F.col("_items").alias("_right"))
    met = low.join(high, [*basket, "_low", "_high"]).select((F.col("_low") == F.col("_high")).alias("own"), F.explode("_left").alias("a"), "_right")
    pairs = met.select("own", "a", F.explode("_right").alias("b")).filter("(own and a < b) or (not own and a <> b)")
    return pairs.groupBy(F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second")).agg(F.count("*").alias("baskets"))
