"""Consecutive numbers for keys, without sorting all of them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def numbered(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Each distinct ``key`` with a number from 0, which follows from the set of keys alone."""
    keys = keys.select(key).distinct().withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = keys.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(key))
    return keys.withColumn("_place", place).join(before, "_part").select(key, (F.col("_before") + F.col("_place") - 1).alias(name))
