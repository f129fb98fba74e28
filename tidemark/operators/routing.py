"""Unions and routing of tagged rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """N-way union by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def tagged_union(sides: dict[str, DataFrame], tag: str = "side") -> DataFrame:
    """Rows of differently shaped inputs in one table: a ``tag`` column names
    the input and columns an input lacks are null."""
    frames = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in sides.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
