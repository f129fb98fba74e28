"""Top-k per group.

``row_number() <= k`` plans as a ``WindowGroupLimit``: each map task keeps
only its k best rows per group before the shuffle, so the exchange carries
at most k rows per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (ties must be
    broken by ``order`` itself); ``rank`` numbers them 1..k without gaps."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
