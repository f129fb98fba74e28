"""Tables that a stream keeps up to date by merging its batches.

Every micro-batch adds its own rows in ``recent``. Every few batches, all rows
since the last merge are combined with it into a new table in ``merged``, so
reading costs one table and a few batches, however old the stream is. A batch
that runs again adds another attempt, of which readers take one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.io import committed_attempts, write_batch

Combine = Callable[[DataFrame], DataFrame]


def add_batch(rows: DataFrame, table: str, batch_id: int, combine: Combine, every: int = 10) -> None:
    """Add a batch to ``table``; ``combine`` turns rows of several batches into fewer that mean the same."""
    write_batch(combine(rows), f"{table}/recent", batch_id)
    if batch_id % every == every - 1:
        write_batch(read_merged(rows.sparkSession, table, combine), f"{table}/merged", batch_id)


def read_merged(spark: SparkSession, table: str, combine: Combine) -> DataFrame:
    merged = committed_attempts(spark, f"{table}/merged", latest=True)
    last = max(merged, default=-1)
    paths = [*merged.values(), *committed_attempts(spark, f"{table}/recent", after=last).values()]
    if not paths:
        raise FileNotFoundError(f"no committed batches under {table}")
    return combine(spark.read.parquet(*paths))


def newest(*key: str) -> Combine:
    """Of rows with the same key, keep the one with the highest ``version``."""
    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in key]
        rest = F.max_by(F.struct(*others), "version").alias("_row")
        return rows.groupBy(*key).agg(rest).select(*[F.col(c) if c in key else F.col(f"_row.{c}") for c in rows.columns])
    return combine
