"""Results as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(rows: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write a result, such as a ranking, alerts or late readings, to its own
    table. A table that exists is an error by default, so a job run twice
    never leaves a row twice."""
    rows.write.mode(mode).parquet(out)


def write_days(rows: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """The same, partitioned by ``day``. The rows of a day are brought together
    first, a busy day in several tasks, so a day has few files."""
    rows.hint("rebalance", F.col("day")).write.mode(mode).partitionBy("day").parquet(out)
