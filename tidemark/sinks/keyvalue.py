"""Key-value store sink with last-write-wins semantics.

Writes are reduced to the last value per key in ``order`` before sending, so
the store ends as if every write had been applied in order, while each key
is written once. The client is created on the executors by a caller-given
factory (any object with ``set(key, value)`` and ``close()``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_writes(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """The final value of each key: the value of its highest ``order`` row."""
    return df.groupBy(F.col(key).alias("key")).agg(
        F.max_by(F.col(value), F.col(order)).cast("string").alias("value"), F.max(order).alias(order))


def write_last(df: DataFrame, key: str, value: str, order: str, client_factory: Callable[[], object]) -> None:
    final = last_writes(df, key, value, order)

    def send(rows):
        client = client_factory()
        try:
            for r in rows:
                client.set(r["key"], r["value"])
        finally:
            client.close()

    final.foreachPartition(send)
