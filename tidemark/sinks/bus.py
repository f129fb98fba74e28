"""Message-bus (Kafka) sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, servers: str, topic: str, *, key: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Write a ``value`` column (and optional key column) to a Kafka topic;
    broker address, topic and client options come from the caller. Needs the
    Spark Kafka connector on the classpath."""
    cols = [F.col("value").cast("string").alias("value")]
    cols.append((F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"))
    writer = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
