"""Message-bus records carrying ``name age sex`` person values.

A value is split on the space character. It is well formed when it has
exactly three fields, the first non-empty and the second and third ASCII
decimal digits that fit a 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"


def parse_person_values(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name``, ``age``, ``sex`` and a ``malformed`` reason (null when well formed)."""
    parts = F.split(F.col(value), " ", -1)
    f1, f2, f3 = (F.get(F.col("_f"), F.lit(i)) for i in range(3))
    age, sex = F.expr("try_cast(_f[1] AS INT)"), F.expr("try_cast(_f[2] AS INT)")
    reason = (F.when(F.col(value).isNull(), F.lit("null value"))
              .when(F.size("_f") != 3, F.lit("not three fields"))
              .when(f1 == "", F.lit("empty name"))
              .when(~f2.rlike(_DIGITS) | age.isNull(), F.lit("bad age"))
              .when(~f3.rlike(_DIGITS) | sex.isNull(), F.lit("bad sex")))
    return (records.withColumn("_f", parts).withColumn("malformed", reason)
            .withColumn("name", F.when(F.col("malformed").isNull(), f1))
            .withColumn("age", F.when(F.col("malformed").isNull(), age))
            .withColumn("sex", F.when(F.col("malformed").isNull(), sex))
            .drop("_f"))


def read_bus(spark: SparkSession, servers: str, topic: str, *, streaming: bool = True,
             starting_offsets: str = "latest") -> DataFrame:
    """Records of a Kafka topic as ``partition, offset, ts, key, value``
    (strings). Needs the Spark Kafka connector on the classpath; consumed
    offsets are tracked by the streaming checkpoint."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("partition", "offset", F.col("timestamp").alias("ts"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
