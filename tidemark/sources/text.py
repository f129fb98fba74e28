"""Plain-text and headerless delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import use_utc

# Fixed layout of delimited sensor logs: sensor_id,ts,level
SENSOR_LINE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("level", T.IntegerType()),
])


def read_lines(spark: SparkSession, folder: str, *, streaming: bool = False) -> DataFrame:
    """One row per line of every file in ``folder``: ``line``, without its
    newline, spaces and tabs kept."""
    reader = spark.readStream if streaming else spark.read
    return reader.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, folder: str, schema: T.StructType = SENSOR_LINE, *,
                   sep: str = ",") -> DataFrame:
    """Headerless delimited files under a declared schema; a line with the
    wrong field count or an unparsable number fails the job."""
    use_utc(spark)
    return (spark.read.schema(schema).option("header", "false").option("sep", sep)
            .option("mode", "FAILFAST").option("enforceSchema", "true").csv(folder))


def read_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited ``sensor_id,ts,level`` logs with ``ts`` as a UTC timestamp."""
    return read_delimited(spark, folder).withColumn("ts", F.timestamp_seconds("ts"))
