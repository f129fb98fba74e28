"""Read the raw event logs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one event log under its declared schema (no inference).

    The schema is applied to the Parquet scan, so Catalyst still prunes
    columns and pushes filters into the reader.
    """
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))
