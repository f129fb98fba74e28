"""Shared row selections over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import seconds_to_ts
from tidemark.operators.dedup import drop_replays
from tidemark.sources.tables import read_log


def distinct_page_views(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Distinct page views: behavior exactly ``pv``, one row per ``seq``,
    ``ts`` as a UTC timestamp. Only ``cols`` (plus ``seq`` and ``ts``) are read."""
    keep = list(dict.fromkeys(["seq", *cols, "ts"]))
    df = read_log(spark, folder, "behavior_log").where(F.col("behavior") == "pv").select(*keep)
    return drop_replays(df).withColumn("ts", seconds_to_ts("ts"))
