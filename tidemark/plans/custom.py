"""Jobs that run callers' own Python logic through the hooks in
``operators.udx``; the functions here are examples of such logic."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tidemark.functions.time import seconds_to_ts
from tidemark.operators.dedup import drop_replays
from tidemark.operators.udx import apply_scalar, explode_rows, map_with_resource, window_aggregate, window_apply
from tidemark.sources.tables import read_log


def level_band(levels: pd.Series) -> pd.Series:
    """Water level to a band: low below 20, high above 80, else normal."""
    out = pd.Series("normal", index=levels.index, dtype=object)
    out[levels < 20] = "low"
    out[levels > 80] = "high"
    out[levels.isna()] = None
    return out


def udf_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the band of its level from a caller's pandas function."""
    rows = drop_replays(read_log(spark, folder, "sensor_log")).select("seq", "sensor_id", "level")
    return apply_scalar(rows, level_band, ["level"], "band", "string")


class TankRegistry:
    """A per-task resource: display names for tanks, opened once per task."""

    def __init__(self, task: int):
        self.task = task
        self.open = True

    def label(self, sensor: pd.Series) -> pd.Series:
        return "Tank " + sensor.str.replace("tank-", "", regex=False)

    def close(self) -> None:
        self.open = False


def _label_batch(reg: TankRegistry, batch: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"seq": batch["seq"], "sensor_id": batch["sensor_id"],
                         "label": reg.label(batch["sensor_id"]), "task": reg.task})


def udf_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Readings labelled by a resource opened once per task and closed after
    its last batch; ``task`` is the partition that handled the row."""
    rows = drop_replays(read_log(spark, folder, "sensor_log")).select("seq", "sensor_id")
    return map_with_resource(rows, TankRegistry, _label_batch, TankRegistry.close,
                             "seq long, sensor_id string, label string, task int")


class DistinctViewers:
    """Incremental aggregate: the set of users, reported as its size."""

    def create(self):
        return set()

    def add(self, acc, value):
        acc.add(int(value))
        return acc

    def add_many(self, acc, values):
        acc.update(int(v) for v in values.unique())
        return acc

    def merge(self, a, b):
        a |= b
        return a

    def result(self, acc):
        return len(acc)


def udaf_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers per item and hour from a caller's create/add/merge/result
    aggregate, with the window attached."""
    views = (read_log(spark, folder, "behavior_log").where(F.col("behavior") == "pv")
             .select("item_id", "user_id", seconds_to_ts("ts").alias("ts")))
    return window_aggregate(views, ["item_id"], "ts", 3600, "user_id", DistinctViewers(), "long", "viewers")


def _window_summary(pdf: pd.DataFrame) -> list[tuple]:
    lv = pdf["level"].dropna()
    first = pdf.iloc[0]
    return [(first["sensor_id"], first["window_start"], first["window_end"], len(pdf),
             int(lv.max() - lv.min()) if len(lv) else None)]


def udf_window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and five-second window, a caller's function over all the
    window's readings: their count and level spread (max minus min)."""
    rows = drop_replays(read_log(spark, folder, "sensor_log")).select(
        "sensor_id", "level", seconds_to_ts("ts").alias("ts"))
    return window_apply(rows, ["sensor_id"], "ts", 5, _window_summary,
                        "sensor_id string, window_start timestamp, window_end timestamp, readings long, spread int")


@udtf(returnType="place_kind: string, place: string")
class ClickPlaces:
    """Zero or more rows per click: its province and, when known, its city."""

    def eval(self, province: str, city: str):
        if province is not None:
            yield "province", province
        if city is not None:
            yield "city", city


def udtf_process(spark: SparkSession, folder: str) -> DataFrame:
    """Click places emitted by a caller's row-to-rows function."""
    clicks = drop_replays(read_log(spark, folder, "ad_click_log")).select("seq", "province", "city")
    return explode_rows(clicks, ClickPlaces, ["province", "city"]).select("seq", "place_kind", "place")


UDAF_WINDOW_SQL = """
SELECT item_id, epoch_ms((ts - ts % 3600) * 1000) AS window_start, epoch_ms((ts - ts % 3600 + 3600) * 1000) AS window_end,
       count(DISTINCT user_id) AS viewers
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""

UDF_WINDOW_APPLY_SQL = """
SELECT sensor_id, epoch_ms((ts - ts % 5) * 1000) AS window_start, epoch_ms((ts - ts % 5 + 5) * 1000) AS window_end,
       count(*) AS readings, CAST(max(level) - min(level) AS INTEGER) AS spread
FROM (SELECT DISTINCT * FROM sensor_log) GROUP BY ALL
"""

UDTF_PROCESS_SQL = """
SELECT seq, 'province' AS place_kind, province AS place FROM (SELECT DISTINCT * FROM ad_click_log) WHERE province IS NOT NULL
UNION ALL SELECT seq, 'city', city FROM (SELECT DISTINCT * FROM ad_click_log) WHERE city IS NOT NULL
"""

UDF_SCALAR_SQL = """
SELECT seq, sensor_id, level,
       CASE WHEN level IS NULL THEN NULL WHEN level < 20 THEN 'low' WHEN level > 80 THEN 'high' ELSE 'normal' END AS band
FROM (SELECT DISTINCT * FROM sensor_log)
"""
