"""Live lateness handling: tag each reading against the stream's watermark
and route the too-late ones to a side table.

``applyInPandasWithState`` without a timeout receives rows behind the
watermark and can read it, so each reading is classified as it arrives:
``on_time`` while the watermark is below its window's last instant,
``late_accepted`` within the allowed lateness after that, ``dropped``
beyond. The watermark moves once per micro-batch, so a live stream accepts
at least the readings a per-row audit accepts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.time import seconds_to_ts
from tidemark.streaming.io import start_batches, write_batch

TAGGED = ("seq long, sensor_id string, ts timestamp, level int, window_start timestamp, window_end timestamp, "
          "watermark timestamp, status string")


def tag_lateness(stream: DataFrame, *, window_s: int = 5, delay_s: int = 3, lateness_s: int = 2) -> DataFrame:
    """Sensor readings with their window, the watermark they met and a status."""
    size, late = window_s * 1000, lateness_s * 1000
    rows = stream.select("seq", "sensor_id", seconds_to_ts("ts").alias("ts"), "level").withWatermark(
        "ts", f"{delay_s} seconds")

    def fn(key, batches, state: GroupState):
        wm = state.getCurrentWatermarkMs()
        for pdf in batches:
            if pdf.empty:
                continue
            t = ((pdf["ts"] - pd.Timestamp(0)) // pd.Timedelta(milliseconds=1)).astype("int64")
            ws = t - t % size
            last = ws + size - 1
            status = pd.Series("dropped", index=pdf.index, dtype=object)
            status[wm < last + late] = "late_accepted"
            status[(wm <= 0) | (wm < last)] = "on_time"
            yield pdf.assign(window_start=pd.to_datetime(ws, unit="ms"),
                             window_end=pd.to_datetime(ws + size, unit="ms"),
                             watermark=pd.to_datetime(wm, unit="ms") if wm > 0 else pd.NaT,
                             status=status)[["seq", "sensor_id", "ts", "level", "window_start", "window_end",
                                             "watermark", "status"]]

    return rows.groupBy("sensor_id").applyInPandasWithState(
        fn, TAGGED, "unused int", "append", GroupStateTimeout.NoTimeout)


def start_lateness_split(stream: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Accepted readings to ``out/accepted``, dropped ones to ``out/late``, per
    micro-batch under its id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("status") != "dropped"), f"{out}/accepted", batch_id)
            write_batch(batch.where(F.col("status") == "dropped").drop("status"), f"{out}/late", batch_id)
        finally:
            batch.unpersist()

    return start_batches(tag_lateness(stream, **kw), handle, checkpoint)


def accepted_windows(accepted: DataFrame) -> DataFrame:
    """Per sensor and window over accepted readings: count, late count, level total."""
    return accepted.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("status") == "late_accepted", F.lit(1))).alias("late_readings"),
        F.coalesce(F.sum("level"), F.lit(0)).cast("long").alias("level_sum"))
