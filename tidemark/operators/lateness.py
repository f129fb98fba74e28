"""Lateness audit: how an event-time watermark treats each row.

A row's watermark is the highest event time among all rows that arrived
before it (lower ``seq``, any key) minus a delay; it is null for the first
row. With ``last`` the end of the row's window minus 1 ms, the row is
``on_time`` if the watermark is null or below ``last``, ``late_accepted`` if
below ``last`` plus the allowed lateness, and ``dropped`` otherwise.

The global running maximum is computed with the bucketed scan: a maximum per
``seq`` bucket, a prefix maximum over the small table of bucket maxima, and
a scan inside each bucket, so no single task sees every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import Duration, floor_to, micros
from tidemark.operators.scan import SEQ_BUCKET, running

ON_TIME, LATE_ACCEPTED, DROPPED = "on_time", "late_accepted", "dropped"
MS = 1000


def lateness_audit(df: DataFrame, *, ts: str = "ts", order: str = "seq", window: Duration = 5,
                   delay: Duration = 0.001, lateness: Duration = 0,
                   dedup_on: Sequence[str] | None = ("seq",), width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``status``."""
    size, d, late = micros(window), micros(delay), micros(lateness)
    t = F.unix_micros(F.col(ts))
    seen = running(df, [], [order], {"_max_before": ("max", t)}, include_current=False,
                   dedup_on=list(dedup_on) if dedup_on else None, width=width)
    wm = F.col("_max_before") - F.lit(d)
    ws = floor_to(t, size)
    last = ws + F.lit(size - MS)
    status = (F.when(F.col("_max_before").isNull() | (wm < last), F.lit(ON_TIME))
              .when(wm < last + F.lit(late), F.lit(LATE_ACCEPTED))
              .otherwise(F.lit(DROPPED)))
    return (seen.withColumn("window_start", F.timestamp_micros(ws))
            .withColumn("window_end", F.timestamp_micros(ws + F.lit(size)))
            .withColumn("watermark", F.timestamp_micros(wm))
            .withColumn("status", status)
            .drop("_max_before"))
