"""Event-time windows on timestamp columns.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
since the epoch, as ``F.window`` defines them. Sliding windows with a high
overlap (one hour sliding by five seconds puts each row in 720 windows) are
computed from panes (Li et al., "No pane, no gain", SIGMOD Record 2005):

1. aggregate rows into panes of ``gcd(size, slide)`` per key (map-side
   combine, one shuffle of partials);
2. route every pane partial to the window-start buckets it feeds, shuffling
   only the partials, by key *and* bucket so a hot key is split over time;
3. expand each partial to its window starts inside the bucket and merge,
   without a further shuffle, because the final grouping includes the
   partitioning columns.

The expanded rows never cross the network; only the pane partials do.

Counts take a shorter way from step 3 on: a pane raises the count at its first
window and lowers it after its last one. Between these points all windows have
the same count, so rows are only made once per window and never merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import Duration, floor_to, micros

_PANE = "_pane"
_WS = "_wstart"
_BUCKET = "_wbucket"


def ceil_to(c: Column, step: int) -> Column:
    return c + F.pmod(-c, F.lit(step))


def window_start_bounds(t_us: Column, size_us: int, slide_us: int) -> tuple[Column, Column]:
    """First and last start (micros) of the windows that contain ``t_us``."""
    last = floor_to(t_us, slide_us)
    first = ceil_to(t_us - F.lit(size_us - 1), slide_us)
    return first, last


def with_tumbling_window(df: DataFrame, ts: str, size: Duration,
                         start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the single tumbling window that holds ``ts``."""
    size_us = micros(size)
    t = F.unix_micros(F.col(ts))
    ws = floor_to(t, size_us)
    return df.withColumn(start, F.timestamp_micros(ws)).withColumn(
        end, F.timestamp_micros(ws + F.lit(size_us)))


def explode_sliding(df: DataFrame, ts: str, size: Duration, slide: Duration,
                    start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per input row and window holding it (for low overlap only)."""
    size_us, slide_us = micros(size), micros(slide)
    t = F.unix_micros(F.col(ts))
    first, last = window_start_bounds(t, size_us, slide_us)
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_us))).otherwise(
        F.array().cast("array<bigint>"))
    return (df.withColumn(_WS, F.explode(starts))
            .withColumn(start, F.timestamp_micros(F.col(_WS)))
            .withColumn(end, F.timestamp_micros(F.col(_WS) + F.lit(size_us)))
            .drop(_WS))


def _expansion_partitions(df: DataFrame) -> int:
    """Partitions for the expansion stage. The pane partials are small, but
    each becomes up to size/slide rows, so adaptive coalescing (which sees only
    the partials) must not merge them into a few tasks: use the session's
    shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sliding_sums(df: DataFrame, ts: str, size: Duration, slide: Duration,
                 keys: Sequence[str], measures: dict[str, Column],
                 bucket: Duration | None = None,
                 start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Per key and sliding window, sums of additive ``measures``.

    ``measures`` maps an output name to a per-row numeric column (``F.lit(1)``
    counts rows). Only windows holding at least one row appear. ``bucket`` is
    the span of window starts handled by one task for one key; it defaults to
    the window size, so a pane feeds at most two buckets.
    """
    size_us, slide_us = micros(size), micros(slide)
    pane_us = gcd(size_us, slide_us)
    keys = list(keys)
    t = F.unix_micros(F.col(ts))
    panes = df.groupBy(floor_to(t, pane_us).alias(_PANE), *keys).agg(
        *[F.sum(c).alias(n) for n, c in measures.items()])
    if pane_us == size_us and size_us == slide_us:
        return (panes.select(F.timestamp_micros(F.col(_PANE)).alias(start),
                             F.timestamp_micros(F.col(_PANE) + F.lit(size_us)).alias(end),
                             *keys, *measures.keys()))
    expanded = _routed(panes, keys, size_us, slide_us, bucket).withColumn(_WS, F.explode(F.sequence("_lo", "_hi", F.lit(slide_us))))
    merged = expanded.groupBy(_BUCKET, _WS, *keys).agg(
        *[F.sum(n).alias(n) for n in measures])
    return merged.select(F.timestamp_micros(F.col(_WS)).alias(start),
                         F.timestamp_micros(F.col(_WS) + F.lit(size_us)).alias(end),
                         *keys, *measures.keys())


def _routed(panes: DataFrame, keys: Sequence[str], size_us: int, slide_us: int, bucket: Duration | None) -> DataFrame:
    """Every pane in each bucket of window starts that it feeds, with its first and last start there."""
    bucket_us = micros(bucket) if bucket is not None else size_us
    bucket_us = max(slide_us, bucket_us - bucket_us % slide_us)
    first, last = window_start_bounds(F.col(_PANE), size_us, slide_us)
    routed = panes.withColumn("_first", first).withColumn("_last", last)
    if size_us < slide_us:
        routed = routed.where(F.col("_first") <= F.col("_last"))
    routed = (routed.withColumn(_BUCKET, F.explode(F.sequence(
                  floor_to(F.col("_first"), bucket_us), floor_to(F.col("_last"), bucket_us),
                  F.lit(bucket_us))))
              .repartition(_expansion_partitions(panes), *keys, _BUCKET))
    return routed.withColumns({"_lo": F.greatest("_first", _BUCKET), "_hi": F.least(F.col("_last"), F.col(_BUCKET) + F.lit(bucket_us - slide_us))})


def sliding_counts(df: DataFrame, ts: str, size: Duration, slide: Duration,
                   keys: Sequence[str], name: str = "count", bucket: Duration | None = None,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Rows per key and sliding window."""
    size_us, slide_us = micros(size), micros(slide)
    keys = list(keys)
    panes = df.groupBy(floor_to(F.unix_micros(F.col(ts)), gcd(size_us, slide_us)).alias(_PANE), *keys).agg(F.count(F.lit(1)).alias("_n"))
    change = F.explode(F.array(F.struct(F.col("_lo").alias("at"), F.col("_n").alias("n")),
                               F.struct((F.col("_hi") + slide_us).alias("at"), (-F.col("_n")).alias("n"))))
    changes = _routed(panes, keys, size_us, slide_us, bucket).select(*keys, _BUCKET, change.alias("_c"))
    changes = changes.groupBy(*keys, _BUCKET, F.col("_c.at").alias("_at")).agg(F.sum("_c.n").alias("_n"))
    by_start = Window.partitionBy(*keys, _BUCKET).orderBy("_at")
    runs = changes.select(*keys, "_at", F.sum("_n").over(by_start).alias(name), F.lead("_at").over(by_start).alias("_next")).where(F.col(name) > 0)
    windows = runs.select(*keys, name, F.explode(F.sequence("_at", F.col("_next") - slide_us, F.lit(slide_us))).alias(_WS))
    return windows.select(F.timestamp_micros(F.col(_WS)).alias(start), F.timestamp_micros(F.col(_WS) + F.lit(size_us)).alias(end), *keys, name)
