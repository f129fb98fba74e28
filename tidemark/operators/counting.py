"""Count windows and sessions: windows defined by row counts or silences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import Duration, micros
from tidemark.operators.scan import TIME_BUCKET_ROWS, TIME_BUCKET_US, nearest, running
from tidemark.session import materialize


def numbered(df: DataFrame, keys: Sequence[str], order: str = "seq", name: str = "n",
             dedup_on: Sequence[str] | None = ("seq",)) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (skew-safe)."""
    return running(df, list(keys), [order], {name: ("count", None)},
                   dedup_on=list(dedup_on) if dedup_on else None)


def count_tumbling(df: DataFrame, keys: Sequence[str], size: int, measures: dict[str, Column], *,
                   order: str = "seq", dedup_on: Sequence[str] | None = ("seq",)) -> DataFrame:
    """Complete groups of ``size`` consecutive rows per key; an incomplete last
    group gives nothing. Returns keys, group_no, first/last order value and
    the aggregated ``measures``."""
    n = numbered(df, keys, order, dedup_on=dedup_on)
    g = n.withColumn("group_no", F.floor((F.col("n") - 1) / size).cast("long") + 1)
    out = g.groupBy(*keys, "group_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"), *[m.alias(k) for k, m in measures.items()])
    return out.where(F.col("_rows") == size).drop("_rows")


def count_sliding(df: DataFrame, keys: Sequence[str], size: int, slide: int, measures: dict[str, Column], *,
                  order: str = "seq", dedup_on: Sequence[str] | None = ("seq",)) -> DataFrame:
    """At every ``slide``-th row of a key, the last ``size`` rows (fewer at the
    start). Each row is routed to the firings that cover it and aggregated
    there, so no row list is materialized. Returns keys, fire_no,
    ``last_<order>``, ``readings`` and ``measures``."""
    n = numbered(df, keys, order, dedup_on=dedup_on)
    # Firing k ends at row k*slide and covers rows k*slide - size + 1 .. k*slide.
    lo = F.ceil(F.col("n") / slide).cast("long")
    hi = F.floor((F.col("n") + size - 1) / slide).cast("long")
    routed = n.withColumn("fire_no", F.explode(F.sequence(lo, hi)))
    out = routed.groupBy(*keys, "fire_no").agg(
        F.max("n").alias("_last_n"), F.max(order).alias(f"last_{order}"),
        F.count(F.lit(1)).alias("readings"), *[m.alias(k) for k, m in measures.items()])
    return out.where(F.col("_last_n") == F.col("fire_no") * slide).drop("_last_n")


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: Duration, measures: dict[str, Column], *,
             seq: str = "seq", dedup_on: Sequence[str] | None = ("seq",),
             rows_per_bucket: int | None = TIME_BUCKET_ROWS) -> DataFrame:
    """Activity sessions per key: a new session starts where a row's time
    exceeds the previous row's by more than ``gap``. Returns keys,
    session_start (first time), session_end (last time plus gap), readings
    and ``measures``. Two bucketed passes find each row's session start."""
    g = micros(gap)
    t_us = F.unix_micros(F.col(ts))
    prev = nearest(df, keys, [ts, seq], F.col(ts), "_prev_ts", bucket_on=t_us, width=TIME_BUCKET_US,
                   dedup_on=list(dedup_on) if dedup_on else None, rows_per_bucket=rows_per_bucket)
    starts = materialize(prev).withColumn("_start", F.when(
        F.col("_prev_ts").isNull() | (F.unix_micros(ts) - F.unix_micros("_prev_ts") > g), F.col(ts)))
    tagged = nearest(starts, keys, [ts, seq], F.col("_start"), "_prev_start", bucket_on=t_us,
                     width=TIME_BUCKET_US, rows_per_bucket=rows_per_bucket)
    tagged = tagged.withColumn("session_start", F.coalesce("_start", "_prev_start"))
    return tagged.groupBy(*keys, "session_start").agg(
        F.timestamp_micros(F.max(F.unix_micros(ts)) + F.lit(g)).alias("session_end"),
        F.count(F.lit(1)).alias("readings"), *[m.alias(k) for k, m in measures.items()])
