"""Ordered scans per key that stay parallel under key skew.

A window partitioned by a business key alone sends the whole key to one
task; one hot item or tank would then serialize the job. These operators
split every key into *buckets* of its ordering value (a range of ``seq``, or
of time) and run in three passes, all on ordinary Spark operators:

1. rows are hash-partitioned once by ``(key, bucket)`` and scanned inside
   their bucket with window functions;
2. a small summary per ``(key, bucket)`` carries what earlier (or later)
   buckets contribute; it is scanned by key, a table of at most
   ``rows / bucket`` entries per key;
3. the carried values are joined back on ``(key, bucket)``, which is how the
   rows are already partitioned, so the big side is not shuffled again.

The bucket value must never decrease along the scan order (a range of the
first ordering column). Keys may be null; they are compared as a struct, so
a null key is one group, as in ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to

KEY = "_scan_key"
BUCKET = "_scan_bucket"

# Default bucket widths: a million arrival offsets, or one day of event time;
# by time, buckets with more than TIME_BUCKET_ROWS rows are split further.
SEQ_BUCKET = 1 << 20
TIME_BUCKET_US = 86_400 * 1_000_000
TIME_BUCKET_ROWS = 1 << 20


def _key_col(keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_all"))


def heavy_bucket_widths(df: DataFrame, width: int, rows_per_bucket: int) -> DataFrame:
    """Narrower widths for buckets with more than ``rows_per_bucket`` rows.

    A count per key and bucket (combined map-side) finds them; each gets the
    width that spreads its rows over parts of about ``rows_per_bucket`` rows,
    going by the part of the bucket that they cover. A single value far from
    all others has its own bucket and changes no other's width. At most
    ``rows / rows_per_bucket`` buckets qualify."""
    stats = df.groupBy(KEY, BUCKET).agg(F.count(F.lit(1)).alias("_n"), F.min("_bv").alias("_lo"), F.max("_bv").alias("_hi"))
    span = F.col("_hi") - F.col("_lo") + 1
    narrow = F.greatest(F.lit(1), F.least(F.lit(width), F.ceil(span * rows_per_bucket / F.col("_n")).cast("long")))
    return stats.where(F.col("_n") > rows_per_bucket).select(KEY, BUCKET, narrow.alias("_width"))


def bucketed(df: DataFrame, keys: Sequence[str], bucket_on: Column, width: int,
             dedup_on: Sequence[str] | None = None, rows_per_bucket: int | None = None) -> DataFrame:
    """Add the scan key and bucket, hash-partition by them, and optionally drop
    replays (rows equal in ``dedup_on``, which always share key and bucket).

    With ``rows_per_bucket``, full buckets are split further (see
    ``heavy_bucket_widths``); use it when the bucket value is a time, where a
    fixed width does not bound the rows of a busy key. A range of ``seq``
    needs none: ``width`` distinct offsets hold at most ``width`` rows."""
    out = df.withColumn(KEY, _key_col(keys)).withColumn("_bv", bucket_on.cast("long"))
    out = out.withColumn(BUCKET, floor_to(F.col("_bv"), width))
    if rows_per_bucket:
        out = out.join(heavy_bucket_widths(out, width, rows_per_bucket), [KEY, BUCKET], "left")
        inside = F.col("_bv") - F.col(BUCKET)
        part = F.coalesce(inside - F.pmod(inside, F.col("_width")), F.lit(0))
        out = out.withColumn(BUCKET, F.col(BUCKET) + part).drop("_width")
    out = out.drop("_bv").repartition(KEY, BUCKET)
    if dedup_on:
        w = Window.partitionBy(KEY, BUCKET, *dedup_on).orderBy(*dedup_on)
        out = out.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
    return out


def _ordered(order: Sequence[str], reverse: bool) -> list[Column]:
    return [F.col(c).desc() if reverse else F.col(c).asc() for c in order]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            aggs: dict[str, tuple[str, Column | None]], *,
            bucket_on: Column | None = None, width: int = SEQ_BUCKET,
            include_current: bool = True, dedup_on: Sequence[str] | None = None,
            rows_per_bucket: int | None = None) -> DataFrame:
    """Running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``("count", None)`` (rows),
    ``("count", col)`` (non-null values), ``("sum", col)``, ``("max", col)``,
    ``("min", col)`` or ``("first", col)`` (the value of the key's first row). With ``include_current=False`` a row sees only the
    rows before it. ``order`` must be unique within a key.
    """
    bucket_on = F.col(order[0]) if bucket_on is None else bucket_on
    rows = bucketed(df, keys, bucket_on, width, dedup_on, rows_per_bucket)
    frame_end = Window.currentRow if include_current else -1
    w_in = (Window.partitionBy(KEY, BUCKET).orderBy(*_ordered(order, False))
            .rowsBetween(Window.unboundedPreceding, frame_end))

    position = F.struct(*[F.col(c) for c in order])

    def local(kind: str, c: Column | None) -> Column:
        if kind == "count":
            return F.count(F.lit(1) if c is None else c)
        if kind == "first":
            return F.first(c)
        return {"sum": F.sum, "max": F.max, "min": F.min}[kind](c)

    def total(kind: str, c: Column | None) -> Column:
        # a struct keeps a null first value apart from "no earlier bucket"
        return F.min_by(F.struct(c.alias("v")), position) if kind == "first" else local(kind, c)

    def carry(kind: str, c: Column) -> Column:
        if kind == "first":
            return F.first(c)
        return {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[kind](c)

    for name, (kind, c) in aggs.items():
        rows = rows.withColumn(f"_in_{name}", local(kind, c).over(w_in))
    totals = rows.groupBy(KEY, BUCKET).agg(
        *[total(kind, c).alias(f"_tot_{name}") for name, (kind, c) in aggs.items()])
    w_pre = (Window.partitionBy(KEY).orderBy(BUCKET)
             .rowsBetween(Window.unboundedPreceding, -1))
    prefix = totals.select(KEY, BUCKET, *[
        carry(kind, F.col(f"_tot_{name}")).over(w_pre).alias(f"_pre_{name}")
        for name, (kind, _) in aggs.items()])
    joined = rows.join(prefix, [KEY, BUCKET], "left")
    for name, (kind, _) in aggs.items():
        a, b = F.col(f"_in_{name}"), F.col(f"_pre_{name}")
        if kind == "count":
            v = a + F.coalesce(b, F.lit(0))
        elif kind == "sum":
            v = F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
                F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
        elif kind == "max":
            v = F.greatest(a, b)
        elif kind == "first":
            v = F.when(b.isNotNull(), b["v"]).otherwise(a)
        else:
            v = F.least(a, b)
        joined = joined.withColumn(name, v)
    return joined.drop(KEY, BUCKET, *[f"_in_{n}" for n in aggs], *[f"_pre_{n}" for n in aggs])


def nearest(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
            name: str, *, direction: str = "prev", bucket_on: Column | None = None,
            width: int = SEQ_BUCKET, dedup_on: Sequence[str] | None = None,
            rows_per_bucket: int | None = None) -> DataFrame:
    """For each row, ``value`` of the closest other row of its key before
    (``direction="prev"``) or after (``"next"``) it in ``order``, skipping rows
    where ``value`` is null. A struct ``value`` that is never null gives
    ``lag`` / ``lead``; a value set only on some rows gives an as-of lookup.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    rev = direction == "next"
    bucket_on = F.col(order[0]) if bucket_on is None else bucket_on
    rows = bucketed(df, keys, bucket_on, width, dedup_on, rows_per_bucket).withColumn("_val", value)
    w_in = (Window.partitionBy(KEY, BUCKET).orderBy(*_ordered(order, rev))
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_in", F.last("_val", ignorenulls=True).over(w_in))
    pos = F.when(F.col("_val").isNotNull(), F.struct(*[F.col(c) for c in order]))
    edge = F.min_by("_val", pos) if rev else F.max_by("_val", pos)
    summary = rows.groupBy(KEY, BUCKET).agg(edge.alias("_edge"))
    w_car = (Window.partitionBy(KEY).orderBy(F.col(BUCKET).desc() if rev else F.col(BUCKET).asc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(KEY, BUCKET, F.last("_edge", ignorenulls=True).over(w_car).alias("_car"))
    return (rows.join(carried, [KEY, BUCKET], "left")
            .withColumn(name, F.coalesce(F.col("_in"), F.col("_car")))
            .drop(KEY, BUCKET, "_val", "_in", "_car"))
