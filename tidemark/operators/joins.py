"""Interval joins and one-to-one reconciliation.

An interval join pairs rows with equal keys whose times lie within a range.
A plain equi-join on the key alone puts a hot key in one task and compares
all of its pairs; here both sides also agree on a time bucket: a left row
sits in the bucket of its time, and each right row is copied to the (at most
two, with the default width) left buckets it can match. The join key then
splits a hot key over time, and only candidate pairs meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import Duration, micros
from tidemark.operators.scan import nearest
from tidemark.session import materialize

_B = "_ij_bucket"


def _bucket_index(us, width: int):
    return F.floor(us / F.lit(width)).cast("long")


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                  lower: Duration, upper: Duration, how: str = "inner",
                  bucket: Duration | None = None) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``keys`` and
    ``left_ts + lower <= right_ts <= left_ts + upper`` (bounds included).

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``. Apart from ``keys``
    the two sides must not share column names.
    """
    lo, hi = micros(lower), micros(upper)
    width = micros(bucket) if bucket is not None else max(hi - lo, 1)
    lt, rt = F.unix_micros(F.col(left_ts)), F.unix_micros(F.col(right_ts))
    lb = left.withColumn(_B, _bucket_index(lt, width))
    rb = right.withColumn(_B, F.explode(F.sequence(_bucket_index(rt - F.lit(hi), width),
                                                   _bucket_index(rt - F.lit(lo), width))))
    cond = [lb[k] == rb[k] for k in keys] + [lb[_B] == rb[_B]]
    in_range = (F.unix_micros(rb[right_ts]) >= F.unix_micros(lb[left_ts]) + F.lit(lo)) & (
        F.unix_micros(rb[right_ts]) <= F.unix_micros(lb[left_ts]) + F.lit(hi))
    joined = lb.join(rb, [*cond, in_range], how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(_B)
    return joined.select(*[lb[k] for k in keys], *[lb[c] for c in left.columns if c not in keys],
                         *[rb[c] for c in right.columns if c not in keys])


def reconcile(rows: DataFrame, key: str, side: str, order: str, carry: Sequence[str],
              dedup_on: Sequence[str] | None = None) -> DataFrame:
    """One-to-one matching of two sides per key in ``order`` with one waiting
    slot: a row of the other side pairs with the waiting row and empties the
    slot; a row of the same side replaces it.

    Equivalently, cut the key's rows wherever a row has the same side as the
    row before; inside a piece the sides alternate and every second row pairs
    with its predecessor. That needs two ordered passes: the predecessor of
    each row, and the side of the piece start at or before it. Returns the
    pairing rows with ``prev`` (a struct of ``side`` and ``carry`` of the
    partner).
    """
    cols = list(dict.fromkeys([side, order, *carry]))
    prev = nearest(rows, [key], [order], F.struct(*[F.col(c) for c in cols]), "prev",
                   dedup_on=dedup_on)
    starts = materialize(prev).withColumn("_start_side", F.when(
        F.col("prev").isNull() | (F.col(f"prev.{side}") == F.col(side)), F.col(side)))
    piece = nearest(starts, [key], [order], F.col("_start_side"), "_piece_side")
    piece = piece.withColumn("_piece_side", F.coalesce(F.col("_start_side"), F.col("_piece_side")))
    return piece.where(F.col(side) != F.col("_piece_side")).drop("_start_side", "_piece_side")
