"""Sequence patterns over ordered event rows.

Each pattern compares a row with its neighbour in a key's order, found with
the skew-safe ``nearest`` scan, so no key is collected into one task and no
pairs within a key are enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import micros
from tidemark.operators.scan import SEQ_BUCKET, TIME_BUCKET_ROWS, TIME_BUCKET_US, nearest


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  name: str = "prev", *, by_time: bool = False, dedup_on: Sequence[str] | None = None
                  ) -> DataFrame:
    """Add ``name``: a struct of ``carry`` from the row just before in ``order``
    within the key (null for the first row). With ``by_time`` the first order
    column is a timestamp and buckets are days; otherwise it is an arrival
    offset."""
    first = F.col(order[0])
    bucket_on = F.unix_micros(first) if by_time else first
    width = TIME_BUCKET_US if by_time else SEQ_BUCKET
    value = F.struct(*[F.col(c) for c in carry])
    return nearest(df, keys, order, value, name, bucket_on=bucket_on, width=width, dedup_on=dedup_on,
                   rows_per_bucket=TIME_BUCKET_ROWS if by_time else None)


def consecutive_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                      both: Column, within: Column | None = None, **kw) -> DataFrame:
    """Adjacent row pairs (``prev`` then current) where ``both`` holds for the
    two rows and ``within`` for the pair. Conditions may use ``prev.<col>``."""
    pairs = with_previous(df, keys, order, carry, **kw).where(F.col("prev").isNotNull() & both)
    return pairs if within is None else pairs.where(within)


def next_matching(df: DataFrame, keys: Sequence[str], order: Sequence[str], match: Column,
                  carry: Sequence[str], name: str = "next", *, by_time: bool = True,
                  dedup_on: Sequence[str] | None = None) -> DataFrame:
    """For each row, the first later row of the key (in ``order``) for which
    ``match`` holds, as a struct of ``carry`` (a forward as-of lookup)."""
    first = F.col(order[0])
    bucket_on = F.unix_micros(first) if by_time else first
    width = TIME_BUCKET_US if by_time else SEQ_BUCKET
    value = F.when(match, F.struct(*[F.col(c) for c in carry]))
    return nearest(df, keys, order, value, name, direction="next", bucket_on=bucket_on, width=width,
                   dedup_on=dedup_on, rows_per_bucket=TIME_BUCKET_ROWS if by_time else None)


def gap_below(later: Column, earlier: Column, limit) -> Column:
    """``later - earlier`` is strictly below ``limit`` (timestamps)."""
    return F.unix_micros(later) - F.unix_micros(earlier) < F.lit(micros(limit))


def gap_at_most(later: Column, earlier: Column, limit) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) <= F.lit(micros(limit))
