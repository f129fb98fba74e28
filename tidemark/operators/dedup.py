"""Replay removal.

Collectors re-deliver records with the same identity (``seq``, or
``partition`` and ``offset``) and identical values, so one row per identity
is kept. ``dropDuplicates`` hashes on the identity, which spreads rows evenly
whatever the skew of business keys, and combines map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_replays(df: DataFrame, ids: Sequence[str] = ("seq",)) -> DataFrame:
    return df.dropDuplicates(list(ids))


def drop_identical(df: DataFrame) -> DataFrame:
    """Collapse rows that are equal in every column (logs without an identity)."""
    return df.dropDuplicates()
