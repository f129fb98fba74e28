"""Visitor hashing for the one-hash visitor bitmap.

A user id, written in plain decimal, is folded character by character as
``h = (h * 20 + code) mod 2^29`` starting from 0. Reducing at every step
keeps the value in range (no overflow under ANSI arithmetic).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 29
MULTIPLIER = 20


def visitor_hash(c: Column) -> Column:
    codes = F.transform(F.split(c.cast("string"), "", -1), lambda ch: F.ascii(ch).cast("long"))
    return F.aggregate(codes, F.lit(0).cast("long"),
                       lambda h, x: F.pmod(h * MULTIPLIER + x, F.lit(BITMAP_BITS)))
