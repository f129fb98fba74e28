"""Plain-text rendering of ranked results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE = "=" * 16  # closing line of every report block


def ranked_lines(rank: Column, line: Column) -> Column:
    """Aggregate: the group's ``line`` values ordered by ``rank``, joined by newlines."""
    ordered = F.array_sort(F.collect_list(F.struct(rank.alias("r"), line.alias("l"))))
    return F.array_join(F.transform(ordered, lambda x: x["l"]), "\n")
