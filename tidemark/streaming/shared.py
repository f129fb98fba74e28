"""Stream state of many keys that share a group.

Calling Python for each key of a batch costs far more than the work on its few
rows. So keys are dealt out by hash to a fixed number of groups. A group keeps
one entry per key and handles all rows of its keys in one call. Each call writes
the whole group's entries, so streams with very many keys need more groups; the
number has to stay the same as long as a checkpoint is in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

GROUPS = 1024


def grouped(rows: DataFrame, *keys: str, groups: int = GROUPS) -> GroupedData:
    return rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups))).groupBy("_group")


def entries(state: GroupState, width: int = 1) -> dict:
    """What the group knows of each key. The first ``width`` arrays of the state make up the keys, the others hold one value each."""
    rows = zip(*state.get, strict=True) if state.exists else ()
    return {row[0] if width == 1 else row[:width]: row[width:] for row in rows}


def remember(state: GroupState, known: dict, width: int = 1) -> None:
    if known:
        keys = [list(known)] if width == 1 else map(list, zip(*known, strict=True))
        state.update((*keys, *map(list, zip(*known.values(), strict=True))))
    elif state.exists:
        state.remove()
