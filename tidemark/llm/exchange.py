"""Look up every hash of a corpus among those of all other documents.

A row per word window would make a shuffle several times as large as the text.
Here documents are grouped into chunks of whole documents; a chunk sends its
distinct hashes in sorted, packed runs, one for each range of hash values.
Whoever owns a range sees each hash of the corpus that falls in it and answers
with one byte per hash sent. The answers return to the chunk, which computes
its hashes again and finds the bytes in the same order.

A hash that occurs everywhere arrives once per chunk, so no range grows with
the number of its occurrences. A lost task is simply run again: a chunk is
determined by the ids in it, not by the order in which rows arrive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents in a chunk, on average: a few MB of text. Raise both on executors with much memory.
CHUNK_ROWS = 1000
#: Chunks whose hashes together fill one range.
CHUNKS_PER_RANGE = 5

SENT = "chunk long, range int, high binary, low binary, known binary, which binary"


def lasting_key(id_column: str, *content: str) -> Column:
    """The id as a number; for a row without one, a number from 2**62 up that follows from its content."""
    return F.coalesce(F.col(id_column).cast("long"), F.shiftrightunsigned(F.xxhash64(*content), 2) + F.lit(1 << 62))


def chunked(docs: DataFrame, id_column: str, text_column: str, *carried: Column) -> tuple[DataFrame, int]:
    """``doc_id``, ``key`` (see ``lasting_key``), ``text``, ``carried`` and ``chunk``, which follows from the key; the number of ranges to use."""
    chunks = max(1, math.ceil(docs.count() / CHUNK_ROWS))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), lasting_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"), *carried)
    return docs.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks))), max(1, math.ceil(chunks / CHUNKS_PER_RANGE))


def in_order(table: pa.Table) -> pa.Table:
    """The documents of a chunk in an order that does not depend on their arrival."""
    return table.sort_by([("key", "ascending"), ("text", "ascending")])


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64)


def _bytes_of(values: np.ndarray, first: int, last: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, first:last].tobytes()


def _packed(chunk: int, hashes: np.ndarray, values: np.ndarray, ranges: int, hash_bytes: int) -> pa.Table:
    ends = np.searchsorted(_range_of(hashes, ranges), np.arange(ranges + 1))
    rows = []
    for r in np.flatnonzero(np.diff(ends)):
        h, v = hashes[ends[r] : ends[r + 1]], values[ends[r] : ends[r + 1]]
        known, which = np.unique(v, return_inverse=True)
        which = which.astype("<u1" if len(known) <= 256 else "<u2" if len(known) <= 65536 else "<u4")
        # The two highest bytes hardly change in a sorted run, so apart from the rest they compress well.
        rows.append((chunk, int(r), _bytes_of(h, 6, 8), _bytes_of(h, 8 - hash_bytes, 6), known.astype("<i8").tobytes(), which.tobytes()))
    names = [x.split()[0] for x in SENT.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array([x[i] for x in rows], t) for i, t in enumerate(types)], names)


def _unpacked(high: bytes, low: bytes, known: bytes, which: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(high) // 2
    out = np.zeros((n, 8), np.uint8)
    out[:, 6:] = np.frombuffer(high, np.uint8).reshape(n, 2)
    width = len(low) // n
    out[:, 6 - width : 6] = np.frombuffer(low, np.uint8).reshape(n, width)
    values = np.frombuffer(known, "<i8")
    return out.view("<u8").ravel(), values[np.frombuffer(which, f"<u{len(which) // n}")]


def looked_up(docs: DataFrame, ranges: int, entries: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
              answer: Callable[[np.ndarray, np.ndarray], np.ndarray], hash_bytes: int = 8) -> DataFrame:
    """Ask about the hashes of each chunk; returns ``chunk, range, answers``.

    ``entries`` gives the sorted distinct hashes of a chunk and an integer for
    each. ``answer`` gets all hashes of a range in sorted order, equal ones
    side by side, with those integers, and returns a byte for each. Runs whose
    answers are all zero are left out. ``hash_bytes`` below 8 drops low bits,
    for statistics that bear a rare false match.
    """
    def send(key, table):
        return _packed(key[0].as_py(), *entries(table), ranges, hash_bytes)

    def reply(key, table):
        sent = [_unpacked(*(table.column(c)[i].as_py() for c in ("high", "low", "known", "which"))) for i in range(table.num_rows)]
        hashes, values = (np.concatenate([x[i] for x in sent]) for i in (0, 1))
        order = np.argsort(hashes, kind="stable")
        found = np.empty(len(hashes), np.uint8)
        found[order] = answer(hashes[order], values[order])
        parts = np.split(found, np.cumsum([len(x[0]) for x in sent])[:-1])
        keep = [i for i, x in enumerate(parts) if x.any()]
        return pa.table({"chunk": table.column("chunk").take(pa.array(keep, pa.int64())), "range": pa.array([key[0].as_py()] * len(keep), pa.int32()),
                         "answers": pa.array([parts[i].tobytes() for i in keep], pa.binary())})

    return docs.groupBy("chunk").applyInArrow(send, SENT).groupBy("range").applyInArrow(reply, "chunk long, range int, answers binary")


def answers_for(hashes: np.ndarray, table: pa.Table, ranges: int) -> np.ndarray:
    """The answers to a chunk's sorted distinct hashes, in their order."""
    out = np.zeros(len(hashes), np.uint8)
    ends = np.searchsorted(_range_of(hashes, ranges), np.arange(ranges + 1))
    for r, found in zip(table.column("range").to_pylist(), table.column("answers").to_pylist(), strict=True):
        out[ends[r] : ends[r + 1]] = np.frombuffer(found, np.uint8)
    return out


def first_of_equal(hashes: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted hashes starts."""
    return np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
