"""Remove every long string of bytes that the corpus holds more than once.

Equal strings must meet in one suffix array, wherever they occur. Each string
of ``length`` bytes is therefore assigned to an anchor: of all shorter strings
inside it, the one with the lowest hash. Equal strings have equal anchors, and
neighbouring strings mostly share one, so a document becomes a short list of
runs of strings with the same anchor. Only the text of runs whose anchor
occurs again is gathered, each distinct run once, into shards by anchor. A
shard sorts its suffixes and compares neighbours.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm import exchange
from tidemark.llm.arrays import byte_values, covered, pieces, runs, span_hashes, text_bytes, window_keys
from tidemark.llm.suffixes import common_prefixes, suffix_array

#: Text that is sorted at a time, if the runs of one anchor are not longer.
SHARD_BYTES = 1 << 20

RUNS = "chunk long, row int, start int, strings int, anchor long, run long"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, kept binary"


def _lowest(keys: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive keys."""
    n, low, reach = len(keys) - size + 1, keys, 1
    while reach * 2 <= size:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    return np.minimum(low[:n], low[size - reach : size - reach + n])


def anchored_runs(texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes with one anchor, for a column of texts.

    Returns for each run: number of the text, first byte, number of strings,
    anchor, hash of all its bytes, and whether the anchor occurs in it twice.
    """
    data, at = text_bytes(texts)
    gram = max(1, length // 3)
    size = length - gram + 1
    long_enough = np.flatnonzero(np.diff(at) >= length)
    if not len(long_enough):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    values = byte_values(data)
    keys = window_keys(values, gram)
    low = _lowest(keys, size)
    new = np.concatenate([[True], low[1:] != low[:-1]])
    new[at[long_enough]] = True
    after = at[long_enough + 1] - length + 1  # the first string that would cross into the next text
    new[after[after < len(new)]] = True
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(new))
    text = np.searchsorted(at, begin, "right") - 1
    inside = begin + length <= at[text + 1]
    begin, end, text = begin[inside], end[inside], text[inside]
    strings = np.lib.stride_tricks.sliding_window_view(keys, size)
    first = begin + strings[begin].argmin(1)
    last = end - 1 + size - 1 - strings[end - 1, ::-1].argmin(1)
    return text, begin - at[text], end - begin, span_hashes(values, first, first + gram), span_hashes(values, begin, end - 1 + length), first != last


def _shard_spans(contents: list[bytes], copies: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each run of strings: the stretches of strings that occur elsewhere too."""
    separator = 1
    text = np.frombuffer(b"\x00".join([*contents, b""]), np.uint8).astype(np.uint16) + 2
    ends = np.cumsum([len(c) + 1 for c in contents]) - 1
    text[ends] = separator
    previous, shared = common_prefixes(text, suffix_array(text), separator)
    again = np.flatnonzero(shared >= length)
    repeated = np.zeros(len(text), bool)
    repeated[again] = repeated[previous[again]] = True
    out = []
    for a, b, many in zip(ends - [len(c) for c in contents], ends, copies, strict=True):
        own = repeated[a : b - length + 1]
        out.append(runs(np.ones_like(own) if many > 1 else own))
    return out


def without_repeated_bytes(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text",
                           carried: Sequence[str] = ()) -> DataFrame:
    """Drop each byte inside a string of ``length`` bytes that also starts elsewhere.

    Texts are compared as UTF-8; elsewhere means in another document or at
    another place of the same one, overlapping or not, and all strings are
    judged on the text as given. No string crosses two documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (bytes,
    end exclusive) and the bytes ``kept``. A cut may split a character, so
    ``kept`` is binary. Null counts as empty. Every row is a document of its
    own, also where ids are null or repeat. Columns named in ``carried`` come
    back in a struct of that name; all others are ignored.
    """
    docs, ranges = exchange.chunked(docs, id_column, text_column, *([F.struct(*carried).alias("carried")] if carried else []))

    def chunk_runs(table: pa.Table):
        table = exchange.in_order(table).combine_chunks()
        done, out = 0, []
        for piece in pieces(table, "text", 1 << 18):
            text, *rest = anchored_runs(piece.column("text"), length)
            out.append((text + done, *rest))
            done += piece.num_rows
        return table, [np.concatenate(x) for x in zip(*out, strict=True)]

    def entries(table: pa.Table):
        _, (_, _, _, anchor, _, twice) = chunk_runs(table)
        distinct, back = np.unique(anchor, return_inverse=True)
        return distinct, np.minimum(np.bincount(back, 1 + twice, len(distinct)), 2).astype(np.int64)

    def occurs_again(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts = exchange.first_of_equal(hashes)
        return np.repeat(np.add.reduceat(counts, starts) > 1, np.diff(np.append(starts, len(counts))))

    def candidates(key, table, found):
        table, (text, start, strings, anchor, run, _) = chunk_runs(table)
        distinct, back = np.unique(anchor, return_inverse=True)
        keep = exchange.answers_for(distinct, found, ranges)[back].astype(bool)
        row = text[keep].astype(np.int32)
        return pa.table({"chunk": np.full(len(row), key[0].as_py()), "row": row, "start": start[keep].astype(np.int32),
                         "strings": strings[keep].astype(np.int32), "anchor": anchor[keep].view(np.int64), "run": run[keep].view(np.int64)})

    def contents(key, table, wanted):
        data, at = text_bytes(exchange.in_order(table).column("text"))
        begin = at[wanted.column("row").to_numpy()] + wanted.column("start").to_numpy()
        end = begin + wanted.column("strings").to_numpy() + length - 1
        whole = data.tobytes()
        return pa.table({**{c: wanted.column(c) for c in ("anchor", "run", "copies")},
                         "content": pa.array([whole[a:b] for a, b in zip(begin, end, strict=True)], pa.binary())})

    def compare(batches):
        shard, alone, size = [], [], 0
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in itertools.groupby(rows, key=lambda r: r[0]):
            one = next(group)
            more = next(group, None)
            if more is None and one[2] > 1:
                alone.append(one)  # copies of one run: all of it is repeated, and there is nothing to sort it against
                size += 100
                continue
            for row in (one, *([more] if more else ()), *group):
                shard.append(row)
                size += len(row[3])
            if size >= SHARD_BYTES:
                yield compared(shard, alone)
                shard, alone, size = [], [], 0
        if shard or alone:
            yield compared(shard, alone)

    def compared(shard, alone):
        spans = _shard_spans([r[3] for r in shard], np.array([r[2] for r in shard]), length) if shard else []
        spans += [([0], [len(r[3]) - length + 1]) for r in alone]
        anchor, run, _, _ = zip(*shard, *alone, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(run, pa.int64()),
                                           pa.array([[{"start": int(a), "end": int(b)} for a, b in zip(*s, strict=True)] for s in spans], SPANS)], ["anchor", "run", "found"])

    def remove(key, table, spans):
        table = exchange.in_order(table)
        data, at = text_bytes(table.column("text"))
        row = spans.column("row").to_numpy()
        gone = covered(at[row] + spans.column("from").to_numpy(), at[row] + spans.column("upto").to_numpy(), len(data))
        gone_runs = [runs(gone[a:b]) for a, b in zip(at, at[1:])]
        total = np.concatenate([[0], np.cumsum(~gone)])[at]
        kept = data[~gone].tobytes()
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": np.diff(at), "n_removed": np.diff(at) - np.diff(total),
                         "spans": pa.array([[{"start": int(a), "end": int(b)} for a, b in zip(*r, strict=True)] for r in gone_runs], SPANS),
                         "kept": pa.array([kept[a:b] for a, b in zip(total, total[1:])], pa.binary()),
                         **({"carried": table.column("carried")} if carried else {})})

    found = exchange.looked_up(docs, ranges, entries, occurs_again)
    again = docs.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(candidates, RUNS)
    distinct = again.groupBy("anchor", "run").agg(F.min(F.struct("chunk", "row", "start", "strings")).alias("one"), F.count("*").alias("copies"))
    texts = docs.groupBy("chunk").cogroup(distinct.select("anchor", "run", "copies", "one.*").groupBy("chunk")).applyInArrow(
        contents, "anchor long, run long, copies long, content binary")
    shards = texts.repartition("anchor").sortWithinPartitions("anchor", "run").mapInArrow(compare, "anchor long, run long, found array<struct<start:int,end:int>>")
    spans = again.join(shards, ["anchor", "run"]).select("chunk", "row", "start", F.explode("found").alias("s"))
    spans = spans.select("chunk", "row", (F.col("start") + F.col("s.start")).alias("from"), (F.col("start") + F.col("s.end") + (length - 1)).alias("upto"))
    schema = StructType.fromDDL(SCHEMA)
    if carried:
        schema = schema.add("carried", docs.schema["carried"].dataType)
    return docs.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(remove, schema)
