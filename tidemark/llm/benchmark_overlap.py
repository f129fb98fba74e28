"""Find and remove documents that contain passages of evaluation benchmarks."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import ALPHANUMERIC, Words, covered, pieces, window_hashes

#: Benchmark text that is sent to all tasks at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
#: A suffix of a document enters its array if its first words begin some benchmark suffix.
LEAD = 3

SCHEMA = "doc_id long, n_words long, hit_words array<int>, item_ids array<string>, matches array<struct<start:int,words:int,item_id:string,item_start:int>>, content long"
_MATCH = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("item_id", pa.string()), ("item_start", pa.int32())]))


class Suffixes:
    """The distinct benchmark suffixes of one block, cut to the window length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        hashes, item, begin = words.windows(window, short=True)
        order = np.lexsort((begin, hashes))  # the first of equal windows stands for them
        self.windows, first, back = np.unique(hashes[order], return_index=True, return_inverse=True)
        begin, item = begin[order], item[order]
        self.length = np.minimum(words.counts[item[first]], window).astype(np.int64)
        self.item, self.start = item[first], begin[first] - words.first[item[first]]
        self.ids = [i for i, _ in items]
        ends = np.searchsorted(back, np.arange(len(first) + 1))
        self.items = [np.unique(item[a:b]) for a, b in zip(ends, ends[1:])]
        own = np.append(words.hashes(), np.zeros(window, np.uint64))
        self.words = own[begin[first][:, None] + np.arange(window)] if len(first) else np.zeros((0, window), np.uint64)
        follows = {(int(i), int(s)): n for n, (i, s) in enumerate(zip(self.item, self.start, strict=True))}
        self.next = np.array([follows.get((int(i), int(s) + 1), -1) for i, s in zip(self.item, self.start, strict=True)], np.int64)
        self.leads = {}
        for k in np.unique(np.minimum(self.length, LEAD)):
            seen = np.zeros(1 << 22, bool)
            seen[_slot(np.array([window_hashes(w[:k], k)[0] for w in self.words[np.minimum(self.length, LEAD) == k]], np.uint64))] = True
            self.leads[int(k)] = seen


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(42)).astype(np.int64)


def _bisect(column: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, right: bool) -> np.ndarray:
    """Binary search for each wanted value in its own sorted stretch of ``column``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        value = column[np.minimum(middle, len(column) - 1)]
        up = open_ & ((value <= wanted) if right else (value < wanted))
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


def located(words: Words, suffixes: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each benchmark suffix occurs: word numbers, and the suffix of each.

    Builds the suffix array of these documents over words, without the
    suffixes whose first words begin no benchmark suffix, and narrows the
    stretch that matches each benchmark suffix by one word at a time.
    """
    own = words.hashes()
    n = len(own)
    wanted = np.zeros(n, bool)
    for k, seen in suffixes.leads.items():
        if n >= k:
            wanted[: n - k + 1] |= seen[_slot(window_hashes(own, k))]
    at = np.flatnonzero(wanted)
    if not len(at):
        return at, at
    left = np.repeat(words.first[1:], words.counts)[at] - at
    columns = [np.where(left > d, own[np.minimum(at + d, n - 1)], np.uint64(0)) for d in range(window)]
    order = np.lexsort(columns[::-1])
    at, columns = at[order], [c[order] for c in columns]
    which = np.arange(len(suffixes.length))
    low, high = np.zeros(len(which), np.int64), np.full(len(which), len(at))
    found = []
    for d in range(window):
        value = suffixes.words[which, d]
        low, high = _bisect(columns[d], value, low, high, False), _bisect(columns[d], value, low, high, True)
        found += [(w, a, b) for w, a, b in zip(*(x[(suffixes.length[which] == d + 1) & (low < high)] for x in (which, low, high)), strict=True)]
        go_on = (low < high) & (suffixes.length[which] > d + 1)
        which, low, high = which[go_on], low[go_on], high[go_on]
    if not found:
        return at[:0], at[:0]
    return np.concatenate([at[a:b] for _, a, b in found]), np.repeat([w for w, _, _ in found], [b - a for _, a, b in found])


def _search(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)
    made = []

    def search(batches):
        if not made:
            made.append(Suffixes(sent.value, window))
        suffixes = made[0]
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"), ALPHANUMERIC, lower=True)
                at, which = located(words, suffixes, window)
                order = np.lexsort((-suffixes.length[which], at)) if len(at) else at
                at, which = at[order], which[order]
                hit = np.flatnonzero(covered(at, at + suffixes.length[which], len(words.start)))
                text_of = np.searchsorted(words.first, at, "right") - 1
                rows = [([], [], [])] * piece.num_rows
                for i in np.unique(text_of):
                    mine = slice(*np.searchsorted(text_of, [i, i + 1]))
                    a, w, first = at[mine], which[mine], words.first[i]
                    ids = np.unique(np.concatenate([suffixes.items[x] for x in np.unique(w)]))
                    goes_on = {}  # a match in progress, by the word and suffix that would continue it
                    matches = []
                    for x, s in zip(a.tolist(), w.tolist(), strict=True):
                        m = goes_on.pop((x, s), None)
                        if m is None:
                            m = {"start": x - int(first), "words": int(suffixes.length[s]) - 1, "item_id": suffixes.ids[suffixes.item[s]], "item_start": int(suffixes.start[s])}
                            matches.append(m)
                        m["words"] += 1
                        goes_on[x + 1, int(suffixes.next[s])] = m
                    own = hit[slice(*np.searchsorted(hit, words.first[[i, i + 1]]))] - first
                    rows[i] = (own, [suffixes.ids[x] for x in ids], matches)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(words.counts), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                                  pa.array([r[1] for r in rows], pa.list_(pa.string())), pa.array([r[2] for r in rows], _MATCH), piece.column("content")],
                                                 [x.split()[0] for x in SCHEMA.split(", ")])

    return docs.mapInArrow(search, SCHEMA)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text",
                      item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. An item with fewer words, but not none,
    counts as one shorter window.

    Returns a row per document: ``doc_id``, ``n_words``, the numbers of the
    ``hit_words``, the ``item_ids`` (as text) with windows that occur, and
    ``matches``, the longest verbatim matches with their place in document and
    item. Null and empty texts have no words and match nothing; items without
    an id are searched but not listed. Every row is a document of its own,
    whether its id is unique, repeated or missing.

    Documents are never shuffled. The items go to all tasks in blocks of a
    fixed size, one pass over the documents for each, so the memory of a task
    depends neither on the number of items nor on that of documents.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("content"))
    items = items.select(F.col(item_id_column).cast("string").alias("id"), F.col(item_text_column).alias("text")).filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    passes = []
    for b in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b)
        passes.append(_search(docs, [(r.id, r.text) for r in block.collect()], window))
    if blocks == 1:
        found = passes[0]
    else:  # rows with the same id and text have the same matches, so they meet as one and part again
        all_of = lambda c: F.flatten(F.collect_list(c))
        found = functools.reduce(DataFrame.union, passes).groupBy("doc_id", "content").agg(
            (F.count("*") / blocks).cast("int").alias("rows"),
            F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(all_of("hit_words"))).alias("hit_words"),
            F.array_distinct(all_of("item_ids")).alias("item_ids"), F.array_distinct(all_of("matches")).alias("matches"))
        found = found.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("row", "rows")
    return found.drop("content").withColumn("item_ids", F.array_sort(F.array_distinct(F.array_compact("item_ids"))))


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that repeat a benchmark passage. Rows with the same id, or with none, go together."""
    hit = benchmark_overlap(docs, items, window).filter(F.size("hit_words") > 0).select(F.col("doc_id").alias("_hit_id"))
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit_id")), "left_anti")
