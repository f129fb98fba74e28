"""Remove passages of words that have already occurred earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import exchange
from tidemark.llm.arrays import Words, covered, runs

SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept string"


def without_repeated_words(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop each word inside a window of ``window`` words that also starts earlier.

    Words are separated by ASCII white space and compared unchanged. Earlier
    means in a document with a smaller id, or further up in the same one; all
    windows are judged on the text as given. Rabin-Karp hashes of every window
    are looked up across the corpus, and the repeated windows of a document
    merge into maximal spans.

    Returns ``doc_id``, the number of words, how many were removed, the removed
    ``spans`` (numbers of words, end exclusive) and the ``kept`` words joined by
    one blank. A null or empty text has no words and keeps an empty text. Rows
    with the same id are parts of one document, in the order of their texts; a
    row without an id comes after those with one. Other columns of ``docs`` are
    ignored.
    """
    docs, ranges = exchange.chunked(docs, id_column, text_column)

    def windows(table: pa.Table):
        table = exchange.in_order(table)
        words = Words(table.column("text"))
        hashes, text, begin = words.windows(window)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        return table, words, text, begin, distinct, first, back

    def entries(table: pa.Table):
        table, _, text, _, distinct, first, _ = windows(table)
        return distinct, table.column("key").to_numpy()[text[first]]

    def is_later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        starts = exchange.first_of_equal(hashes)
        return ids != np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))

    def remove(key, table, found):
        table, words, _, begin, distinct, first, back = windows(table)
        repeated = exchange.answers_for(distinct, found, ranges)[back].astype(bool) | (first[back] != np.arange(len(back)))
        gone = covered(begin[repeated], begin[repeated] + window, len(words.start))
        spans = [[{"start": int(a), "end": int(b)} for a, b in zip(*runs(gone[i:j]), strict=True)] for i, j in zip(words.first, words.first[1:])]
        total = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({"doc_id": table.column("doc_id"), "n_words": words.counts, "n_removed": np.diff(total[words.first]),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "kept": pa.array(joined(words, ~gone), pa.string())})

    found = exchange.looked_up(docs, ranges, entries, is_later)
    return docs.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(remove, SCHEMA)


def joined(words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one blank."""
    last = np.isin(words.end, words.at)  # nothing of the same text follows
    taken = covered(words.start[keep], (words.end + ~last)[keep], len(words.data))
    data = words.data.copy()
    data[words.end[~last]] = 32
    ends = np.concatenate([[0], np.cumsum(taken)])[words.at]
    whole = data[taken].tobytes()
    return [whole[a:b].removesuffix(b" ") for a, b in zip(ends, ends[1:])]
