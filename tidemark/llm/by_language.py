"""Texts of one language, dealt out in chunks with a dictionary of their words.

Counting words or phrases row by row shuffles more than the text itself. A
chunk of a few MB names each of its distinct words once, and the text becomes
numbers, so that later passes neither split text nor compare strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import Words, byte_values, mixed, pieces, span_hashes, text_bytes
from tidemark.session import work_dir

#: Text in a chunk, unless a single text is longer.
CHUNK_BYTES = 4 << 20
#: Text that waits for more of its language in one task.
WAITING_BYTES = 12 << 20
#: Bits of the filter that tells tasks which keys are frequent. When it fills up, less is discarded early; results stay exact.
FILTER_BITS = 1 << 27


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, pa.Table]]:
    """Rows with ``lang`` and ``text`` as chunks of one language, each with a number that no other has."""
    waiting: dict[str, list] = {}
    number = TaskContext.get().partitionId() << 32

    def chunk(lang):
        nonlocal number
        number += 1
        return number, lang, pa.concat_tables(waiting.pop(lang)[1])

    for batch in batches:
        for piece in pieces(pa.Table.from_batches([batch]), "text", CHUNK_BYTES // 4):
            for lang in pc.unique(piece.column("lang")).to_pylist():
                rows = piece.filter(pc.equal(piece.column("lang"), lang))
                held = waiting.setdefault(lang, [0, []])
                held[0] += int(text_bytes(rows.column("text"))[1][-1])
                held[1].append(rows)
                if held[0] >= CHUNK_BYTES:
                    yield chunk(lang)
            while sum(size for size, _ in waiting.values()) > WAITING_BYTES:
                yield chunk(max(waiting, key=lambda x: waiting[x][0]))
    for lang in list(waiting):
        yield chunk(lang)


def dictionary(words: Words, is_word: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and for each word its number among them."""
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)])
    joined = words.data[is_word[words.data]]
    encoded = pa.Array.from_buffers(pa.large_binary(), len(words.start), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined)]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the work folder and go on from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _places(lang: str, keys: pa.Array) -> np.ndarray:
    """The bit of the filter that stands for each key of a language."""
    own = np.frombuffer(lang.encode(), np.uint8)
    salt = span_hashes(byte_values(own), np.array([0]), np.array([len(own)]))
    places = [np.zeros(0, np.int64)]
    for start in range(0, len(keys), 1 << 15):  # hashes take many times the memory of the keys
        data, at = text_bytes(keys[start : start + (1 << 15)])
        places.append((mixed(span_hashes(byte_values(data), at[:-1], at[1:]) + salt) % np.uint64(FILTER_BITS)).astype(np.int64))
    return np.concatenate(places)


def key_filter(keys: DataFrame, column: str):
    """One bit for each key of ``lang`` and ``column``, sent to all tasks. Its size does not depend on their number."""
    def places(batches):
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                place = _places(lang, batch.filter(pc.equal(batch.column("lang"), lang)).column(column))
                yield pa.RecordBatch.from_arrays([pa.array(place >> 3), pa.array(1 << (place & 7))], ["byte", "bit"])

    found = keys.select("lang", column).mapInArrow(places, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").cast("short").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits.tobytes())


def passes(bits: bytes, lang: str, keys: pa.Array) -> np.ndarray:
    """Which keys may be in the filter: all that are, and a few others."""
    place = _places(lang, keys)
    return np.frombuffer(bits, np.uint8)[place >> 3] >> (place & 7) & 1 > 0
