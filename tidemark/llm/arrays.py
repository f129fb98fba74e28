"""Text as numpy arrays: words, hashes of words and hashes of every window.

Tasks receive documents as Arrow batches. These helpers treat the text of a
whole batch as one byte array, so that splitting and hashing cost a few array
operations instead of a Python step per word.

Hashes are polynomials modulo 2**64 over random values, followed by a mixing
step. They are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20250303))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_kept: dict[int, np.ndarray] = {}

#: White space as ASCII knows it: blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if base not in _kept or len(_kept[base]) < n:
        grown = np.full(max(n, 1 << 16, 2 * len(_kept.get(base, ()))), base, np.uint64)
        grown[0] = 1
        _kept[base] = np.multiply.accumulate(grown)
    return _kept[base][:n]


def shifts(n: int) -> np.ndarray:
    """What takes a hash that starts at place i back to place 0: the inverse powers."""
    return powers(n, pow(_BASE, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    h ^= h >> np.uint64(32)
    return h


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return sums


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair; equal spans hash alike."""
    sums = _prefix_sums(values)
    return mixed((sums[ends] - sums[starts]) * shifts(len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive values, one per start."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _prefix_sums(values)
    return mixed((sums[size:] - sums[:n]) * shifts(n) + np.uint64(size))


def window_keys(values: np.ndarray, size: int) -> np.ndarray:
    """32 bits of a hash of each window: cheaper, and enough to put windows in an order."""
    n = len(values) - size + 1
    sums = _prefix_sums(values)
    h = sums[size:] - sums[:n]
    h *= shifts(n)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(32)).astype(np.uint32)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUE.take(data)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each starts and ends in it. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string()).fill_null(b"" if binary else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(table: pa.RecordBatch | pa.Table, text: str, most_bytes: int = 1 << 21) -> Iterator:
    """Cut a batch into runs of whole rows with about ``most_bytes`` of text each."""
    _, at = text_bytes(table.column(text))
    start = 0
    while start < table.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + most_bytes, "right")) - 1)
        yield table.slice(start, end - start)
        start = end


def word_bounds(data: np.ndarray, at: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes; no word crosses two texts."""
    inside = is_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    before[edges], after[edges - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


class Words:
    """The words of a run of texts: ``start`` and ``end`` in ``data``, their hashes,
    and ``first``, the number of the first word of each text (one more at the end)."""

    def __init__(self, column, is_word: np.ndarray = NOT_SPACE, lower: bool = False):
        self.data, self.at = text_bytes(column)
        if lower:
            self.data = LOWER_CASE[self.data]
        self.start, self.end = word_bounds(self.data, self.at, is_word)
        self.first = np.searchsorted(self.start, self.at)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(byte_values(self.data), self.start, self.end)

    def windows(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number and first word of each window of ``size`` words of one text.

        With ``short``, a text of fewer words, but not none, is one window.
        """
        words = self.hashes()
        hashes = window_hashes(words, size)
        text = np.repeat(np.arange(len(self.first) - 1), self.counts)
        whole = text[: len(hashes)] == text[size - 1 :] if len(hashes) else np.zeros(0, bool)
        begin = np.flatnonzero(whole)
        hashes, text = hashes[begin], text[begin]
        if short and len(few := np.flatnonzero((self.counts > 0) & (self.counts < size))):
            hashes = np.concatenate([hashes, span_hashes(words, self.first[few], self.first[few + 1])])
            text, begin = np.concatenate([text, few]), np.concatenate([begin, self.first[few]])
        return hashes, text, begin


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the spans."""
    return np.cumsum(np.bincount(starts, minlength=n + 1)[:n] - np.bincount(ends, minlength=n + 1)[:n]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def packed_numbers(numbers: np.ndarray) -> bytes:
    """32-bit integers, compressed byte by byte: of small ones the high bytes take hardly any space."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked_numbers(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").ravel()
