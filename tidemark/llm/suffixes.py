"""Suffix arrays by induced sorting, and the common prefixes of neighbours.

Both work on whole arrays: a bucket of suffixes with the same first byte is
induced in a few array operations, whatever its size.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.arrays import mixed, span_hashes


def _ranks(names: np.ndarray) -> np.ndarray:
    """The rank of each suffix of a string of names, by doubling the length compared."""
    rank, step = names.astype(np.int64), 1
    while len(rank) and rank.max() < len(rank) - 1:
        behind = np.zeros(len(rank), np.int64)
        behind[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + behind, return_inverse=True)[1]
        step *= 2
    return rank


def _induced(t: np.ndarray, small: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones (``seeds``) in theirs."""
    n = len(t)
    counts = np.bincount(t, minlength=letters)
    ends = np.cumsum(counts)
    starts = ends - counts
    large = np.bincount(t[~small], minlength=letters)
    out = np.zeros(n, np.int32)
    out[0] = n - 1
    by_letter = np.bincount(t[seeds], minlength=letters)
    seeds = seeds[np.argsort(t[seeds], kind="stable")]
    seed_ends = np.cumsum(by_letter)
    used = np.flatnonzero(counts)

    def before(found: np.ndarray, wanted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes one letter longer, by that letter, in the order of the given ones."""
        previous = found[found > 0] - 1
        previous = previous[small[previous] == wanted]
        letter = t[previous]
        order = np.argsort(letter, kind="stable")
        return previous[order], letter[order], np.bincount(letter, minlength=letters)

    head = starts.copy()

    def append(found: np.ndarray) -> None:
        suffix, letter, number = before(found, False)
        out[(head - np.cumsum(number) + number)[letter] + np.arange(len(letter))] = suffix
        np.add(head, number, out=head)

    for c in used:
        done = starts[c]
        while done < head[c]:  # a suffix can put another into its own bucket
            found, done = out[done : head[c]], head[c]
            append(found)
        append(seeds[seed_ends[c] - by_letter[c] : seed_ends[c]])

    tail = ends.copy()

    def prepend(found: np.ndarray) -> None:
        suffix, letter, number = before(found[::-1], True)
        out[(tail - 1 + np.cumsum(number) - number)[letter] - np.arange(len(letter))] = suffix
        np.subtract(tail, number, out=tail)

    for c in used[::-1]:
        done = ends[c]
        while done > tail[c]:
            found, done = out[tail[c] : done], tail[c]
            prepend(found)
        prepend(out[starts[c] : starts[c] + large[c]])
    out[0] = n - 1
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (integers from 1, below 65535) in order."""
    if not len(text):
        return np.zeros(0, np.int32)
    t = np.append(text, 0).astype(np.uint16)
    letters = int(t.max()) + 1
    change = np.flatnonzero(t[:-1] != t[1:])
    small = np.append(np.repeat(t[change] < t[change + 1], np.diff(change, prepend=-1)), True)
    left = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    order = _induced(t, small, left, letters)
    is_left = np.zeros(len(t), bool)
    is_left[left] = True
    order = order[is_left[order]]
    place = np.zeros(len(t), np.int32)
    place[left] = np.arange(len(left))
    upto = np.append(left[1:] + 1, len(t))
    piece = span_hashes(mixed(t.astype(np.uint64) + np.uint64(1)), left, upto)[place[order]]
    name = np.cumsum(np.concatenate([[0], piece[1:] != piece[:-1]]))
    names = np.zeros(len(left), np.int64)
    names[place[order]] = name
    seeds = np.zeros(len(left), np.int32)
    seeds[_ranks(names)] = left
    return _induced(t, small, seeds, letters)[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, in text order: the one before it in sorted order (-1: none)
    and the length that both share, up to the letter ``end``.

    A length is measured only where the letters before the two differ; all
    others are one less than that of the suffix before (Karkkainen, Manzini
    and Puglisi 2009).
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    stops = np.append(np.flatnonzero(text == end), n)
    room = np.repeat(stops, np.diff(stops, prepend=-1))[:n] - np.arange(n)
    before = np.roll(text, 1)
    measured = (previous <= 0) | (before != before[previous]) | (before == end)
    measured[:1] = True
    at = np.flatnonzero(measured)
    length = np.zeros(len(at), np.int64)
    padded = np.append(text, np.zeros(8, text.dtype)).astype(np.uint16)
    four = np.ndarray((n + 4,), "<u8", padded, strides=(2,))
    going = np.flatnonzero(previous[at] >= 0)
    while len(going):
        a, b = at[going] + length[going], previous[at[going]] + length[going]
        same = (four[a] == four[b]) & (length[going] < room[at[going]])
        length[going[same]] += 4
        ended = going[~same]
        for _ in range(3):
            a, b = at[ended] + length[ended], previous[at[ended]] + length[ended]
            ended = ended[padded[np.minimum(a, n)] == padded[np.minimum(b, n + 1)]]
            length[ended] += 1
        going = going[same]
        going = going[(at[going] + length[going] < n) & (previous[at[going]] + length[going] < n)]
    length = np.minimum(length, room[at])
    since = np.diff(np.append(at, n))
    return previous, np.repeat(length + at, since) - np.arange(n)
