"""High-overlap sliding-window counts on a stream.

Spark's sliding ``F.window`` expands every row into one copy per window (720
for one hour sliding by five seconds) inside a single generated operator,
which falls back to interpretation at that width. This operator keeps, per
key, only the counts of the panes (slide-sized) still inside one window
length, and when the watermark passes window ends it emits those windows.
Many keys share one call and its state (see ``shared``).

The event-time watermark is set to ``size + delay`` behind the highest time,
so the rows Spark discards as late are exactly those whose windows have all
closed; the emission bound is that watermark plus ``size``, i.e. the highest
time minus ``delay``. An event-time timeout wakes a group when the next window of
one of its keys closes, so idle keys still emit. Each key remembers the highest ``seq`` it
has counted (delivery in seq order), so replays count once.

Neighbouring windows mostly hold the same rows. The state function hands on one
row per run of windows with equal counts (``sliding_runs``), which is also the
form to store: ``each_window`` makes a row of each window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.ranking import top_k
from tidemark.streaming.shared import grouped

#: Windows in a stretch of time that is searched for the highest counts, parts of its keys, and runs looked at in one step.
SLOTS, PARTS, ROWS = 720, 4, 1024


def windows_to_emit(panes: np.ndarray, counts: np.ndarray, emitted: int | None, bound: int,
                    size: int, slide: int) -> tuple[np.ndarray, np.ndarray]:
    """Window ends of one key in (emitted, bound] that hold a pane, and their counts.

    ``panes`` are sorted pane starts, multiples of ``slide``; ``size`` is a
    multiple of ``slide``."""
    if len(panes) == 0:
        return np.empty(0, "int64"), np.empty(0, "int64")
    top = bound - bound % slide
    floor_end = -(1 << 62) if emitted is None else emitted
    lo = np.maximum(panes + slide, floor_end + slide)
    hi = np.minimum(panes + size, top)
    ok = lo <= hi
    if not ok.any():
        return np.empty(0, "int64"), np.empty(0, "int64")
    ends = np.unique(np.concatenate([np.arange(a, b + 1, slide, dtype="int64")
                                     for a, b in zip(lo[ok], hi[ok])]))
    cum = np.concatenate([[0], np.cumsum(counts)])
    total = cum[np.searchsorted(panes, ends, "left")] - cum[np.searchsorted(panes, ends - size, "left")]
    return ends, total


def equal_runs(ends: np.ndarray, counts: np.ndarray, slide: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First end, last end and count of each run of neighbouring windows with the same count."""
    breaks = np.flatnonzero((np.diff(ends) != slide) | (np.diff(counts) != 0))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(ends) - 1)
    return ends[first], ends[last], counts[first]


def runs_to_emit(keys: np.ndarray, panes: np.ndarray, counts: np.ndarray, emitted: np.ndarray, top: int,
                 size: int, slide: int) -> tuple[np.ndarray, ...]:
    """``equal_runs`` of the windows that are due, for many keys at once: key, first end, last end and count.

    ``keys`` are numbers from 0 and ``emitted`` is given per pane. A pane raises
    the count at the first window that holds it and lowers it after the last."""
    first, last = np.maximum(panes, emitted) + slide, np.minimum(panes + size, top)
    due = first <= last
    changes = pd.DataFrame({"key": np.tile(keys[due], 2), "end": np.concatenate([first[due], last[due] + slide]),
                            "n": np.concatenate([counts[due], -counts[due]])}).groupby(["key", "end"])["n"].sum()
    changes = changes[changes != 0]
    key, end = (changes.index.get_level_values(i).to_numpy() for i in (0, 1))
    # The changes of a key add up to 0, so one running sum serves all keys.
    total = changes.to_numpy().cumsum()
    held = np.flatnonzero(total)
    return key[held], end[held], end[held + 1] - slide, total[held]


def sliding_runs(stream: DataFrame, keys: Sequence[str], *, ts: str = "ts", seq: str = "seq",
                 size_s: int = 3600, slide_s: int = 5, delay_s: int = 60, name: str = "count") -> DataFrame:
    """``sliding_counts`` with one row per run of neighbouring windows with equal
    counts: ``first_end`` and ``last_end`` are the ends of its first and last window in epoch milliseconds."""
    if size_s % slide_s:
        raise ValueError("the window size must be a multiple of the slide")
    size, slide = size_s * 1000, slide_s * 1000
    keys = list(keys)
    types = {f.name: f.dataType for f in stream.schema.fields}
    texts = [F.col(k).cast("string").alias(k) for k in keys]
    rows = stream.where(F.col(ts).isNotNull()).withWatermark(ts, f"{size_s + delay_s} seconds").select(*texts, seq, ts, F.unix_millis(ts).alias("_ms"))

    def fn(_, batches, state: GroupState):
        if state.exists:
            *names, last, emitted, owners, panes, counts = state.get
            known = {k: i for i, k in enumerate(zip(*names, strict=True))}
            last, emitted = list(last), list(emitted)
        else:
            known, last, emitted, owners, panes, counts = {}, [], [], [], [], []
        bound = state.getCurrentWatermarkMs() + size
        top = bound - bound % slide
        held = pd.DataFrame({"key": owners, "pane": panes, "n": counts}, dtype="int64")
        touched = []
        if not state.hasTimedOut:
            new = pd.concat(list(batches), ignore_index=True)
            new["_key"] = [known.setdefault(k, len(known)) for k in zip(*(new[c].tolist() for c in keys), strict=True)]
            # windows up to the current bound are closed: a late row of a new
            # or idle key must not emit them again
            last += [-1] * (len(known) - len(last))
            emitted += [top] * (len(known) - len(emitted))
            touched = new["_key"].unique()
            new = new[new[seq] > np.array(last)[new["_key"]]].drop_duplicates(["_key", seq])
            for k, at in new.groupby("_key")[seq].max().items():
                last[k] = at
            new = pd.DataFrame({"key": new["_key"], "pane": new["_ms"] - new["_ms"] % slide, "n": 1})
            held = pd.concat([held, new]).groupby(["key", "pane"], as_index=False)["n"].sum()
        emitted = np.array(emitted, "int64")
        key, pane, n = (held[c].to_numpy("int64") for c in ("key", "pane", "n"))
        who, first, final, totals = runs_to_emit(key, pane, n, emitted[key], top, size, slide)
        for some in (touched, who):
            emitted[some] = np.maximum(emitted[some], top)
        keep = pane + size > emitted[key]
        key, pane, n = key[keep], pane[keep], n[keep]
        names = list(known)
        if len(key):
            left, owner = np.unique(key, return_inverse=True)
            state.update((*map(list, zip(*(names[k] for k in left), strict=True)), [int(last[k]) for k in left], emitted[left].tolist(),
                          owner.tolist(), pane.tolist(), n.tolist()))
            due = int((np.maximum(pane, emitted[key]) + slide).min())
            state.setTimeoutTimestamp(max(due - size - 1, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if len(who):
            out = dict(zip(keys, zip(*(names[k] for k in who), strict=True), strict=True))
            yield pd.DataFrame(out | {"first_end": first, "last_end": final, name: totals})

    kept = [f"key_{i} array<string>" for i in range(len(keys))] + [f"{x} array<bigint>" for x in ("last_seqs", "emitted", "owners", "panes", "counts")]
    out_schema = ", ".join([f"`{k}` string" for k in keys] + ["first_end bigint", "last_end bigint", f"{name} bigint"])
    runs = grouped(rows, *keys).applyInPandasWithState(fn, out_schema, ", ".join(kept), "append", GroupStateTimeout.EventTimeTimeout)
    return runs.withColumns({k: F.col(k).cast(types[k]) for k in keys})


def each_window(runs: DataFrame, *, size_s: int = 3600, slide_s: int = 5) -> DataFrame:
    """A row for each window of ``sliding_runs``, with its bounds."""
    size, others = size_s * 1000, [c for c in runs.columns if c not in ("first_end", "last_end")]
    windows = runs.select(*others, F.explode(F.sequence("first_end", "last_end", F.lit(slide_s * 1000))).alias("_end"))
    return windows.select(F.timestamp_millis(F.col("_end") - size).alias("window_start"), F.timestamp_millis("_end").alias("window_end"), *others)


def sliding_counts(stream: DataFrame, keys: Sequence[str], *, size_s: int = 3600, slide_s: int = 5, **options) -> DataFrame:
    """Rows per key and sliding window ``[start, start + size)`` (starts on
    multiples of ``slide``), emitted once the highest time minus ``delay_s``
    passes the window end. ``ts`` must be a timestamp column."""
    return each_window(sliding_runs(stream, keys, size_s=size_s, slide_s=slide_s, **options), size_s=size_s, slide_s=slide_s)


def highest_in_windows(runs: DataFrame, key: str, measure: str, most: int, *, size_s: int, slide_s: int) -> DataFrame:
    """For each window of ``sliding_runs`` the ``most`` keys with the highest ``measure``, of equal ones the lower keys.

    Stretches of time are searched in parts, from the highest run down until
    every window is full; only the best of each part become rows per window."""
    slide, span = slide_s * 1000, slide_s * 1000 * SLOTS

    def best(part: pa.Table) -> pa.Table:
        part = part.sort_by([(measure, "descending"), (key, "ascending")])
        ends = part.column("_span")[0].as_py() * span + np.arange(0, span, slide)
        first, last = (part.column(c).to_numpy()[:, None] for c in ("first_end", "last_end"))
        full, found = np.zeros(SLOTS, "int64"), []
        for at in range(0, part.num_rows, ROWS):
            held = (first[at:at + ROWS] <= ends) & (ends <= last[at:at + ROWS])
            place = full + held.cumsum(axis=0)
            row, slot = np.nonzero(held & (place <= most))
            found.append((row + at, ends[slot]))
            full = place[-1]
            if (full >= most).all():
                break
        row, end = map(np.concatenate, zip(*found, strict=True))
        return part.select([key, measure]).take(pa.array(row)).append_column("first_end", pa.array(end)).append_column("last_end", pa.array(end))

    types = {f.name: f.dataType.simpleString() for f in runs.schema.fields}
    spans = F.sequence(F.floor(F.col("first_end") / span), F.floor(F.col("last_end") / span))
    parts = runs.select(key, measure, "first_end", "last_end", F.explode(spans).alias("_span"), F.pmod(F.xxhash64(key), F.lit(PARTS)).alias("_part"))
    found = parts.groupBy("_span", "_part").applyInArrow(best, f"`{key}` {types[key]}, `{measure}` {types[measure]}, first_end long, last_end long")
    return top_k(each_window(found, size_s=size_s, slide_s=slide_s), ["window_end"], [F.col(measure).desc(), F.col(key).asc()], most)
