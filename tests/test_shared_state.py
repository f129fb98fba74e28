"""Many keys of a stream that share one group and its state."""

import numpy as np

from tidemark.streaming.shared import entries, grouped, remember
from tidemark.streaming.stateful import _running


class State:
    exists, get = False, None

    def update(self, values):
        self.exists, self.get = True, values

    def remove(self):
        self.exists = False


def test_many_keys_take_few_calls(spark):
    calls = grouped(spark.range(5000), "id", groups=16).count().collect()
    assert len(calls) == 16 and sum(r["count"] for r in calls) == 5000


def test_entries_come_back():
    for width, known in ((1, {"a": (1, None), "b": (2, "x")}), (2, {("a", 1): (5,), ("a", 2): (None,)})):
        state = State()
        assert entries(state, width) == {}
        remember(state, known, width)
        assert entries(state, width) == known
        remember(state, {}, width)
        assert not state.exists


def test_running_totals_of_many_keys_at_once():
    rng = np.random.default_rng(4)
    codes, numbers, known = np.sort(rng.integers(0, 9, 300)), rng.integers(-5, 5, 300), rng.random(300) < 0.6
    before = [(0, None, None, -1), (4, None, None, 8), (3, 1 << 60, 1 << 59, 9)] * 3
    (counts, sums, tops), unknown = _running(codes, numbers, known, before)
    now = [list(values[:3]) for values in before]
    for i, k in enumerate(codes):
        now[k][0] += 1
        if known[i]:
            now[k][1:] = (now[k][1] or 0) + numbers[i], numbers[i] if now[k][2] is None else max(now[k][2], numbers[i])
        assert now[k] == [counts[i], *((None, None) if unknown[i] else (sums[i], tops[i]))]
