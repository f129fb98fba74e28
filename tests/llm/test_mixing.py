import re
from collections import defaultdict

import pytest

from tests.llm.rows import documents, texts
from tidemark.llm import mixing


def shares(sizes: dict, weights=(5, 2, 1)) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        above = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("part", [50_000, 40])
def test_sources_meet_their_targets(spark, monkeypatch, part):
    monkeypatch.setattr(mixing, "PART_ROWS", part)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    docs = documents(spark, texts(n=700), sources=("b", "b", "b", "b", "b", "a", "é", None))
    got = mixing.mixed_sources(docs).collect()
    text = {r.doc_id: (r.text or "", r.source) for r in docs.collect()}
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    assert sorted(r.doc_id for r in got) == sorted(text)
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id][0]))
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    target = shares(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= longest[s]
    again = mixing.mixed_sources(docs.repartition(3)).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}


def test_empty_table(spark):
    assert mixing.mixed_sources(documents(spark, texts()).limit(0)).collect() == []
