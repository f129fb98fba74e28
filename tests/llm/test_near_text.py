import random
import re

import numpy as np
import pytest

from tests.llm.rows import documents, texts
from tidemark.llm import exchange, near_text


def shingles(text: str) -> set:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_groups() -> list:
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    rows = []
    for copies in (2, 2, 3, 40, 1, 1):
        original = [word() for _ in range(rng.randint(120, 300))]
        rows.append(" ".join(original))
        for _ in range(copies - 1):
            near = list(original)
            near[rng.randrange(len(near))] = word()
            rows.append(" ".join(near).title())
    return rows


@pytest.mark.parametrize("rows_per_chunk", [1000, 9])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, rows_per_chunk):
    monkeypatch.setattr(exchange, "CHUNK_ROWS", rows_per_chunk)
    docs = documents(spark, made_groups() + [None, "", "&&& !", "one", "One.", "two words", *made_groups()[:3]])
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.82 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_text.near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == group
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)


def groups_in_one_bucket(spark, monkeypatch, rows: list) -> dict:
    monkeypatch.setattr(near_text, "samples", lambda hashes, weights, starts: np.zeros((len(starts), near_text.BANDS * near_text.ROWS), np.uint64))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    return {r.doc_id: r.group_id for r in near_text.near_duplicates(docs).collect()}


@pytest.mark.parametrize("block", [2_000_000, 5000])
def test_copies_behind_others_in_their_bucket(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK_BYTES", block)
    a, b, c, d = ([f"{name}{i}" for i in range(100)] for name in "abcd")
    assert groups_in_one_bucket(spark, monkeypatch, [a + b, b + c, c + a, d, [*d[:99], "other"]]) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}

def test_groups_that_only_members_beside_the_centres_link(spark, monkeypatch):
    versions = [[f"word{i}" for i in range(300)]]
    for k in range(3):
        versions.append([f"new{i}" if 30 + 90 * k <= i < 55 + 90 * k else w for i, w in enumerate(versions[-1])])
    first, second, third, last = versions
    assert groups_in_one_bucket(spark, monkeypatch, [first, last, second, third]) == {0: 0, 1: 0, 2: 0, 3: 0}


def test_samples_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    shared, left, right = (rng.integers(0, 2**44, n, dtype=np.uint64) for n in (6000, 1000, 1000))
    a, b = np.concatenate([shared, left]), np.concatenate([shared, right])
    weight = lambda h: 1 + (h % np.uint64(5)).astype(float)
    blocks = np.arange(0, 6000, 60)
    agree = []
    for s in blocks:
        x, y = np.concatenate([a[s : s + 60], left[s // 60 * 10 : s // 60 * 10 + 10]]), np.concatenate([b[s : s + 60], right[s // 60 * 10 : s // 60 * 10 + 10]])
        agree.append((near_text.samples(x, weight(x), np.array([0])) == near_text.samples(y, weight(y), np.array([0]))).mean())
    assert abs(np.mean(agree) - 60 / 80) < 0.03


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark, texts()).withColumnRenamed("lang", "chunk").withColumnRenamed("source", "group_id")
    assert near_text.near_duplicates(docs).count() == docs.count()
    assert near_text.near_duplicates(docs.limit(0)).count() == 0
