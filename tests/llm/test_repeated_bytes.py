import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, texts
from tidemark.llm import exchange
from tidemark.llm.repeated_bytes import without_repeated_bytes
from tidemark.llm.suffixes import common_prefixes, suffix_array


def made_strings():
    rng = random.Random(3)
    yield from ([1], [5, 5, 5], [2, 1, 2, 1, 2], [9] * 40 + [3] + [9] * 41)
    for letters in (1, 2, 3, 200):
        for n in (2, 7, 60, 400):
            yield [rng.randint(2, 1 + letters) for _ in range(n)]
    passage = [rng.randint(2, 9) for _ in range(50)]
    yield passage + [1] + passage * 3 + [1] + passage[5:] + [1]


def test_suffix_array_and_common_prefixes():
    for s in made_strings():
        order = suffix_array(np.array(s))
        assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:])
        previous, shared = common_prefixes(np.array(s, np.uint16), order, 1)
        for i, (p, n) in enumerate(zip(previous, shared, strict=True)):
            want = 0
            while p >= 0 and max(i, p) + want < len(s) and s[i + want] == s[p + want] != 1:
                want += 1
            assert n == want, (s, i)


def brute_force(rows: dict, length: int) -> dict:
    rows = {i: (t or "").encode() for i, t in rows.items()}
    seen = Counter(t[i : i + length] for t in rows.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, t in rows.items():
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out[doc_id] = (len(t), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(t) if i not in gone))
    return out


@pytest.mark.parametrize(("length", "rows_per_chunk"), [(400, 1000), (60, 7), (3, 20)])
def test_equals_brute_force(spark, monkeypatch, length, rows_per_chunk):
    monkeypatch.setattr(exchange, "CHUNK_ROWS", rows_per_chunk)
    docs = documents(spark, texts())
    got = without_repeated_bytes(docs, length).collect()
    want = brute_force({r.doc_id: r.text for r in docs.collect()}, length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in got} == want
    assert sum(x[1] for x in want.values()) > 1000


def test_empty_table(spark):
    assert without_repeated_bytes(documents(spark, texts()).limit(0)).collect() == []
