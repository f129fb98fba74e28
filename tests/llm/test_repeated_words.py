import re

import pytest

from tests.llm.rows import documents, texts
from tidemark.llm import exchange
from tidemark.llm.repeated_words import without_repeated_words


def brute_force(rows: dict, window: int) -> dict:
    seen, out = set(), {}
    for doc_id in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[doc_id] or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("rows_per_chunk", [1000, 7])
def test_equals_brute_force(spark, monkeypatch, rows_per_chunk):
    monkeypatch.setattr(exchange, "CHUNK_ROWS", rows_per_chunk)
    monkeypatch.setattr(exchange, "CHUNK_ROWS", rows_per_chunk)
    docs = documents(spark, texts())
    got = without_repeated_words(docs, 20).collect()
    want = brute_force({r.doc_id: r.text for r in docs.collect()}, 20)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    assert sum(x[1] for x in want.values()) > 1000
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_empty_table_and_clashing_names(spark):
    docs = documents(spark, texts()).withColumnRenamed("lang", "chunk").withColumnRenamed("source", "kept")
    assert without_repeated_words(docs.limit(0)).collect() == []
    assert without_repeated_words(docs).count() == docs.count()
