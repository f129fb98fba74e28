import re

import pytest

from tests.llm.rows import documents, texts
from tidemark.llm import benchmark_overlap as module

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: dict, items: list, window: int) -> dict:
    out = {}
    for doc_id, text in docs.items():
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(window, len(own))
            wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if own else 0):
                if tuple(words[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = (len(words), sorted(hit), sorted(found))
    return out


@pytest.mark.parametrize("block", [1 << 25, 400])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_BYTES", block)
    rows = texts()
    docs = documents(spark, rows)
    passage = words_of(rows[12])
    items = [(1, rows[12]), (2, " ".join(passage[3:30]).upper()), (3, "Beta delta"), (4, None), (5, ""), (6, "ab"), (10, rows[20]), (10, rows[20]), (11, "no such words")]
    got = module.benchmark_overlap(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    want = brute_force({r.doc_id: r.text for r in docs.collect()}, items, 10)
    assert {r.doc_id: (r.n_words, list(r.hit_words), list(r.item_ids)) for r in got} == want
    by_item = {str(i): words_of(t) for i, t in items}
    text = {r.doc_id: words_of(r.text) for r in docs.collect()}
    for r in got:
        for m in r.matches:
            assert text[r.doc_id][m.start : m.start + m.words] == by_item[m.item_id][m.item_start : m.item_start + m.words]
    assert max(m.words for r in got for m in r.matches) > 20


def test_empty_tables(spark):
    docs, items = documents(spark, texts()), spark.createDataFrame([(1, "one two")], "item_id int, text string")
    assert module.benchmark_overlap(docs.limit(0), items).count() == 0
    assert module.benchmark_overlap(docs, items.limit(0)).filter("size(hit_words) > 0").count() == 0
    assert module.without_benchmark_text(docs, items.limit(0)).count() == docs.count()
