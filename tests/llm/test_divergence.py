"""The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from tidemark.llm import divergence as module

SCHEMA = "lang string, source string, text string, term string"


def brute_force(rows, min_docs, most):
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        docs[lang].update(set(found))
        uses[lang, source].update(found)
    out = []
    for lang in {lang for lang, _ in uses}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for own, s in uses if own == lang]
        whole = sum((uses[lang, s] for s in sources), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        q, p = share(whole), {s: share(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(f(p[s][t], q[t]), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, most)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:limit], 1)]
    return sorted(out)


def documents(sources):
    rng = random.Random(4)
    vocabulary = ["The", "then", "thence", "of", "often", "É", "été", "東京", "東京都の長い言葉です", "a", "x1y", "Zz-top", "q" * 50, "q" * 49 + "r", "rare" + "s" * 200]
    vocabulary += ["".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(120)]
    rows = []
    for _ in range(500):
        source = rng.choice(sources)
        words = vocabulary[: 40 + 5 * (len(source or "") % 9)]
        rows.append((rng.choice(["en", "en", "de", None]), source, rng.choice([" ", "\n"]).join(rng.choice(words) for _ in range(rng.randint(0, 40)))))
    return [*rows, ("xx", "a", None), ("xx", "b", "only once"), ("xx", None, ""), ("yy", "a", "!!")] + rows[:5]


def test_equals_brute_force(spark):
    rows = documents(["a", "bb", "ccc", None, "", "é"])
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(7)
    got = module.source_divergence(df)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 10)


def test_more_sources_than_a_block_holds(spark):
    rows = documents([f"s{i}" for i in range(module.BLOCK + 7)])
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, module.source_divergence(df, 3, 2).collect())) == brute_force(rows, 3, 2)


def test_no_documents(spark):
    assert module.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stored_chunks_are_much_smaller_than_plain_numbers(spark):
    texts = [("en", "a", " ".join("word" + chr(97 + (i + j) % 26) for j in range(20))) for i in range(3000)]
    rows = spark.createDataFrame(texts, "lang string, source string, text string").coalesce(1)
    chunks = rows.mapInArrow(module._encoded, module.CHUNKS)
    stored = chunks.selectExpr("sum(length(of) + length(doc) + length(term) + length(n))").first()[0]
    assert stored < 3000 * 20 * 12 / 4
