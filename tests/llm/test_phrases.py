"""The texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import phrases as module


def brute_force(rows, min_count, longest, most):
    words, counts = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words["und" if lang is None else lang] += len(found)
            counts.update(("und" if lang is None else lang, tuple(found[i : i + k])) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    covered = {}
    for (lang, phrase), a in frequent.items():
        for k in range(2, len(phrase)):
            for i in range(len(phrase) - k + 1):
                key = lang, phrase[i : i + k]
                covered[key] = max(covered.get(key, 0), a)
    out = []
    for lang in words:
        rows = []
        for (own, phrase), a in frequent.items():
            if own != lang or 100 * covered.get((own, phrase), 0) >= 80 * a:
                continue
            parts = [(counts[own, phrase[:k]], counts[own, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            rows.append((score, a, " ".join(phrase), left, right))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i, phrase, a, left, right, words[lang], score) for i, (score, a, phrase, left, right) in enumerate(rows[:most], 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["New", "york", "city", "of", "the", "É", "é́", "東京", "a", "b c", "x\u0000", "ab"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", " ! "]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.choice([3, 12])]) + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de", None, "und", ""]), rng.choice([text(rng.randint(0, 60)), None, "", " ", "new york city"])) for _ in range(400)]
    rows += [("en", "a a a a a a a"), ("en", text(4000)), ("fr", None)] * 2
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(12)
    got = module.phrases(df, min_count=5, most=70)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 4, 70)


def test_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    pairs = np.concatenate([rng.integers(1, 900, 200_000) << 32 | rng.integers(1, 900, 200_000), rng.integers(1, 90_000, 50_000) << 32 | rng.integers(1, 90_000, 50_000)])
    pair, n = module.pair_counts(pairs)
    assert dict(zip(pair.tolist(), n.tolist(), strict=True)) == Counter(pairs.tolist())


def test_counts_beyond_64_bits(spark):
    word = ("en", 1, 4 * 10**18, "a", "a", [], [])
    words = spark.createDataFrame([word], "lang string, id long, a long, phrase string, last string, heads array<long>, rests array<long>")
    pair = spark.createDataFrame([("en", 1, 1, 1, 3 * 10**18, "a a", "a", [4 * 10**18], [4 * 10**18])],
                                 "lang string, id long, left long, right long, a long, phrase string, last string, heads array<long>, rests array<long>")
    sizes = spark.createDataFrame([("en", 5 * 10**18)], "lang string, n long")
    assert module._best([words, pair], sizes, 80, 10).first().score == 750_000


def test_no_documents(spark):
    assert module.phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
