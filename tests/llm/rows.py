"""Small documents that the tests build, odd rows among them. All text is made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(seed: int = 5, n: int = 60) -> list:
    """Random texts that share passages, with nulls, empty, repetitive, long and non-ASCII ones."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta", "é́té", "zeta-9", "eta", "theta.", "10", "東京", "ab", "ba"]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(k))
    shared = [text(40), text(90), text(25)]
    odd = [None, "", " \n ", "one", "one ", "x " * 300, "ab " * 70, "é" * 900, text(3000)]
    out = odd + [rng.choice(["", text(rng.randint(1, 60))]) + rng.choice([*shared, ""]) + text(rng.randint(0, 60)) for _ in range(n)]
    return out + out[:12] + [shared[0], shared[1]]


def documents(spark, rows: list, langs=("en", None), sources=("s1", "s2", None)):
    ids = list(range(len(rows)))
    random.Random(1).shuffle(ids)
    return spark.createDataFrame([(i, t, langs[i % len(langs)], sources[i % len(sources)], None) for i, t in zip(ids, rows, strict=True)], SCHEMA)
