import numpy as np
import pyarrow as pa

from tidemark.llm import near_vectors as module


def made_vectors():
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 2, 3, 60, 1, 1):
        centre = rng.standard_normal(32)
        for _ in range(size):
            rows.append([float(x) for x in np.float32(centre * rng.uniform(0.1, 9) + rng.standard_normal(32) * 0.02 * rng.integers(0, 2))])
    rows = [(r, label) for r in rows for label in (1, 2)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, rows[4][0][:5], rows[4][0][:5]]
    return [(int(i) * 7, r, label) for i, (r, label) in zip(rng.permutation(len(rows) + len(odd) + 3), rows + [(x, 1) for x in odd] + [(rows[4][0], None)] * 3)]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_vectors()
    usable = lambda v: bool(v) and None not in v and np.isfinite(v).all() and np.any(v)
    links = {i: set() for i, _, _ in rows}
    for i, v, a in rows:
        for j, w, b in rows:
            if i != j and a == b and a is not None and usable(v) and usable(w) and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                    links[i].add(j)
    lowest = {i: i for i in links}
    for _ in links:
        lowest = {i: min([lowest[i], *(lowest[j] for j in links[i])]) for i in links}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for block in (2000, 25):
        monkeypatch.setattr(module, "BLOCK", block)
        got = module.near_vectors(frame).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (len(links[i]), lowest[i], lowest[i] == i) for i in links}


def test_finds_links_in_a_large_crowded_label(spark):
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    others = unit(np.sqrt(0.7) * unit(rng.standard_normal((1, 96))) + np.sqrt(0.3) * unit(rng.standard_normal((20_000, 96))))
    asked = unit(others[:1000] + 0.19 * unit(rng.standard_normal((1000, 96))))
    every = np.concatenate([asked, others])
    links = (asked @ every.T >= 0.98).sum(1) - 1
    table = pa.table({"vec_id": np.arange(len(every)), "embedding": pa.array(list(every), pa.list_(pa.float64())), "label": np.ones(len(every), np.int32)})
    got = {r.vec_id: r.n_links for r in module.near_vectors(spark.createDataFrame(table)).filter("vec_id < 1000").collect()}
    found = sum(min(got[i], n) for i, n in enumerate(links))
    assert links.sum() > 900
    assert found >= 0.995 * links.sum()


def test_empty_table(spark):
    assert module.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
