"""Tell the language of a text with error-correcting output codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import LOWER_CASE, pieces, text_bytes

#: Documents of each language that the classifiers learn from, at most.
SAMPLE_ROWS = 800
FEATURES = 2048

_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_FOLDED = np.where(_ASCII_LETTER | (np.arange(256) >= 128), LOWER_CASE, 32).astype(np.uint32)


def profiles(column) -> np.ndarray:
    """How often each hashed run of two and three bytes occurs in a text: square roots of shares.

    Letters count in lower case; all other ASCII characters count as blanks.
    """
    data, at = text_bytes(column)
    n, folded = len(at) - 1, _FOLDED[data]
    text = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(at))
    counts = np.zeros(n * FEATURES + 1)
    for size in (2, 3):
        if len(folded) < size:
            continue
        gram = sum(folded[i : len(folded) - size + 1 + i] << np.uint32(8 * i) for i in range(size)) + np.uint32(size << 24)
        place = ((gram * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64) + text[: len(gram)]
        for back in range(1, size):  # runs that would go on in the next text
            crossing = at[1:] - back
            place[crossing[(crossing >= 0) & (crossing < len(place))]] = n * FEATURES
        counts += np.bincount(place, minlength=len(counts))
    counts = counts[:-1].reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class: every way to split a few classes in two,
    or, for many, the random code whose closest rows are farthest apart."""
    if classes <= 5:
        bits = [[1] + [1 if k >> c & 1 else -1 for c in range(classes - 1)] for k in range(2 ** (classes - 1) - 1)]
        return np.array(bits, np.float32).reshape(-1, classes).T
    rng, length = np.random.Generator(np.random.PCG64(classes)), int(10 * np.log2(classes))
    codes = [rng.choice(np.array([-1, 1], np.float32), (classes, length)) for _ in range(200)]
    return min(codes, key=lambda c: (c @ c.T - 2 * length * np.eye(classes)).max())


def fitted(x: np.ndarray, code: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """One logistic classifier for each bit, all fitted together by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = ahead = np.zeros((x.shape[1], code.shape[1]), np.float32)
    for step in range(steps):
        slope = -code / (1 + np.exp(code * (x @ ahead)))
        new = ahead - 2.0 * (x.T @ slope / len(x) + decay * ahead)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def decoded(x: np.ndarray, weights: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The share of belief in each class: those whose codeword costs the least loss get most."""
    margins = x @ weights[:-1] + weights[-1]
    cost = np.stack([np.logaddexp(0, -margins * word).sum(1) for word in code], 1)
    belief = np.exp(cost.min(1, keepdims=True) - cost)
    return belief / belief.sum(1, keepdims=True)


def _has_letter(column) -> np.ndarray:
    data, at = text_bytes(column)
    found = np.diff(np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[at]) > 0
    for i in np.flatnonzero(~found & (np.diff(at) > 0)):
        found[i] = any(map(str.isalpha, column[int(i)].as_py()))
    return found


def languages(docs: DataFrame, labelled: DataFrame, ambiguous_below: float = 0.7, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Predict the language of every ``text``.

    Learns from the ``text`` and ``lang`` of at most ``sample_rows`` documents
    of each language in ``labelled``, chosen by a hash of their id; rows
    without either are left out. Every bit of a language's codeword has its own
    classifier over byte runs, and the language whose word fits all of them
    best is chosen, so single wrong bits do no harm.

    Returns ``doc_id, lang_pred, score, ambiguous``: the score is the share of
    belief in the language, and below ``ambiguous_below`` it is flagged. A null
    text, one without a letter, or any text if there is nothing to learn from,
    is ``und`` with score 0.
    """
    def profiled(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array([p.tobytes() for p in profiles(piece.column("text"))], pa.binary())], ["lang", "profile"])

    order = Window.partitionBy("lang").orderBy("pick", "doc_id")
    chosen = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("pick"))
    chosen = chosen.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample_rows).select("doc_id")
    sample = labelled.select("doc_id", "text", F.col("lang").cast("string")).filter("lang IS NOT NULL").join(chosen, "doc_id").select("text", "lang")
    rows = sorted(tuple(r) for r in sample.mapInArrow(profiled, "lang string, profile binary").collect())
    names = sorted({r[0] for r in rows})
    code = codewords(len(names)) if len(names) > 1 else np.ones((len(names), 1), np.float32)
    if rows:
        x = np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(len(rows), FEATURES)
        model = fitted(x, code[np.searchsorted(names, [r[0] for r in rows])])

    def predict(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                text = piece.column("text")
                known = _has_letter(text) & bool(names)
                belief = decoded(profiles(text), model, code) if names else np.zeros((piece.num_rows, 1))
                score = np.where(known, belief.max(1), 0.0)
                best = [names[i] if k else "und" for i, k in zip(belief.argmax(1), known, strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(best, pa.string()), pa.array(score.astype(float)), pa.array(score < ambiguous_below)],
                                                 ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
