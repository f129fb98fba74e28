"""Score text quality with a short list of weighted rules over text statistics."""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import ALPHANUMERIC, Words, pieces
from tidemark.session import materialize

#: Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 50_000

STATISTICS = ("words", "word_length", "symbols", "capitals", "digits", "distinct", "top_word", "repeats", "wordless", "exclaimed", "line_words", "short_words")
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'-" for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])


def measured(column) -> np.ndarray:
    """The statistics of each text of a column, a column each; all 0 for a text without words."""
    words = Words(column)
    n, counts = len(words.first) - 1, np.maximum(words.counts, 1)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.at])
    per_word = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.first])
    size = np.maximum(np.diff(words.at), 1)
    letters = np.maximum(per_text(_LETTER[words.data]), 1)
    text = np.repeat(np.arange(n), words.counts)
    hashes = words.hashes()
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])])) if len(h) else np.zeros(0, np.int64)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, t[new], np.diff(np.append(new, len(h))))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    plain = np.concatenate([[0], np.cumsum(ALPHANUMERIC[words.data])])
    length = words.end - words.start
    exclaimed = words.data[words.end - 1] == 33 if len(length) else np.zeros(0, bool)
    return np.stack([np.log1p(words.counts), per_word(length) / counts, per_text(_SYMBOL[words.data]) / size, per_text(_CAPITAL[words.data]) / letters,
                     per_text(_DIGIT[words.data]) / size, np.bincount(t[new], minlength=n) / counts, top / counts, per_word(same) / counts,
                     per_word(plain[words.end] == plain[words.start]) / counts, per_word(exclaimed) / counts,
                     np.log1p(words.counts / (1 + per_text(words.data == 10))), per_word(length <= 3) / counts], 1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of its whole ``text``."""
    def measure(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                values = measured(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(v) for v in values.T)], ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


Rule = tuple[tuple[str, str, float], ...]


def tree_paths(description: str) -> set[Rule]:
    """Every path from the root of a tree to an inner node or a leaf, as conditions on statistics."""
    paths, held = set(), []
    for depth, number, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description, re.M):
        while held and held[-1][0] >= len(depth):
            held.pop()
        held.append((len(depth), (STATISTICS[int(number)], sign, float(value))))
        paths.add(tuple(sorted(c for _, c in held)))
    return paths


def holds(rule: Rule) -> Column:
    """A rule as a Spark condition."""
    return reduce(Column.__and__, [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule])


def learned_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """An intercept and the weighted rules that tell ``label`` 1 from 0.

    The paths of shallow trees become rules; logistic regression with an L1
    penalty gives most of them no weight, and those are dropped.
    """
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=1).fit(assembled)
    rules = sorted(set().union(*(tree_paths(t.toDebugString) for t in forest.trees)))
    if not rules:
        share = labelled.agg(F.avg("label")).first()[0]
        return float(np.log((share + 1e-3) / (1 - share + 1e-3))), {}
    flags = labelled.select("label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    flags = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(flags).select("label", "features")
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(flags)
    return float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients, strict=True) if w}


def score_of(intercept: float, rules: dict[Rule, float]) -> Column:
    """The probability of label 1, as one Spark expression."""
    total = reduce(Column.__add__, [F.when(holds(r), w).otherwise(0.0) for r, w in rules.items()], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document from 0 to 1; higher means good quality is likelier.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; null is no
    label). The rules are learned from at most ``sample_rows`` labelled
    documents, chosen by a hash of their id. Labels serve only for that, so
    a document scores alike with and without one. A null, empty or wordless
    text has statistics of 0 and gets the score of such texts. With labels of
    one kind only, or none, all score the same.

    Returns ``doc_id`` and ``score``.
    """
    statistics = materialize(with_statistics(docs))
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label")).filter("label IN (0, 1)").dropDuplicates(["doc_id"])
    labelled = statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labelled = materialize(labelled)
    kinds = labelled.select("label").distinct().count()
    intercept, rules = learned_rules(labelled) if kinds == 2 else (float(labelled.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0] * 10 - 5), {})
    return statistics.select("doc_id", score_of(intercept, rules).alias("score"))
