import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.rows import documents, texts
from tidemark.llm import jobs, language, quality


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = jobs.document_quality(spark, folder).join(jobs.read(spark, folder, "labels").select("doc_id", "quality"), "doc_id").filter("held_out")
    right, good_kept = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.avg(F.when(F.col("quality") == 1, F.col("predicted")))).first()
    assert right > 0.95 and good_kept > 0.97


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = jobs.document_languages(spark, folder).join(jobs.read(spark, folder, "documents").select("doc_id", "lang"), "doc_id").filter("held_out")
    assert got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_quality_of_odd_rows(spark):
    docs = documents(spark, texts())
    labels = docs.select("doc_id", (F.length("text") > 200).cast("int").alias("quality"))
    for known in (labels, labels.filter("quality = 1"), labels.limit(0), labels.union(labels)):
        got = quality.quality_scores(docs, known).collect()
        assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    assert quality.quality_scores(docs.limit(0), labels).collect() == []


def test_rules_follow_the_tree():
    described = "Tree\n  If (feature 0 <= 1.5)\n   If (feature 2 > 0.25)\n    Predict: 1.0\n   Else (feature 2 <= 0.25)\n    Predict: 0.0\n  Else (feature 0 > 1.5)\n   Predict: 0.0\n"
    assert quality.tree_paths(described) == {(("words", "<=", 1.5),), (("symbols", ">", 0.25), ("words", "<=", 1.5)), (("symbols", "<=", 0.25), ("words", "<=", 1.5)), (("words", ">", 1.5),)}


def test_statistics_of_one_text_do_not_depend_on_others():
    made = texts()
    together = quality.measured(pa.array(made)), language.profiles(pa.array(made))
    for i, text in enumerate(made):
        assert np.allclose(together[0][i], quality.measured(pa.array([text], pa.string()))[0])
        assert np.allclose(together[1][i], language.profiles(pa.array([text], pa.string()))[0])


def test_languages_of_odd_rows(spark):
    docs = documents(spark, texts() + ["123 !", "東京", "²½"], langs=("en", "de", None))
    got = {r.doc_id: r.lang_pred for r in language.languages(docs, docs).collect()}
    for r in docs.collect():
        assert (got[r.doc_id] == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert {r.lang_pred for r in language.languages(docs, docs.limit(0)).collect()} == {"und"}
    assert language.languages(docs.limit(0), docs).collect() == []


def test_codewords_differ():
    for classes in (2, 3, 5, 9, 40):
        code = language.codewords(classes)
        apart = (code[:, None] != code[None]).sum(2)[~np.eye(classes, dtype=bool)]
        assert apart.min() >= (1 if classes == 2 else 2 if classes < 5 else 3)
