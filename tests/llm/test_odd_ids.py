"""Repeated rows, repeated and missing ids, and columns named like those the operators use. All text is made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, texts
from tidemark.llm import benchmark_overlap, jobs, near_vectors

CLASHING = ("copies", "taken", "kept", "carried", "chunk", "key", "group_id", "score", "size", "id", "content", "refers_to")


def odd(table):
    """The rows, some of them twice, some under the id of another, some without an id."""
    key, rest = table.columns[0], table.columns[1:]
    last = table.agg(F.max(key)).first()[0]
    some = table.filter(F.col(key) % 5 == 0)
    others = some.select(F.lit(last).alias(key), *rest), some.select(F.lit(None).cast("long").alias(key), *rest)
    table = table.union(some).union(others[0]).union(others[1])
    return table.withColumns({c: F.lit("x") for c in CLASHING if c not in table.columns})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base, docs = str(tmp_path_factory.mktemp("odd-ids")), documents(spark, texts())
    vectors = docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.col("doc_id") % 7).alias("embedding"), F.lit(1).alias("label"))
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.repeat("text", 9).alias("html"))
    labels = docs.select("doc_id", (F.length("text") > 200).cast("int").alias("quality"))
    items = docs.filter("doc_id % 9 = 0").select(F.col("doc_id").alias("item_id"), "text")
    for name, table in {"documents": docs, "embeddings": vectors, "pages": pages, "labels": labels, "benchmark": items}.items():
        odd(table).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job, table", [
    (jobs.near_duplicate_documents, "documents"), (jobs.benchmark_hits, "documents"), (jobs.document_quality, "documents"), (jobs.page_archives, "pages"),
    (jobs.near_duplicate_vectors, "embeddings"), (jobs.source_mix, "documents"), (jobs.document_languages, "documents"), (jobs.repeated_bytes, "documents"),
    (jobs.document_tokens, "documents"), (jobs.repeated_words, "documents")])
def test_one_result_per_row(spark, folder, job, table):
    given = jobs.read(spark, folder, table)
    key = given.columns[0]
    got = job(spark, folder)
    assert sorted((r[0] is None, r[0] or 0) for r in got.select(key).collect()) == sorted((r[0] is None, r[0] or 0) for r in given.select(key).collect())


def test_benchmark_hits_do_not_depend_on_the_number_of_passes(spark, folder, monkeypatch):
    docs, items = jobs.read(spark, folder, "documents"), jobs.read(spark, folder, "benchmark")
    found = lambda: sorted(repr((r.doc_id, r.n_words, r.hit_words, r.item_ids)) for r in benchmark_overlap.benchmark_overlap(docs, items).collect())
    once = found()
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", 2000)
    assert found() == once


def test_unusable_rows_of_a_repeated_id_link_with_nothing(spark):
    close, nan = [1.0, 0.01], float("nan")
    rows = [(1, [1.0, 0.0], "a"), (1, None, "a"), (1, [], "a"), (1, close, None), (2, close, "a"), (2, close, None), (2, [0.0, 0.0], "a"), (2, [nan, 1.0], "a"), (3, close, "b"), (3, None, None), (4, close, None)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)}


def test_revisits_follow_the_payload(spark, folder):
    by_digest = {}
    for r in jobs.page_archives(spark, folder).filter("payload_bytes >= 1000").collect():
        by_digest.setdefault(r.payload_digest, []).append(r)
    for rows in by_digest.values():
        last = max((r.page_id for r in rows if r.page_id is not None), default=None)
        assert all(r.refers_to == (None if r.page_id in (None, last) else last) for r in rows)


def test_stages_take_odd_ids(spark, folder):
    docs = jobs.read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert len(out.columns) == len(set(out.columns)) and set(docs.columns) <= set(out.columns)
        assert name == "mix" or out.columns == docs.columns
        assert out.count() <= docs.count()
