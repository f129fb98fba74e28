import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_columns_and_take_effect(spark, sf_small):
    docs = corpus_pipeline.read(spark, sf_small, "documents")
    before = docs.count()
    result = corpus_pipeline.run(spark, sf_small)
    assert set(docs.columns) <= set(result.columns)
    assert 0 < result.count() < before
    assert result.select("doc_id").distinct().count() == result.count()
    left = corpus_pipeline.without_benchmark_text(result, corpus_pipeline.read(spark, sf_small, "benchmark"))
    assert left.count() == result.count()


def test_repeated_passage_of_little_over_fifty_words_is_cut(spark, sf_small):
    passage = " ".join(f"word{i}" for i in range(10, 62))
    docs = documents(spark, [f"{name} begins {passage} and {name} ends" for name in ("one", "two", "three")])
    left = corpus_pipeline.no_repeated_passages(spark, docs, sf_small).collect()
    assert len(left) == 3
    assert not any("word30" in r.text for r in left)


def test_passages_are_cut_without_a_length_column(spark, sf_small):
    passage = " ".join(f"word{i}" for i in range(10, 90))
    docs = documents(spark, [f"one {passage}", f"two {passage}"]).select("doc_id", "text")
    left = corpus_pipeline.no_repeated_passages(spark, docs, sf_small)
    assert left.columns == ["doc_id", "text"]
    assert sorted(r.text.strip() for r in left.collect()) == ["one", "two"]
