import os

import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from tests.llm.rows import documents, texts
from tidemark.llm import token_counts as module


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_counts_equal_the_tokenizer(model, byte_pieces):
    vocabulary, counter = sentencepiece.SentencePieceProcessor(model_proto=model), module.TokenCounter(model)
    pieces = [(vocabulary.id_to_piece(i), vocabulary.get_score(i)) for i in range(vocabulary.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_pieces))
    counter.bytes = byte_pieces
    made = [t for t in texts() if t] + ["a  b   c ", " lead", "一\U0001f600\U0001f601x", "aaaaaaaaaaaaab", "The theory of everything, 1234!", "\n\n", "zzqxj" * 9]
    for text in made:
        assert counter.count(text) == len(tokenizer.encode(vocabulary.normalize(text)).tokens), text[:200]


def test_job(spark):
    docs = documents(spark, texts()).withColumnRenamed("lang", "n_tokens")
    got = {r.doc_id: r.n_tokens for r in module.token_counts(docs).collect()}
    assert len(got) == docs.count()
    assert all((got[r.doc_id] == 0) == (not r.text) for r in docs.collect())
    assert module.token_counts(docs.limit(0)).collect() == []
