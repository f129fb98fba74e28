"""Count the tokens of documents under a unigram vocabulary, without listing them."""

from __future__ import annotations

import math
import os
import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Word counts that a task remembers.
REMEMBERED = 1_000_000


class TokenCounter(dict):
    """Maps a word to its number of pieces in the best segmentation.

    The best one has the highest sum of scores. Of equal ones, that whose last
    piece starts first wins, at every place of the text; a character that no
    piece covers alone costs 10 more than the worst piece, and counts as its
    bytes if the vocabulary has byte pieces, else a run of such is one piece.
    These are the rules by which unigram tokenizers choose.
    """

    def __init__(self, model: bytes):
        super().__init__()
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        used = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in ids if not vocabulary.is_unused(i)}
        self.unknown = min(vocabulary.get_score(i) for i in ids) - 10
        self.bytes = any(vocabulary.is_byte(i) for i in range(vocabulary.get_piece_size()))
        self.matches = ahocorasick.Automaton()
        for piece, score in used.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        # Where no piece goes on over the start of a word, words can be counted one by one.
        by_word = not any(SPACE in piece.lstrip(SPACE) for piece in used)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if by_word else "(?s:.+)").findall
        self.normalized = vocabulary.normalize

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = len(word)
        best, count, single = [0.0] + [-math.inf] * n, [0] * (n + 1), 0
        for last, (length, score) in self.matches.iter(word):  # at each place, the longest piece first
            start, end = last + 1 - length, last + 1
            if best[start] + score > best[end]:
                best[end], count[end] = best[start] + score, count[start] + 1
            if length == 1:
                single += 1
        if single < n:
            count = self._with_unknown(word)
        if n <= 100:
            self[word] = count[-1]
        return count[-1]

    def _with_unknown(self, word: str) -> list[int]:
        """The counts up to each place of a word with characters that no piece covers alone."""
        best, count, covered = [0.0] + [None] * len(word), [0] * (len(word) + 1), [False] * (len(word) + 1)
        ending = [[] for _ in range(len(word) + 1)]
        for last, (length, score) in self.matches.iter(word):
            ending[last + 1].append((length, score))
        for end in range(1, len(word) + 1):
            pieces = sorted(ending[end], reverse=True)
            unknown = not pieces or pieces[-1][0] > 1
            for length, score in [*pieces, (1, self.unknown)] if unknown else pieces:
                start = end - length
                if best[end] is None or best[start] + score > best[end]:
                    alone = unknown and length == 1
                    own = (len(word[start:end].encode()) if self.bytes else int(not covered[start])) if alone else 1
                    best[end], count[end], covered[end] = best[start] + score, count[start] + own, alone
        return count

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.words(self.normalized(text)))) if text else 0


def token_counts(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text.

    ``model_path`` names a sentencepiece model, whose pieces and scores are
    taken as a unigram vocabulary; it defaults to ``piece_bpe_32k.model`` in
    the folder that ``TOKENIZER_DIR`` names. It is read once, where the job is
    started. A null or empty text has no tokens.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        counter = TokenCounter(sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([counter.count(t.as_py()) for t in batch.column("text")], pa.int64())], ["doc_id", "n_tokens"])

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(count, "doc_id long, n_tokens long")
