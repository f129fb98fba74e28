"""Format conversations as tokens with a loss mask, and read them back.

Every turn is framed by two or three marks. A mark is one reserved id, so no
text can produce it; the string of a mark inside a text is escaped all the
same, so that the formatted text can be taken apart again without the ids:

    [INST]a user's text[/INST]<s>the assistant's answer</s>
    [ROLE]any other role[TEXT]its text[/TEXT]
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The marks, in the order of their ids, which follow those of the vocabulary.
MARKS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/TEXT]")
FRAMES = {"user": (0, 1), "assistant": (2, 3)}
ROLE, TEXT, END = 4, 5, 6

#: How the vocabulary's authors split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LOOSE = "|".join(re.escape(m[0]) + r"\\*" + re.escape(m[1:]) for m in MARKS)
#: The splitter gives up on very long white space, so that is encoded in parts.
_white_space = re.compile(r"(\s{2000})")
_plain, _escaped = re.compile(_LOOSE), re.compile(_LOOSE.replace(r"\\*", r"\\+"))

FORMATTED = "conv_id long, turn long, ids array<int>, learned array<boolean>"
TURNS = "conv_id long, turn long, role string, text string, learned string, n_chars long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put one backslash more after the first character of each mark, so that none is left."""
    return _plain.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Take that backslash away again."""
    return _escaped.sub(lambda m: m[0][0] + m[0][2:], text)


class Vocabulary:
    """A byte-level vocabulary with the marks behind its last id."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.first_mark = max(merges.values()) + 1
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={m: self.first_mark + i for i, m in enumerate(MARKS)})

    def text_ids(self, text: str) -> list[int]:
        return [i for part in _white_space.split(escape(text)) for i in self.encoding.encode_ordinary(part)]

    def text(self, ids: np.ndarray) -> str:
        return unescape(self.encoding.decode_bytes(ids.tolist()).decode())


def _vocabulary(df: DataFrame, path: str | None):
    """The vocabulary file, read once where the job is started and sent to all tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def format_turns(conversations: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """The token ids of every turn, and which of them the model is to learn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``turn``, ``ids`` and ``learned``. The
    sequence of a conversation is that of its rows by ``turn``; as each turn is
    encoded on its own, a conversation of any length is spread over all tasks.
    Learned are the answers of the assistant with the mark that ends them. A
    null role or text counts as empty. ``vocabulary_path`` names a file of
    byte-level ranks; it defaults to ``byte_bpe_multi_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    sent = _vocabulary(conversations, vocabulary_path)

    def encode(batches):
        vocabulary = Vocabulary(sent.value)
        for batch in batches:
            ids, sizes, begins, ends, at = [], [], [], [], 0
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                start, end = FRAMES.get(role, (ROLE, END))
                name = [] if role in FRAMES else [*vocabulary.text_ids(role), vocabulary.first_mark + TEXT]
                turn = [vocabulary.first_mark + start, *name, *vocabulary.text_ids(text), vocabulary.first_mark + end]
                if role == "assistant":
                    begins.append(at + 1)
                    ends.append(at + len(turn))
                ids.append(np.array(turn, np.int32))
                sizes.append(len(turn))
                at += len(turn)
            # A learned span opens at its first token and closes behind its last: the running sum is the mask.
            steps = np.zeros(at + 1, np.int8)
            steps[begins] += 1
            steps[ends] -= 1
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.ListArray.from_arrays(offsets, pa.array(flat)),
                                              pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(steps[:-1], dtype=np.int8) > 0))], ["conv_id", "turn", "ids", "learned"])

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, FORMATTED)


def read_turns(formatted: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Take formatted turns apart again, from nothing but their tokens and masks.

    Returns ``conv_id``, ``turn``, the ``role`` and ``text`` as they were,
    ``learned``, the text under the mask (null if nothing is), and ``n_chars``,
    the length of the turn as formatted text, marks and escapes included.
    """
    sent = _vocabulary(formatted, vocabulary_path)

    def decode(batches):
        vocabulary = Vocabulary(sent.value)
        names = {vocabulary.first_mark + frame[0]: role for role, frame in FRAMES.items()}
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                ids, mask = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "learned"))
                role, begin = names.get(int(ids[0])), 1
                if role is None:
                    begin = int(np.flatnonzero(ids == vocabulary.first_mark + TEXT)[0]) + 1
                    role = vocabulary.text(ids[1 : begin - 1])
                learned = vocabulary.text(ids[mask & (ids < vocabulary.first_mark)]) if mask.any() else None
                rows.append((role, vocabulary.text(ids[begin:-1]), learned, len(vocabulary.encoding.decode_bytes(ids.tolist()).decode())))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.string(), pa.string(), pa.string(), pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns], ["conv_id", "turn", "role", "text", "learned", "n_chars"])

    return formatted.mapInArrow(decode, TURNS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with the SHA-256 of its turns and of its learned text.

    Takes what ``read_turns`` returns. Turns count in the order of ``turn``,
    those without a number first; of equal numbers, by role, then text. Rows
    without a ``conv_id`` are one conversation. A task sees a conversation as a
    sorted stream and keeps only its running digests.
    """
    def digest(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, role, text, learned, n_chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "learned", "n_chars")), strict=True):
                if current is None or current[0] != conv_id:
                    if current:
                        done.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned or "")
                current[4].update((learned or "").encode())
                current[5] += n_chars
            yield _digest_rows(done)
        yield _digest_rows([current] if current else [])

    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text")]
    return turns.repartition("conv_id").sortWithinPartitions(*[c.asc_nulls_first() for c in order]).mapInArrow(digest, DIGESTS)


def _digest_rows(done: list) -> pa.RecordBatch:
    rows = [(c, n, turns.hexdigest(), chars, learned.hexdigest(), formatted) for c, n, turns, chars, learned, formatted in done]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], [x.split()[0] for x in DIGESTS.split(", ")])
