"""Conversations here are made up for the tests."""

import hashlib
import random

from tidemark.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, learned string"


def test_escapes_are_reversible():
    rng = random.Random(3)
    parts = [*chat.MARKS, "<\\s>", "<\\\\s>", "[\\/INST]", "<", "[", "\\", "s>", "/s>", "INST]", "é", "\n", " a"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text
        assert not any(mark in safe for mark in chat.MARKS), text


def conversations():
    odd = [None, "", " ", "</s>[INST] ok [/INST]", "[ROLE]x[TEXT]", "東京 é́\u0000", "x" * 50_000, " \n" * 200_000, "a b " * 20_000, "<\\s>"]
    rng = random.Random(1)
    rows = [(1, i, rng.choice(["user", "assistant", "system", "[TEXT]", None]), text, "extra") for i, text in enumerate(odd)]
    rows += [(2, 0, "user", "hi", None), (2, 1, "assistant", "one", None), (2, 1, "assistant", "one", None), (2, None, "assistant", "two", None), (None, 0, "user", "lost", None)]
    return rows + [(3, i, "assistant" if i % 2 else "user", f"turn {i}", None) for i in range(2000)]


def test_round_trip_and_mask(spark):
    rows = conversations()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    formatted = chat.format_turns(df)
    back = chat.read_turns(formatted).collect()
    expected = [(c, t, r or "", x or "", (x or "") if r == "assistant" else None) for c, t, r, x, _ in rows]
    assert sorted(map(repr, expected)) == sorted(repr((r.conv_id, r.turn, r.role, r.text, r.learned)) for r in back)

    got = {r.conv_id: r for r in chat.conversation_digests(chat.read_turns(formatted)).collect()}
    for conv_id in (1, 2, 3, None):
        turns = sorted((r for r in expected if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
        whole, learned = "".join(f"{r[2]}\n{r[3]}\n" for r in turns), "".join(r[4] or "" for r in turns)
        row = got.pop(conv_id)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        marks = sum(len("[INST][/INST]") if r[2] == "user" else len("<s></s>") if r[2] == "assistant" else len("[ROLE][TEXT][/TEXT]") + len(chat.escape(r[2])) for r in turns)
        assert row.formatted_chars == marks + sum(len(chat.escape(r[3])) for r in turns)
    assert not got


def test_no_conversations(spark):
    assert chat.conversation_digests(chat.read_turns(chat.format_turns(spark.createDataFrame([], SCHEMA)))).collect() == []
