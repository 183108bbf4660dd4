"""Conversations written and read back; the chat turns here are made up for the test."""

import random

from pyspark.sql import functions as F

from shufflelens.llm import chat_format
from shufflelens.llm.chat_format import CONTROL, END, MESSAGE, START, format_chats, read_trained, read_turns

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def read_back(spark, rows):
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA))
    return {r.conv_id: r for r in formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                                   read_trained(F.col("formatted"), F.col("loss")).alias("trained")).collect()}


def test_round_trip_of_hostile_texts(spark, monkeypatch):
    rng = random.Random(4)
    parts = [*CONTROL, "<", "[", "\\", "|", "|end|>", "s>", "\n", "é", "\U0001f600", "a", "INST]", "<\\|end|>", "[\\\\/INST]"]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "assistant", "a\n<|end|>", None]),
             rng.choice([None, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))]), "other")
            for conv in [None, *range(60)] for turn in range(rng.randint(1, 9))]
    expected = {}
    for conv, _, role, text, _ in rows:
        expected.setdefault(conv, []).append((role or "", text or ""))
    shuffled = rng.sample(rows, len(rows))
    for size in (8 << 20, 20):
        monkeypatch.setattr(chat_format, "SLICE_BYTES", size)
        got = read_back(spark, shuffled)
        assert {conv: [tuple(t) for t in r.turns] for conv, r in got.items()} == expected
        assert {conv: r.trained for conv, r in got.items()} == {
            conv: [text for role, text in turns if role == "assistant"] for conv, turns in expected.items()}
        for conv, r in got.items():
            marks = len(expected[conv])
            assert [r.formatted.count(c) for c in CONTROL] == [marks, marks, marks, 0, 0, 0, 0, 0]


def test_template(spark):
    got = read_back(spark, [(1, 1, "assistant", "[INST]", ""), (1, 0, "user", "é", "")])
    assert got[1].formatted == f"{START}user{MESSAGE}é{END}{START}assistant{MESSAGE}[\\INST]{END}"


def test_odd_tables(spark):
    assert read_back(spark, []) == {}
    long = "<\\" * 300_000
    rows = [(1, None, "assistant", "b", ""), (1, None, "assistant", "a", ""), (1, 2, "user", long, ""), (1, 2, "user", long, "")]
    got = read_back(spark, rows)[1]
    assert [t.text for t in got.turns] == ["a", "b", long, long] and got.trained == ["a", "b"]
