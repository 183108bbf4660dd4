"""Quality counts against a plain count over small texts made up for the test."""

import random
import re
from collections import Counter

from shufflelens.llm.quality_rules import apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    covered = {j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_ones(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "é", "a#b", "\U0001f600x", "of", "|", "row", " "])
    texts = ["", " \n\t", "one", "x " * 7, "x " * 8, "x " * 9, "a\n\na\n \n \na", "\x0bq\x1cq\r\n"]
    for _ in range(60):
        parts = ["".join(rng.choice(" \n\t ") + word() for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 5))]
        texts.append("".join(rng.choice(parts) for _ in range(rng.randint(1, 9))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r, plain = rows[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain, text
        assert r.base_failed == (plain[0] < 20 or 100 * plain[4] > 30 * plain[0])
        assert not (r.base_failed and r.kept)


def test_null_text_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert apply_rules(spark.createDataFrame([], schema)).collect() == []
    rows = apply_rules(spark.createDataFrame([(None, None), (1, None)], schema)).collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in rows] == [(0, True, False)] * 2


def test_keeps_prose_and_drops_junk(spark):
    """Both texts are made up for the test."""
    rng = random.Random(1)
    prose = " ".join(rng.choice(["the", "river", "and", "a", "stone", "runs", "of", "old", "towns", "near"]) for _ in range(90))
    junk = " | ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, prose), (2, junk)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in apply_rules(docs).collect()} == {1: True, 2: False}
