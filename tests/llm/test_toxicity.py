"""Toxicity scores on held-out texts; the texts and the insults in them are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from shufflelens.llm.fuzzy_lexicon import Entry, build_automaton, find_entries, match_words
from shufflelens.llm.toxicity import _features, score_texts, train, train_on_tables


def distance(a, b):
    """Edit distance in which two swapped neighbours are one mistake."""
    earlier, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        earlier, before, row = row if i == 1 else before, row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                row[j] = min(row[j], earlier[j - 2] + 1)
    return row[-1]


def test_automaton_matches_edit_distance():
    rng = random.Random(11)
    entries = [Entry(w, False) for w in ("abcab", "abcde", "bacde", "ccbaab", "eda")]
    automaton = build_automaton(entries)
    words = ["", "é", "x" * 5000] + ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 7))) for _ in range(5000)]
    for word, found in zip(words, match_words(automaton, words), strict=True):
        exact = any(word == e.letters for e in entries)
        near = any(distance(word[1:], e.letters[1:]) <= 1 and word[:1] == e.letters[0] for e in entries if len(e.letters) > 4)
        assert (found > 0, bool(found) and (found - 1) % 2 == 0) == (exact or near, exact), word


def test_stems_and_stand_ins():
    automaton = build_automaton([Entry("grum", True), Entry("blorf", False)])
    assert [int(x > 0) for x in match_words(automaton, ["grumish", "\"grum", "agrum", "bl0rf,", "bl*rf", "blo-rf", "blorfs"])] == [
        1, 1, 0, 1, 1, 0, 1]


def test_entries_after_a_break_inside_a_word():
    automaton = build_automaton([Entry("blorf", False), Entry("grum", False)])
    words = ["you...blorf", "you/bl0rf", "so-grum", "blorf/grum,blorf", "you!grum", "grum!", "bl0rf2", "blorf", "", "...", "a1b"]
    held, results = find_entries(automaton, words)
    assert held.tolist() == [1, 1, 1, 3, 1, 1, 0, 1, 0, 0, 0]
    assert results.tolist() == [1, 2, 3, 1, 3, 1, 3, 3, 1]


def test_held_out_texts(spark):
    rng = random.Random(12)

    def text(toxic):
        words = ["".join(rng.choice("rstlnaeio") for _ in range(rng.randint(2, 8))) for _ in range(60)]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(["blorfnik", "grumpfel", "snorvak"]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), "x") for i in range(1000)]
    model = train(spark.createDataFrame(rows[:700], "doc_id long, text string, toxic int, lang string"))
    new = spark.createDataFrame([*rows[700:], (5000, None, 0, "x"), (5001, "", 0, "x")], "doc_id long, text string, toxic int, score string")
    assert all((r.score >= 0.3) == bool(r.toxic) for r in score_texts(new, model).collect())


def test_misspelled_terms(spark):
    rng = random.Random(13)

    def text(terms):
        words = ["".join(rng.choice("rstlnaeio") for _ in range(rng.randint(2, 8))) for _ in range(60)]
        for term in terms:
            words.insert(rng.randrange(60), term)
        return " ".join(words)

    terms = ["blorf", "grumpfel", "snorvak"]
    rows = [(i, text(rng.choices(terms, k=3) if i % 5 == 0 else []), int(i % 5 == 0)) for i in range(700)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    wrong = ["bl0rf", "bolrf", "bloorf", "grmupfel", "grumpfe", "snorvaak", "sn*rvak"]
    assert all(match_words(model.automaton, wrong)) and all(match_words(model.automaton, ["grumpfelish", "snorvaks"]) % 2)
    new = [(i, text(rng.choices(wrong, k=3))) for i in range(50)]
    assert all(r.score >= 0.3 for r in score_texts(spark.createDataFrame(new, "doc_id long, text string"), model).collect())


def test_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert all(0 <= r.score < 0.3 for r in score_texts(docs, train(empty)).collect())


def test_insults_inside_longer_quotations():
    automaton = build_automaton([Entry("blorf", False)])
    texts = ['he said "you are a blorf, really" and left', "you are a blorf", 'a "fine" day, you blorf', 'the word "blorf" is rude', 'said "you blorf',
             'then" comes', '"you', 'blorf" yes', '«a blorf» and a blorf']
    quoted = [round(float(np.expm1(row[2]))) for row in _features(pa.array(texts), automaton)]
    assert quoted == [1, 0, 0, 1, 0, 0, 0, 0, 1]


def test_every_labelled_text_counts(spark, workdir):
    docs = spark.range(80_000).selectExpr("id doc_id", "cast(id % 2 as int) toxic", """concat('some words ', if(id % 2 = 1, 'grumpfel', 'fine'),
        if(id % 1500 = 1, ' snorvak', '')) text""")
    docs.select("doc_id", "text").write.parquet(f"{workdir}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{workdir}/labels.parquet")
    assert {e.letters[:4] for e in train_on_tables(spark, workdir).entries} == {"grum", "snor"}
