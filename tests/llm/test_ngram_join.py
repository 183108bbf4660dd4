"""Near-duplicate groups against a brute-force version on small texts made up for the test."""

import random
import re

import pytest

from shufflelens.llm.ngram_join import near_duplicate_groups


def brute_force(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and part[i] != part[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    return sorted((rows[i][0], len(s), min(r[0] for r, p in zip(rows, part, strict=True) if p == part[i]))
                  for i, s in enumerate(sets))


def sample_rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abCdé") for _ in range(rng.randint(1, 4)))
    rows = [None, "", " \n ", "One two", "one\ttwo", "one two three", "a b c d e", "A b c d e", "x " * 50, "x " * 60]
    common = " ".join(word() for _ in range(12))
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 80))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy) + (" " + common if rng.random() < 0.5 else ""))
    rng.shuffle(rows)
    return list(enumerate(rows, 5))


@pytest.mark.parametrize("members", [1024, 3])
def test_matches_brute_force(spark, members):
    rows = sample_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long")
    assert sorted(map(tuple, near_duplicate_groups(docs, members=members).collect())) == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (1, "q"), (None, "q"), (None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in got) == [
        ("1", 1, "1"), ("2", 2, "2"), ("2", 2, "2"), ("None", 0, "None"), ("None", 1, "1")]
