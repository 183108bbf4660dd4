"""Secret spans against plain regular expressions; all credentials here are made up for the test."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shufflelens.llm.secret_scan import find_secrets, peak_entropy

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_known_formats(spark):
    rng = random.Random(4)
    parts = ["password", "Token", "api_key", "APIKEY", '"', " ", "  ", ":", "=", "é", "\U0001f511", "abcdefgh", "x.y/z+1=",
             "AKIA", "AKIAQWERTYUIOP12", "0a1b2c3d" * 4, "0a1b2c3d" * 3, "z", "\n"]
    texts = ["", "token=abc", "password=token: abcdefghij", "AKIAAKIAAKIA1234", "a" * 31, "a" * 32]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, known int")
    rows = {r.doc_id: [tuple(s) for s in r.known] for r in find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == plain_spans(text), text


def test_peak_entropy(spark):
    rng = random.Random(5)
    strings = ["a" * 20, "ab" * 15] + ["".join(rng.choice("abcdef0123") for _ in range(rng.randint(20, 60))) for _ in range(20)]

    def bits(part):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(part).values())

    got = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "i long, s string").select(
        "i", peak_entropy(F.col("s")).alias("h")).collect()
    for i, h in got:
        s = strings[i]
        assert abs(h - max(bits(s[k:k + 20]) for k in range(len(s) - 19))) < 1e-9


def test_random_strings_and_odd_rows(spark):
    key = "q7Zp1XvB93kLmT0sWd8R"
    texts = [f"use {key} now", "see 0f8fad5b-d9cb-469f-a165-70867728950e", "a-long-hyphenated-word-in-prose", None,
             f"token = {key}", "4" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (len(r.known), [(s.start, s.end) for s in r.random]) for r in find_secrets(docs).collect()}
    assert rows == {0: (0, [(4, 24)]), 1: (0, []), 2: (0, []), 3: (0, []), 4: (1, []), 5: (0, [])}
    assert find_secrets(docs.limit(0)).collect() == []


def test_random_strings_of_every_alphabet_are_found(spark):
    rng = random.Random(6)
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = [digits, digits + "abcdef", lower + digits, lower + upper, lower + upper + digits, lower + upper + digits + "+/"]
    rows = [(a, n, "".join(rng.choice(alphabets[a]) for _ in range(n))) for a in range(len(alphabets)) for n in (20, 24, 32) for _ in range(300)]
    found = find_secrets(spark.createDataFrame([(i, f"see {s} ") for i, (_, _, s) in enumerate(rows)], "doc_id long, text string"))
    hits = Counter(rows[r.doc_id][:2] for r in found.filter("size(known) + size(random) > 0").collect())
    assert len(hits) == 18 and min(hits.values()) >= 270


def test_very_long_unbroken_texts(spark):
    """Texts made up for the test, of a megabyte each; each takes seconds at most."""
    import time
    rng = random.Random(7)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = ["".join(rng.choices(chars, k=1_000_000)), "ab/" * 333_000 + "1", "a" * 1_000_000, "password=" * 110_000, "token=12345678 " * 60_000]
    for text, expected in zip(texts, (1, 0, 0, 0, 60_000), strict=True):
        began = time.time()
        row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).selectExpr("size(known) + size(random) n").first()
        took = time.time() - began
        assert row.n >= expected and took < 200, (text[:20], row.n, took)
