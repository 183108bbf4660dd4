"""Fingerprints against plain sets of word runs on small texts made up for the test."""

import random

from pyspark.sql import functions as F

from shufflelens.llm.fingerprints import containment, fingerprint, with_edited, with_next


def test_edited_texts_for_any_number_of_stretches(spark):
    rng = random.Random(6)
    texts = {i * 3: "".join(rng.choice("ab é\U0001f600\n") for _ in range(rng.randint(0, 30))) for i in range(50)}
    texts[6] = None
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, edited string")
    ids = sorted(texts)
    expected = {}
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        expected[i] = own[:len(own) - half] + following[:half]
    for size in (1 << 20, 100):
        rows = with_next(docs, size).collect()
        assert {r.doc_id: r.next_text for r in rows} == {i: texts[n] or "" for i, n in zip(ids, ids[1:] + ids[:1], strict=True)}
    assert {r.doc_id: r.edited for r in with_edited(docs).collect()} == expected


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert with_edited(spark.createDataFrame([], schema)).collect() == []
    rows = with_edited(spark.createDataFrame([(None, "abcd"), (1, "xy"), (1, "xy"), (2, None)], schema)).collect()
    assert sorted(r.edited for r in rows) == ["", "abxy", "x", "xx"]
    assert [r.edited for r in with_edited(spark.createDataFrame([(7, "abcd")], schema)).collect()] == ["abab"]


def test_share_of_common_shingles(spark):
    rng = random.Random(7)
    base = [str(rng.random()) for _ in range(4000)]
    pairs = [(" ".join(base[:1000]), " ".join(base[600:])), ("a b c d e f", "a b c d e f"), ("", "a"), ("x y", "p q")]
    got = spark.createDataFrame(pairs, "a string, b string").select(
        containment(fingerprint(F.col("a"), 5, 4), fingerprint(F.col("b"), 5, 4)).alias("c"),
        containment(fingerprint(F.col("a"), 5, 1), fingerprint(F.col("b"), 5, 1)).alias("all")).collect()
    assert abs(got[0]["c"] - 0.4) < 0.1 and abs(got[0]["all"] - 396 / 996) < 1e-9
    assert [r["all"] for r in got[1:]] == [1, 0, 0]
