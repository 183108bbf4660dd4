"""Passage removal against a brute-force version on small texts made up for the test."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from shufflelens.llm.suffix_arrays import common_prefixes, suffix_array
from shufflelens.llm.substring_dedup import remove_repeats, remove_repeats_job


def brute_force(texts, width):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + width] for b in bodies for i in range(len(b) - width + 1))
    out = []
    for b in bodies:
        gone = [False] * len(b)
        for i in range(len(b) - width + 1):
            if seen[b[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return out


def sample_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(4, 30))) for _ in range(8)]
    texts = [None, "", "", "a", "ab" * 90, "x" * 200, "x" * 39, "y" * 41]
    for _ in range(60):
        texts.append(" ".join(rng.choice(passages)[rng.randint(0, 20):] if rng.random() < 0.3 else word()
                              for _ in range(rng.randint(1, 20))))
    return texts + texts[10:14] * 2 + [texts[20] + "!", "?" + texts[20]]


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 3000}, {"shared_anchor_runs": 2}])
def test_matches_brute_force(spark, limits):
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
            for r in remove_repeats(docs, 40, **limits).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, 40)


def test_empty_table_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == []
    same = spark.createDataFrame([(1, "z" * 500), (1, "z" * 500), (None, "q")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(same).collect()) == [0, 500, 500]


def test_job_returns_every_document(spark, data_root):
    rows = remove_repeats_job(spark, f"{data_root}/sf0.001").collect()
    texts = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force([t.text for t in texts], 400)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert got == {t.doc_id: (*e[:3], hashlib.sha256(e[3]).hexdigest()) for t, e in zip(texts, expected, strict=True)}


def test_suffix_arrays_take_little_memory():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 123, 400_000, dtype=np.uint8)
    text[300_000:300_500] = text[1000:1500]
    tracemalloc.start()
    suffixes = suffix_array(text, 401)
    shared = common_prefixes(text, suffixes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(suffixes.tolist()) == list(range(len(text))) and shared.max() == 500
    assert peak < 50 * len(text)
