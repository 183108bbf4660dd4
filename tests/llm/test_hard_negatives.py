"""The multi-index search against scoring every pair, on vectors made up for the test."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shufflelens.llm import hard_negatives
from shufflelens.llm.hard_negatives import MultiIndex, cells_by_bound, fit_codebook, inner_products, mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string"


def brute_force(rows, is_anchor, share=80):
    """All pairs scored in plain Python; rows without a usable vector are left out."""
    kept = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in rows
            if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for a, (label, v) in kept.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in kept.items() if i != a)
        for p, positive in [s for s in scored if kept[s[1]][0] == label][:5]:
            hard = [s for s in scored if kept[s[1]][0] != label and -share * p <= -100 * s[0] <= -100 * p][:5]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)}
    return found


def make_rows(count, seed, centres=6, spread=0.2):
    """Vectors around a few centres, with ties, an often repeated vector and unusable rows."""
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.4) for _ in range(7)] for _ in range(centres)]
    rows = []
    for i in range(count):
        vector = [float(np.float32(m + rng.gauss(0, spread))) for m in rng.choice(middles)]
        if i % 5 == 0:
            vector = [0.5] * 7
        rows.append((i * 3, rng.randrange(3), vector, "other"))
    rows[7] = (21, None, rows[7][2], None)
    rows[8] = (24, 1, None, None)
    rows[9] = (27, 1, [0.1, None] + [0.0] * 5, None)
    rows[11] = (33, 1, [float("nan")] + [0.0] * 6, None)
    rows[12] = (36, 1, [float("inf")] + [0.0] * 6, None)
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    rows = make_rows(400, 1)
    items = spark.createDataFrame(rows, SCHEMA)
    expected = brute_force(rows, lambda i: i % 15 == 0)
    assert len(expected) > 300
    for shard_rows, anchors in ((8192, 1024), (90, 10)):
        monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
        got = [tuple(r) for r in mine_hard_negatives(items, F.col("id") % 15 == 0).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []
    # A repeated id counts once, a shorter vector ends in zeros, huge components do not overflow.
    rows = [(1, 0, [1.0, 1.0], ""), (1, 0, [1.0, 1.0], ""), (2, 0, [1.0], ""), (3, 1, [1.0], ""), (4, 1, [1.0, -9.0], ""), (None, 1, [1.0], "")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536, 65536)]
    huge = spark.createDataFrame([(1, 0, [3e38], ""), (2, 0, [3e38], ""), (3, 1, [3e38], "")], SCHEMA)
    assert [r.negative_score for r in mine_hard_negatives(huge, F.col("id") == 1).collect()] == [2**63 - 1]


def test_search_stops_before_the_last_cell():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 200, (40, 8))
    rows = np.floor(centres[rng.integers(0, 40, 4000)] + rng.normal(0, 2, (4000, 8)))
    index = MultiIndex(np.arange(4000), np.zeros(4000, np.int64), rows, (fit_codebook(rows[:, :4], 16), fit_codebook(rows[:, 4:], 16)))
    bounds = [b.tolist() for b in index.bounds(rows[:1])]
    visited = [bound for bound, _, _ in cells_by_bound(bounds[0][0], bounds[1][0])]
    assert visited == sorted(visited, reverse=True) and len(visited) == 256
    scored = {}
    (_, ids, scores), = index._search_one(0, rows[:1], scored, bounds[0][0], bounds[1][0], 0, 0, [(-2**62, 2**62)], 5, True)
    all_scores = inner_products(rows[:1], rows)[0]
    assert scores.tolist() == sorted(all_scores[1:].tolist(), reverse=True)[:5]
    assert len(scored) < sum(a < b for a, b in zip(index.ends, index.ends[1:])) / 2
