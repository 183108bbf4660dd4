"""Operators on small rows built here, checked against worked examples and brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from shufflelens.operators.graph import connected_components
from shufflelens.operators.models import linear_fit_by_group
from shufflelens.operators.quantiles import deciles
from shufflelens.operators.sketches import heavy_hitters
from shufflelens.operators.surface import shuffle_surface
from shufflelens.sources.legacy import legacy_rejections, load_legacy_kind


def _fetch_frames(spark):
    key = ("app", "c1", "h", "Map_1", "#1")
    req = spark.createDataFrame([(*key, 100, "h1"), (*key, 200, "h2")],
                                "application string, container string, src string, vertex string, "
                                "thread_id string, ts_ms bigint, dest string")
    comp = spark.createDataFrame([(*key, t, 7, "1 MB/s", 10) for t in (50, 150, 200, 250)],
                                 "application string, container string, src string, vertex string, "
                                 "thread_id string, ts_ms bigint, time_taken bigint, rate string, "
                                 "compressed_size bigint")
    return comp, req


@pytest.mark.parametrize("values, expected", [
    (list(range(1, 11)), [1, 1.5, 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 8.5, 9.5, 10]),
    ([10, 20, 40], [10, 10, 10, 10, 20, 20, 20, 40, 40, 40, 40]),
    ([5], [5] * 11)])
def test_deciles(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "t bigint")
    got = [r.value for r in deciles(df, "t").orderBy("decile").collect()]
    assert got == expected


def test_surface_example(spark):
    pts = spark.createDataFrame([(1, 1, 10), (1, 1, 20), (2, 2, 60)], "src_id int, dest_id int, time_ms bigint")
    got = {(r.i, r.j): r.z for r in shuffle_surface(pts, 2, 2).collect()}
    assert got[(0, 0)] == pytest.approx(15) and got[(1, 1)] == pytest.approx(60)
    assert got[(0, 1)] == pytest.approx(30) and got[(1, 0)] == pytest.approx(30)


def test_surface_brute_force(spark):
    rng = random.Random(3)
    pts = [(rng.randint(1, 9), rng.randint(1, 9), rng.randint(1, 500)) for _ in range(80)]
    df = spark.createDataFrame(pts, "src_id int, dest_id int, time_ms bigint")
    got = {(r.i, r.j): r.z for r in shuffle_surface(df, 4, 5).collect()}
    xs = [1 + 8 * i / 4 for i in range(5)]
    ys = [1 + 8 * j / 3 for j in range(4)]
    for i, x in enumerate(xs):
        for j, y in enumerate(ys):
            on = [t for (a, b, t) in pts if a == x and b == y]
            if on:
                want = sum(on) / len(on)
            else:
                w = [1 / ((x - a) ** 2 + (y - b) ** 2) for (a, b, _) in pts]
                want = sum(wi * t for wi, (_, _, t) in zip(w, pts)) / sum(w)
            assert got[(i, j)] == pytest.approx(want)


def test_connected_components(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}


def test_linear_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 100, 50)
    y = 3 + 2 * x + rng.normal(0, 1, 50)
    rows = [("g", float(a), float(b)) for a, b in zip(x, y)] + [("one", 1.0, 5.0), ("flat", 2.0, 1.0), ("flat", 2.0, 3.0)]
    out = {r.g: r for r in linear_fit_by_group(spark.createDataFrame(rows, "g string, x double, y double"),
                                               ["g"], "x", "y").collect()}
    slope, intercept = np.polyfit(x, y, 1)
    assert out["g"].slope == pytest.approx(slope) and out["g"].intercept == pytest.approx(intercept)
    pred = intercept + slope * x
    assert out["g"].r2 == pytest.approx(1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert out["one"].slope is None and out["one"].intercept == 5.0
    assert out["flat"].slope is None and out["flat"].intercept == 2.0 and out["flat"].r2 is None


def test_heavy_hitters_bounds(spark):
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(40) for _ in range(30)] + [f"cold{i}" for i in range(20000)]
    random.Random(5).shuffle(items)
    df = spark.createDataFrame([(t,) for t in items], "t string").repartition(6)
    n = len(items)
    got = {r.item: r.est for r in heavy_hitters(df, "t", 0.001, 0.00025).collect()}
    assert "hot" in got and all(f"warm{i}" in got for i in range(40))
    assert not any(k.startswith("cold") for k in got)
    assert abs(got["hot"] - 3000) <= 0.0005 * n


def test_legacy_loading_and_rejections(spark):
    # Made-up export lines with the faults the old files show.
    rows = [("/r/results/end_to_end_result.csv/part-0", 1, "a,1,v,t,"),
            ("/r/results/end_to_end_result.csv/part-0", 2, "a,1,v,t,d,in"),
            ("/r/results/end_to_end_result.csv/part-0", 3, "a,1,v,t,d,5,extra\r"),
            ("/r/results/end_to_end_result.csv/part-0", 4, " a,-2,v,t,d,5"),
            ("/r/results/end_to_end_result.csv/part-0", 5, ""),
            ("/r/results/end_to_end_result.csv/part-0", 6, "a,1,v,t,,5"),
            ("/r/other/notes.txt", 1, "x")]
    df = spark.createDataFrame(rows, "export_path string, line_no bigint, text string")
    got = {r.line_no: tuple(r)[2:] for r in load_legacy_kind(df, "end_to_end_result.csv").collect()}
    assert got == {1: ("a", 1, "v", "t", None, None), 2: ("a", 1, "v", "t", "d", None),
                   3: ("a", 1, "v", "t", "d", 5), 4: (" a", -2, "v", "t", "d", 5),
                   6: ("a", 1, "v", "t", None, 5)}
    reasons = {(r.export_path, r.line_no): r.reason for r in legacy_rejections(df).collect()}
    assert reasons[("/r/results/end_to_end_result.csv/part-0", 1)] == "field_count"
    assert reasons[("/r/results/end_to_end_result.csv/part-0", 6)] == "missing_value"
    assert reasons[("/r/results/end_to_end_result.csv/part-0", 2)] == "bad_number"
    assert reasons[("/r/results/end_to_end_result.csv/part-0", 3)] == "field_count"
    assert reasons[("/r/results/end_to_end_result.csv/part-0", 4)] is None
    assert reasons[("/r/results/end_to_end_result.csv/part-0", 5)] == "empty"
    assert reasons[("/r/other/notes.txt", 1)] == "unknown_kind"


def test_conjugate_gradient_matches_dense_solve(spark):
    from shufflelens.operators.models import additive_effects, additive_effects_by_size
    rng = random.Random(11)
    rows = []
    for comp, (srcs, dests) in enumerate([(range(0, 12), range(0, 9)), (range(20, 26), range(20, 31))]):
        for s in srcs:
            for d in dests:
                if rng.random() < 0.6 or d == dests[0] or s == srcs[0]:
                    n = rng.randint(1, 20)
                    rows.append((f"h{s}", f"h{d}", n, n * rng.uniform(1, 8)))
    pairs = spark.createDataFrame(rows, "src string, dest string, n bigint, sum_y double").cache()
    comp = spark.createDataFrame(sorted({(s, "c0" if int(s[1:]) < 20 else "c1") for s, _, _, _ in rows}),
                                 "src string, comp string")
    dense = {(r.role, r.host): r for r in additive_effects(pairs, comp).collect()}
    cg = {(r.role, r.host): r for r in additive_effects_by_size(pairs, comp, dense_limit=0).collect()}
    assert set(cg) == set(dense)
    for k, r in dense.items():
        assert cg[k].effect == pytest.approx(r.effect, abs=1e-6)
        assert cg[k].mu == pytest.approx(r.mu, abs=1e-6)
        assert cg[k].rows == r.rows


def test_deciles_of_a_hot_group_split_across_ranges(spark):
    rng = random.Random(5)
    hot = [rng.randint(0, 100_000) for _ in range(6000)]
    rows = [("hot", v) for v in hot] + [("cold", v) for v in (3, 1, 2)]
    df = spark.createDataFrame(rows, "g string, t bigint").repartition(6)
    got = {(r.g, r.decile): r.value for r in deciles(df, "t", by=("g",)).collect()}

    def r2(values, i):
        v, n = sorted(values), len(values)
        return (v[max(1, (n * i + 9) // 10) - 1] + v[min(n, n * i // 10 + 1) - 1]) / 2

    for i in range(11):
        assert got[("hot", i)] == r2(hot, i)
        assert got[("cold", i)] == r2([3, 1, 2], i)


def test_only_small_sides_are_broadcast(spark):
    from shufflelens.operators.joins import bounded_broadcast
    side = spark.createDataFrame([(i, "x" * 1000, None) for i in range(100)], "id int, `a.b` string, n string")
    plans = [side.join(bounded_broadcast(side, limit).withColumnRenamed("id", "id2"), F.expr("id = id2"))._jdf.queryExecution().analyzed().toString()
             for limit in (200_000, 100_000)]
    assert ["ResolvedHint" in plan for plan in plans] == [True, False]
    assert "ResolvedHint" in side.crossJoin(bounded_broadcast(side.limit(0)))._jdf.queryExecution().analyzed().toString()
