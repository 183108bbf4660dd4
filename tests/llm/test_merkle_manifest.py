"""Roots and proofs against a tree built level by level in plain Python, on small rows made up for the test."""

import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from shufflelens.llm import merkle_manifest
from shufflelens.llm.merkle_manifest import fold, leaf_digest, manifest, siblings

SCHEMA = "id long, name string, text string, top string, size long, digest string"
COLUMNS = ["id", "name", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes):
    """The root of ``nodes`` and, for each, the siblings on its way up."""
    proofs, places = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 8, len(nodes)))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf_at in places[i]:
                    proofs[leaf_at].append("".join(nodes[j] for j in run if j != i))
        places = [[p for i in run for p in places[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], ["".join(p) for p in proofs]


def expected(rows):
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[1])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return sorted((leaf(r), sub, root, digest(p + up)) for g, (sub, proofs), up in zip(groups, trees, above) for r, p in zip(g, proofs))


def check(spark, rows):
    proved = manifest(spark.createDataFrame(rows, SCHEMA), "id", "name", COLUMNS)
    got = proved.select("leaf", "group_root", "root", F.sha2(siblings(F.col("proof")), 256), fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(tuple(r[:4]) for r in got) == expected(rows)
    assert all(r[2] == r[4] for r in got)


def make_rows(sizes, seed):
    rng = random.Random(seed)
    rows = [(i, name, rng.choice([None, "", "é\U0001f600", f"text {i}"]), "x", 1, "y") for name, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    return rows


def test_equals_a_tree_built_level_by_level(spark, monkeypatch):
    rows = make_rows({"b": 1, "a": 9, "é": 8, None: 70, "": 65, "Z": 3, "c": 2, "d": 5, "e": 1}, 1)
    check(spark, rows)
    monkeypatch.setattr(merkle_manifest, "DEPTH", 1)
    check(spark, rows)


def test_many_blocks(spark):
    check(spark, make_rows({"a": 4097, "b": 10}, 2))


def test_odd_tables(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), "id", "name", COLUMNS).collect() == []
    check(spark, [(None, None, None, "x", 1, "y")])
    check(spark, [(1, "a", "t", "x", 1, "y")] * 9 + [(None, "a", "t", "x", 1, "y"), (1, "a", "u", "x", 1, "y")])


def test_a_changed_row_breaks_its_proof(spark):
    rows = spark.createDataFrame([(i, "a", f"Text {i}", "x", 1, "y") for i in range(20)], SCHEMA)
    changed = leaf_digest([F.col("id"), F.col("name"), F.when(F.col("id") == 3, "text 3").otherwise(F.col("text"))])
    proved = manifest(rows.withColumn("now", changed), "id", "name", COLUMNS, ["now", "size"])
    assert [r.id for r in proved.filter(fold(F.col("now"), F.col("proof")) != F.col("root")).collect()] == [3]
