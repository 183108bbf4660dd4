"""Queries without one exact answer, checked against exact computations and their stated bounds."""

import math
import os

import duckdb
import numpy as np
import pytest

from shufflelens.plans import links
from shufflelens.plans.sql_reference import (
    EXTRACT_END_TO_END_TIMINGS_SQL,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for name in ("log_lines", "cluster_hosts"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name + '.parquet')}'")
    return c


def _links(con):
    sql = EXTRACT_END_TO_END_TIMINGS_SQL.replace("SELECT * FROM log_lines WHERE", "SELECT DISTINCT * FROM log_lines WHERE")
    return con.execute(f"SELECT src, dest, time_ms FROM ({sql}) WHERE src IS NOT NULL AND dest IS NOT NULL "
                       f"AND time_ms IS NOT NULL").fetchall()


def test_link_quantiles_within_rank_error(spark, folder, con):
    values = {}
    for s, d, t in _links(con):
        values.setdefault((s, d), []).append(t)
    got = {(r.src, r.dest): r for r in links.approx_link_time_quantiles_job(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].transfers == n
        for q, v in ((0.5, got[key].p50_ms), (0.9, got[key].p90_ms), (0.99, got[key].p99_ms)):
            r = math.ceil(q * n)
            first, last = vs.index(v) + 1, n - vs[::-1].index(v)
            assert first <= r + 0.01 * n and last >= r - 0.01 * n


def test_approx_deciles_within_bounds(spark, folder, con):
    vs = sorted(t for (t,) in con.execute(f"SELECT time_ms FROM ({EXTRACT_END_TO_END_TIMINGS_SQL}) "
                                          f"WHERE time_ms IS NOT NULL").fetchall())
    n = len(vs)
    got = {r.decile: r.value for r in links.approx_shuffle_time_deciles_job(spark, folder).collect()}
    assert sorted(got) == list(range(11))
    slack = math.ceil(0.005 * n)
    for i in range(11):
        lo, hi = max(1, (n * i + 9) // 10), min(n, n * i // 10 + 1)
        assert vs[max(1, lo - slack) - 1] <= got[i] <= vs[min(n, hi + slack) - 1]


def test_distinct_threads_close_to_exact(spark, folder, con):
    sql = EXTRACT_END_TO_END_TIMINGS_SQL.replace("SELECT * FROM log_lines WHERE", "SELECT DISTINCT * FROM log_lines WHERE")
    exact = {a: (t, s) for a, t, s in con.execute(
        f"SELECT application, count(DISTINCT CASE WHEN container IS NOT NULL AND vertex IS NOT NULL AND thread_id "
        f"IS NOT NULL THEN (container, vertex, thread_id) END), count(DISTINCT dest) FROM ({sql}) GROUP BY 1").fetchall()}
    got = {r.application: (r.threads, r.sources) for r in links.approx_distinct_fetcher_threads_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for app, (t, s) in exact.items():
        for e, g in ((t, got[app][0]), (s, got[app][1])):
            assert (g == e) if e < 100 else abs(g - e) <= 0.05 * e


def test_host_effects_match_dense_least_squares(spark, folder, con):
    rows = [(s, d, math.log(t)) for s, d, t in _links(con) if t > 0]
    got = {(r.role, r.host): r for r in links.host_effect_fit_job(spark, folder).collect()}
    # Dense solve per connected part of the bipartite src/dest graph.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, d, _ in rows:
        parent[find(("src", s))] = find(("dest", d))
    parts = {}
    for s, d, y in rows:
        parts.setdefault(find(("src", s)), []).append((s, d, y))
    for part in parts.values():
        srcs = sorted({s for s, _, _ in part})
        dests = sorted({d for _, d, _ in part})
        x = np.zeros((len(part), 1 + len(srcs) + len(dests)))
        yv = np.array([y for _, _, y in part])
        for k, (s, d, _) in enumerate(part):
            x[k, 0] = 1
            x[k, 1 + srcs.index(s)] = 1
            x[k, 1 + len(srcs) + dests.index(d)] = 1
        coef = np.linalg.lstsq(x, yv, rcond=None)[0]
        a, b = coef[1:1 + len(srcs)], coef[1 + len(srcs):]
        mu = coef[0] + a.mean() + b.mean()
        for h, v in zip(srcs, a - a.mean()):
            assert got[("src", h)].effect == pytest.approx(v, abs=1e-6)
            assert got[("src", h)].mu == pytest.approx(mu, abs=1e-6)
        for h, v in zip(dests, b - b.mean()):
            assert got[("dest", h)].effect == pytest.approx(v, abs=1e-6)


def test_host_clusters_cover_every_host_once(spark, folder, con):
    out = links.host_profile_clusters_job(spark, folder, k=3, seed=1).collect()
    hosts = [r.host for r in out]
    assert len(hosts) == len(set(hosts)) and len(hosts) > 0
    assert {r.cluster for r in out} <= {0, 1, 2}
    again = {r.host: r.cluster for r in links.host_profile_clusters_job(spark, folder, k=3, seed=1).collect()}
    assert again == {r.host: r.cluster for r in out}
    assert all(r.distance >= 0 for r in out)
