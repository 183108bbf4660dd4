"""Model fitting on aggregated statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def linear_fit_by_group(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` per group, with r2, in one pass.

    Built on Spark's regression aggregates, which update centered moments
    as rows stream in (stable for large values) and merge partial results
    across tasks. With fewer than 2 rows or all x equal the intercept is the
    mean of y and slope and r2 are null; r2 is null also when all y are equal.
    """
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(y).alias("_my"),
        (F.min(x) == F.max(x)).alias("_x_const"), (F.min(y) == F.max(y)).alias("_y_const"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"))
    degenerate = (F.col("rows") < 2) | F.col("_x_const")
    return stats.select(
        *by, "rows",
        F.when(degenerate, F.col("_my")).otherwise(F.col("_intercept")).alias("intercept"),
        F.when(~degenerate, F.col("_slope")).alias("slope"),
        F.when(~degenerate & ~F.col("_y_const"), F.col("_r2")).alias("r2"))


def _fit_component(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least squares ``y = mu + a[src] + b[dest]`` for one connected part, from pair statistics."""
    srcs = sorted(pdf["src"].unique())
    dests = sorted(pdf["dest"].unique())
    si = {h: i for i, h in enumerate(srcs)}
    di = {h: i for i, h in enumerate(dests)}
    k = 1 + len(srcs) + len(dests)
    # Normal equations of the row-level problem, built from per-pair counts
    # and sums: each pair contributes n copies of the same design row.
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for s, d, n, sy in zip(pdf["src"], pdf["dest"], pdf["n"], pdf["sum_y"]):
        idx = [0, 1 + si[s], 1 + len(srcs) + di[d]]
        for a in idx:
            xty[a] += sy
            for b in idx:
                xtx[a, b] += n
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    a = coef[1:1 + len(srcs)]
    b = coef[1 + len(srcs):]
    mu = coef[0] + a.mean() + b.mean()
    a = a - a.mean()
    b = b - b.mean()
    rows_src = pdf.groupby("src")["n"].sum()
    rows_dest = pdf.groupby("dest")["n"].sum()
    out = [("src", h, float(a[si[h]]), int(rows_src[h]), float(mu)) for h in srcs]
    out += [("dest", h, float(b[di[h]]), int(rows_dest[h]), float(mu)) for h in dests]
    return pd.DataFrame(out, columns=["role", "host", "effect", "rows", "mu"])


def additive_effects(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """Fit ``y = mu + a[src] + b[dest]`` per connected part, sums of a and of b zero.

    ``pairs`` holds sufficient statistics ``src, dest, n, sum_y`` (one row
    per link, so its size is bounded by hosts squared, not by log volume);
    ``component`` maps ``src`` to its part ``comp``. Each part is solved in
    one task with numpy: the task holds that part's link statistics (at most
    sources times destinations rows, independent of log volume) and a dense
    normal matrix of (sources + destinations) squared entries, comfortable
    up to a few thousand hosts per part.
    """
    tagged = pairs.join(component, "src")
    return tagged.groupBy("comp").applyInPandas(
        _fit_component, "role string, host string, effect double, rows bigint, mu double")


# Parts with more parameters (sources + destinations) than this are solved by
# conjugate gradient on the cluster instead of in one task.
DENSE_SOLVE_LIMIT = 4000


def _cg_effects(pairs: DataFrame, tol: float = 1e-13, max_iter: int = 10_000) -> DataFrame:
    """Minimum-norm least squares of ``y = a[src] + b[dest]`` by conjugate gradient, distributed.

    The normal matrix is applied through the link statistics: a link adds
    ``n * (p[src] + p[dest])`` to both of its ends. Vectors hold one row per
    host role and are checkpointed every iteration; only scalars (dot
    products) come back to the driver. Starting from zero, the iterates
    stay orthogonal to the model's null space, so the result is the
    minimum-norm solution, centred afterwards like the dense solve.
    """
    from shufflelens.operators.joins import bounded_broadcast
    from shufflelens.session import cut_lineage

    links = pairs.select(F.concat(F.lit("s:"), "src").alias("u"), F.concat(F.lit("d:"), "dest").alias("v"),
                         F.col("n").cast("double").alias("n"), "sum_y", "comp")
    links = cut_lineage(links)
    rhs = (links.select(F.col("u").alias("node"), "sum_y", "comp")
           .unionByName(links.select(F.col("v").alias("node"), "sum_y", "comp"))
           .groupBy("node", "comp").agg(F.sum("sum_y").alias("b")))
    vec = cut_lineage(rhs.select("node", "comp", F.lit(0.0).alias("x"), F.col("b").alias("r"), F.col("b").alias("p")))

    def dot(df, a, b):
        return df.agg(F.sum(F.col(a) * F.col(b))).first()[0] or 0.0

    def apply(v):
        p = bounded_broadcast(v.select("node", "p"))
        both = (links.join(p.select(F.col("node").alias("u"), F.col("p").alias("pu")), "u")
                .join(p.select(F.col("node").alias("v"), F.col("p").alias("pv")), "v")
                .select("u", "v", (F.col("n") * (F.col("pu") + F.col("pv"))).alias("c")))
        q = (both.select(F.col("u").alias("node"), "c").unionByName(both.select(F.col("v").alias("node"), "c"))
             .groupBy("node").agg(F.sum("c").alias("q")))
        return cut_lineage(v.join(q, "node", "left").fillna({"q": 0.0}))

    rs = dot(vec, "r", "r")
    stop = tol * tol * max(rs, 1e-300)
    for _ in range(max_iter):
        if rs <= stop:
            break
        vq = apply(vec)
        alpha = rs / dot(vq, "p", "q")
        nxt = cut_lineage(vq.select("node", "comp", (F.col("x") + alpha * F.col("p")).alias("x"),
                                    (F.col("r") - alpha * F.col("q")).alias("r"), "p"))
        rs_new = dot(nxt, "r", "r")
        beta = rs_new / rs
        vec = cut_lineage(nxt.select("node", "comp", "x", "r", (F.col("r") + beta * F.col("p")).alias("p")))
        rs = rs_new
    if rs > stop:
        raise RuntimeError(f"the fit did not converge in {max_iter} iterations")
    return vec.select("node", "comp", "x")


def additive_effects_distributed(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """Like :func:`additive_effects`, solved by conjugate gradient for parts of any size."""
    tagged = pairs.join(component, "src")
    sol = _cg_effects(tagged)
    role = F.when(F.col("node").startswith("s:"), "src").otherwise("dest")
    effects = sol.select("comp", role.alias("role"), F.substring("node", 3, 1 << 30).alias("host"), "x")
    means = effects.groupBy("comp").agg(
        F.avg(F.when(F.col("role") == "src", F.col("x"))).alias("ma"),
        F.avg(F.when(F.col("role") == "dest", F.col("x"))).alias("mb"))
    rows_src = tagged.groupBy("src").agg(F.sum("n").alias("rows")).select(
        F.lit("src").alias("role"), F.col("src").alias("host"), "rows")
    rows_dest = tagged.groupBy("dest").agg(F.sum("n").alias("rows")).select(
        F.lit("dest").alias("role"), F.col("dest").alias("host"), "rows")
    centred = effects.join(means, "comp").select(
        "role", "host", (F.col("x") - F.when(F.col("role") == "src", F.col("ma")).otherwise(F.col("mb"))).alias("effect"),
        (F.col("ma") + F.col("mb")).alias("mu"))
    return centred.join(rows_src.unionByName(rows_dest), ["role", "host"]).select(
        "role", "host", "effect", F.col("rows").cast("bigint").alias("rows"), "mu")


def additive_effects_by_size(pairs: DataFrame, component: DataFrame, dense_limit: int = DENSE_SOLVE_LIMIT) -> DataFrame:
    """Solve each part in one task when it has at most ``dense_limit`` parameters, else by conjugate gradient."""
    tagged = pairs.join(component, "src")
    sizes = (tagged.select("comp", F.concat(F.lit("s:"), "src").alias("h"))
             .unionByName(tagged.select("comp", F.concat(F.lit("d:"), "dest").alias("h")))
             .groupBy("comp").agg(F.count_distinct("h").alias("k")))
    big = sizes.filter(F.col("k") > dense_limit).select("comp")
    big_comp = component.join(big, "comp", "left_semi")
    out = additive_effects(pairs, component.join(big, "comp", "left_anti"))
    if big.limit(1).count():
        out = out.unionByName(additive_effects_distributed(pairs.join(big_comp, "src", "left_semi"), big_comp))
    return out
