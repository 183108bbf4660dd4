"""Inverse-distance gridding of machine-to-machine times onto a regular surface."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct positions per block: one task weighs one block against every node.
PAIRS_PER_BLOCK = 4096
# Nodes weighed at once inside a task (bounds the nodes x positions matrix).
NODES_PER_CHUNK = 512


def _axis(lo: float, hi: float, count: int) -> np.ndarray:
    if count == 1:
        return np.full(1, lo, dtype=float)
    return lo + (hi - lo) * np.arange(count, dtype=float) / (count - 1)


def _weigh_blocks(rows: int, cols: int, x0: float, x1: float, y0: float, y1: float):
    """Per block of positions: weighted sums at every node, vectorized with numpy."""
    xs, ys = _axis(x0, x1, cols), _axis(y0, y1, rows)
    jj, ii = np.meshgrid(np.arange(rows), np.arange(cols), indexing="ij")
    node_i, node_j = ii.ravel(), jj.ravel()
    node_x, node_y = xs[node_i], ys[node_j]

    def run(batches):
        for pdf in batches:
            for pxs, pys, ss, cs in zip(pdf["pxs"], pdf["pys"], pdf["ss"], pdf["cs"]):
                px, py = np.asarray(pxs, dtype=float), np.asarray(pys, dtype=float)
                sv, cv = np.asarray(ss, dtype=float), np.asarray(cs, dtype=float)
                for start in range(0, len(node_x), NODES_PER_CHUNK):
                    sl = slice(start, start + NODES_PER_CHUNK)
                    d2 = (node_x[sl, None] - px) ** 2 + (node_y[sl, None] - py) ** 2
                    on = d2 == 0
                    w = np.where(on, 0.0, 1.0 / np.where(on, 1.0, d2))
                    yield pd.DataFrame({
                        "i": node_i[sl].astype("int32"), "j": node_j[sl].astype("int32"),
                        "x": node_x[sl], "y": node_y[sl], "ws": w @ sv, "wc": w @ cv,
                        "es": (on * sv).sum(axis=1), "ec": (on * cv).sum(axis=1)})
    return run


def shuffle_surface(points: DataFrame, rows: int = 50, cols: int = 50, x: str = "src_id",
                    y: str = "dest_id", t: str = "time_ms") -> DataFrame:
    """Grid ``(x, y, t)`` points onto ``rows`` x ``cols`` nodes by inverse-distance weighting.

    Node i, j sits at ``xmin + (xmax - xmin) * i / (cols - 1)`` and likewise for
    y. Its value is ``sum(w t) / sum(w)`` with ``w = 1 / d^2``; a node on
    points takes their mean. Points sharing a position share a weight, so
    they are first reduced to ``(x, y, sum, count)`` by a partial aggregate.
    Positions are then cut into blocks; each task weighs one block against
    every node and the per-node sums are added up. Work is nodes times
    distinct positions; raw points are never paired with nodes.
    """
    spark = points.sparkSession
    pts = (points.filter(F.col(t).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
           .groupBy(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"))
           .agg(F.sum(F.col(t).cast("double")).alias("s"), F.count(F.lit(1)).alias("c"))
           .cache())  # one row per distinct position; read by the bounds and the blocks
    # Five numbers (the bounding box and the count of positions) steer the grid.
    b = pts.agg(F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"),
                F.max("py").alias("y1"), F.count(F.lit(1)).alias("k")).first()
    schema = "i int, j int, x double, y double, z double"
    if not b["k"]:
        return spark.createDataFrame([], schema)
    n_blocks = max(1, -(-b["k"] // PAIRS_PER_BLOCK))
    blocks = (pts.withColumn("_b", F.pmod(F.xxhash64("px", "py"), F.lit(n_blocks)))
              .groupBy("_b").agg(F.collect_list("px").alias("pxs"), F.collect_list("py").alias("pys"),
                                 F.collect_list("s").alias("ss"), F.collect_list("c").alias("cs"))
              .repartition(n_blocks, "_b"))
    partial = blocks.select("pxs", "pys", "ss", "cs").mapInPandas(
        _weigh_blocks(rows, cols, b["x0"], b["x1"], b["y0"], b["y1"]),
        "i int, j int, x double, y double, ws double, wc double, es double, ec double")
    summed = partial.groupBy("i", "j", "x", "y").agg(
        F.sum("ws").alias("ws"), F.sum("wc").alias("wc"), F.sum("es").alias("es"), F.sum("ec").alias("ec"))
    return summed.select("i", "j", "x", "y", F.when(F.col("ec") > 0, F.col("es") / F.col("ec"))
                         .otherwise(F.col("ws") / F.col("wc")).alias("z"))
