"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Rows are searched through an inverted multi-index. Each half of the vectors has
its own codebook; a pair of codes is a cell. For an anchor, a half-score of a
code is at most ``anchor . centre + |anchor| * radius``, so a cell's rows score
at most the sum of its two bounds. A heap visits the cells by falling bound and
stops once no unseen row can change the result: the search is exact.

Rows are dealt to shards by a hash of their id, anchors to blocks; each pair of
a shard and a block is one group of bounded size, whatever labels or vectors are
common. Only the few best rows of each group travel on.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shufflelens.llm.batches import ragged

# Codes for each half of the vectors, and the rows, about, that the codebooks are fitted on.
CODES = 16
SAMPLE_ROWS = 16_384

# Rows of a shard and anchors of a block, about.
SHARD_ROWS = 8192
BLOCK_ANCHORS = 1024

# Most tasks of a search; each then holds several pairs of a shard and a block, one after the other.
MOST_TASKS = 20_000

# Anchors whose scores with a cell are computed together.
_TOGETHER = 256

_LONG = 2**63 - 1

_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, one row per vector; shorter vectors end in zeros."""
    lengths = np.diff(np.asarray(vectors.offsets)).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(vectors)), lengths), ragged(np.zeros(len(vectors), np.int64), lengths)] = np.asarray(vectors.flatten())
    return np.nan_to_num(np.floor(out * float(scale)))


def fit_codebook(rows: np.ndarray, codes: int, steps: int = 10) -> np.ndarray:
    """Centres of ``rows`` by k-means from a fixed start; fewer if there are fewer distinct rows."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
    for _ in range(steps):
        nearest = assign(rows, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def assign(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The code of each row: its nearest centre."""
    return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)


def cells_by_bound(first: list[float], second: list[float]) -> Iterator[tuple[float, int, int]]:
    """``bound, code, code`` of all pairs of codes, by falling sum of their bounds."""
    left, right = np.argsort(first)[::-1].tolist(), np.argsort(second)[::-1].tolist()
    heap = [(-first[left[0]] - second[right[0]], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, left[i], right[j]
        if j + 1 < len(right):
            heappush(heap, (-first[left[i]] - second[right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heappush(heap, (-first[left[i + 1]] - second[right[0]], i + 1, 0))


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact integer products of the rows of both; those beyond a long count as its ends."""
    if not one.size or not other.size or np.abs(one).max() * np.abs(other).max() * one.shape[1] < 2.0**53:
        return (one @ other.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(one) @ whole(other).T, -_LONG, _LONG).astype(np.int64)


class MultiIndex:
    """The rows of one shard, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.half = codebooks[0].shape[1]
        halves = rows[:, :self.half], rows[:, self.half:]
        codes = [assign(part, centres) for part, centres in zip(halves, codebooks, strict=True)]
        self.radii = []
        for part, code, centres in zip(halves, codes, codebooks, strict=True):
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.sqrt(((part - centres[code])**2).sum(1)))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.codebooks, self.ids, self.labels, self.rows = codebooks, ids[order], labels[order], rows[order]
        self.ends = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each half, the most that a row of each code can score with each anchor."""
        found = []
        for part, centres, radius in zip((anchors[:, :self.half], anchors[:, self.half:]), self.codebooks, self.radii, strict=True):
            most = part @ centres.T + np.sqrt((part**2).sum(1))[:, None] * radius
            found.append(np.nan_to_num(most + 1e-9 * np.abs(most) + 1e-6, nan=np.inf))
        return found

    def search(self, anchor_ids: np.ndarray, anchor_labels: np.ndarray, anchors: np.ndarray, windows: list[list[tuple[int, int]]],
               count: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``anchor, window, ids, scores``: the first ``count`` rows whose scores lie in each window of each anchor."""
        for start in range(0, len(anchors), _TOGETHER):
            batch = anchors[start:start + _TOGETHER]
            first, second = (part.tolist() for part in self.bounds(batch))
            scored: dict[int, np.ndarray] = {}
            for i in range(len(batch)):
                for window, ids, scores in self._search_one(
                        i, batch, scored, first[i], second[i], anchor_ids[start + i], anchor_labels[start + i],
                        windows[start + i], count, same_label):
                    yield start + i, window, ids, scores

    def _search_one(self, i, batch, scored, first, second, own_id, own_label, windows, count, same_label):
        slices, places, seen, check_at = [], [], 0, 4 * count
        best: list[tuple[np.ndarray, np.ndarray]] = []

        def settle() -> None:
            scores = np.concatenate(slices) if slices else np.zeros(0, np.int64)
            at = np.concatenate(places) if places else np.zeros(0, np.int64)
            fits = ((self.labels[at] == own_label) == same_label) & (self.ids[at] != own_id)
            scores, ids = scores[fits], self.ids[at[fits]]
            best.clear()
            for low, high in windows:
                inside = (scores >= low) & (scores <= high)
                s, d = scores[inside], ids[inside]
                if len(s) > count:
                    keep = s >= np.partition(s, -count)[-count]
                    s, d = s[keep], d[keep]
                order = np.lexsort((d, -s))[:count]
                best.append((d[order], s[order]))

        for bound, left, right in cells_by_bound(first, second):
            if seen >= check_at:
                settle()
                check_at = 2 * seen
            # Rows not seen yet score at most ``bound``; an equal score could still win by its id.
            if best and all(bound < low or (len(s) == count and s[-1] > bound) for (low, _), (_, s) in zip(windows, best, strict=True)):
                break
            cell = left * len(second) + right
            begin, end = self.ends[cell], self.ends[cell + 1]
            if begin == end:
                continue
            if cell not in scored:
                scored[cell] = inner_products(batch, self.rows[begin:end])
            slices.append(scored[cell][i])
            places.append(np.arange(begin, end))
            seen += int(end - begin)
        settle()
        for window, (ids, scores) in enumerate(best):
            yield window, ids, scores


def _searcher(codebooks: tuple[np.ndarray, np.ndarray], width: int, scale: int, count: int, share: int | None):
    """A function that searches one shard for one block: positives without ``share``, else rows of other labels."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "id", "score")}
        if rows.num_rows and anchors.num_rows:
            columns = [rows.column(c).combine_chunks() for c in ("id", "label", "vector")]
            ids, labels, vectors = np.asarray(columns[0]), np.asarray(columns[1]), matrix(columns[2], width, scale)
            if len(np.unique(ids)) < len(ids):
                order = np.lexsort((*vectors.T[::-1], labels, ids))
                once = order[np.unique(ids[order], return_index=True)[1]]
                ids, labels, vectors = ids[once], labels[once], vectors[once]
            targets = anchors.column("targets").to_pylist()
            windows = [[(-(-share * t["score"] // 100), t["score"]) for t in listed] if share is not None else [(-_LONG, _LONG)]
                       for listed in targets]
            anchor_ids = np.asarray(anchors.column("anchor_id"))
            index = MultiIndex(ids, labels, vectors, codebooks)
            for a, w, found, scores in index.search(anchor_ids, np.asarray(anchors.column("anchor_label")), matrix(
                    anchors.column("anchor_vector").combine_chunks(), width, scale), windows, count, share is None):
                target = targets[a][w] if share is not None else {"id": 0, "score": 0}
                for name, values in (("anchor_id", [anchor_ids[a]]), ("positive_id", [target["id"]]), ("positive_score", [target["score"]])):
                    out[name].extend(values * len(found))
                out["id"].extend(found.tolist())
                out["score"].extend(scores.tolist())
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return search


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows for each anchor and positive over all shards, numbered by ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                        scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the ``id, label, vector`` rows of ``items``.

    A score is the inner product of ``floor(scale * x)`` of both vectors; higher
    ones come first, ties by smaller id. An anchor's positives are its first
    rows of the same label, the negatives of a positive the first rows of other
    labels that score at least ``share`` percent of the positive and no more
    than it (none, for a positive below zero). ``is_anchor`` is a condition on
    ``id``. Rows with a null id or label, or a vector that is null or holds a
    null or non-finite component, take no part. Of rows with one id, the one
    with the least label, then vector, counts. Shorter vectors end in zeros.
    """
    rows = items.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector").filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    total, width, chosen = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if(is_anchor)).first()
    spark = items.sparkSession
    if not chosen or not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    drawn = F.xxhash64("id", F.lit("sample")).bitwiseAND((1 << 30) - 1) < int(min(1.0, SAMPLE_ROWS / total) * (1 << 30))
    width, half = max(width, 2), max(width, 2) // 2
    sample = matrix(rows.filter(drawn).select("vector").toArrow().column("vector").combine_chunks(), width, scale)
    codebooks = fit_codebook(sample[:, :half], CODES), fit_codebook(sample[:, half:], CODES)

    shards, blocks = -(-total // SHARD_ROWS), -(-chosen // BLOCK_ANCHORS)
    place = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    tasks = min(MOST_TASKS, 2 * shards * blocks)
    dealt = rows.select("id", "label", "vector", place(shards).alias("shard"), every(blocks).alias("block")).repartition(tasks, "shard", "block")
    anchors = rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        F.col("id").alias("anchor_id"), F.col("row.label").alias("anchor_label"), F.col("row.vector").alias("anchor_vector"),
        place(blocks).alias("in_block"))

    def search(targeted: DataFrame, count: int, least: int | None) -> DataFrame:
        sent = targeted.withColumn("for_shard", every(shards)).repartition(tasks, "for_shard", "in_block")
        return _first(dealt.groupBy("shard", "block").cogroup(sent.groupBy("for_shard", "in_block")).applyInArrow(
            _searcher(codebooks, width, scale, count, least), _FOUND), count)

    near = search(anchors.withColumn("targets", F.array().cast("array<struct<id:long,score:long>>")), positives, None)
    targets = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("targets"))
    hard = search(anchors.join(targets, "anchor_id"), negatives, share)
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
