"""Find byte strings of a given width that occur more than once in a corpus, with sharded suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shufflelens.llm.batches import attach, flat_bytes, ragged, release_memory, slices
from shufflelens.llm.suffix_arrays import common_prefixes, suffix_array
from shufflelens.session import cut_lineage

# Bytes of text that one suffix array holds, about.
SHARD_BYTES = 2 << 20

# Passages with one anchor that a shard may hold; windows of a more common anchor are counted by hash instead.
SHARED_ANCHOR_RUNS = 4_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


class _Rolling:
    """Hashes of all substrings of one length, equal for equal strings wherever they stand."""

    def __init__(self) -> None:
        self.byte = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
        self.grow(1 << 20)

    def grow(self, n: int) -> None:
        base, inverse = 0x2545F4914F6CDD1D, pow(0x2545F4914F6CDD1D, -1, 2**64)
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse, np.uint64)])

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self.grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte[data] * self.up[:len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` to ``end``."""
        return _mixed((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def __call__(self, data: np.ndarray, width: int) -> np.ndarray:
        sums = self.sums(data)
        return _mixed((sums[width:] - sums[:-width]) * self.down[:len(sums) - width])


def _anchored_runs(data: np.ndarray, bounds: np.ndarray, width: int, rolling: _Rolling):
    """Runs of windows with the same anchor: text, anchor, first and last window, hash of the bytes, whether the anchor recurs.

    The anchor of a window is the least hash among its substrings of half its
    width, so equal windows have equal anchors.
    """
    half = width // 2
    span = width - half + 1
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = ragged(bounds[:-1], counts)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5 + (np.zeros(0, bool),)
    hashes = rolling(data, half)
    least, reach = hashes, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(hashes) - span + 1], least[span - reach:])
    value = least[starts]
    head = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (np.diff(starts) != 1)])
    first, last = starts[head], starts[np.r_[head[1:], len(starts)] - 1]
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span)
    recurs = np.empty(len(first), bool)
    for at in range(0, len(first), 8192):
        part = slice(at, at + 8192)
        left = first[part] + windows[first[part]].argmin(1)
        right = last[part] + span - 1 - windows[last[part]][:, ::-1].argmin(1)
        recurs[part] = left < right
    text = np.searchsorted(bounds, first, "right") - 1
    whole = rolling.between(rolling.sums(data), first, last + width)
    return text, value[head].view(np.int64), first - bounds[text], last - bounds[text], whole.view(np.int64), recurs


def _run_lists(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    rolling = _Rolling()
    for batch in slices(batches, "body", 1 << 20):
        text, anchor, first, last, whole, recurs = _anchored_runs(*flat_bytes(batch.column("body")), width, rolling)
        ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
        runs = pa.StructArray.from_arrays(
            [pa.array(anchor), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(whole),
             pa.array(recurs)], ["anchor", "first", "last", "whole", "recurs"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("owner"), pa.ListArray.from_arrays(ends, runs)], ["key", "owner", "runs"])


def _passages(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of windows."""
    for batch in slices(batches, "body", 2 << 20):
        data, bounds = flat_bytes(batch.column("body"))
        runs = batch.column("runs")
        row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(runs.offsets)))
        parts = runs.flatten()
        first, last = (np.asarray(parts.field(name)).astype(np.int64) for name in ("first", "last"))
        for at in range(0, len(row), 20_000):
            part = slice(at, at + 20_000)
            length = last[part] - first[part] + width
            body = np.ascontiguousarray(data[ragged(bounds[row[part]] + first[part], length)])
            ends = np.r_[0, np.cumsum(length)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(row[part])), parts.field("anchor")[part],
                pa.array(first[part].astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(body)])],
                ["key", "anchor", "first", "passage"])


def _spans(row: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows, sorted by row and start, into spans."""
    if not len(row):
        return row, start, start
    head = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(start) > width)])
    last = np.r_[head[1:], len(row)] - 1
    return row[head], start[head], start[last] + width


def _shard_spans(table: pa.Table, width: int) -> pa.Table:
    """Spans of one shard covered by windows that occur twice or more in it."""
    release_memory()
    table = table.combine_chunks()
    column = table.column("passage")
    data, bounds = flat_bytes(column.chunk(0) if column.num_chunks else pa.array([], pa.binary()))
    length = np.diff(bounds)
    text = np.full(len(data) + len(length), 0xFF, np.uint8)
    base = bounds[:-1] + np.arange(len(length))
    inside = np.ones(len(text), bool)
    inside[base + length] = False
    text[inside] = data
    suffixes = suffix_array(text, width + 1)
    same = common_prefixes(text, suffixes) >= width
    repeated = np.zeros(len(text), bool)
    repeated[suffixes[same | np.r_[same[1:], False]]] = True
    # A window begins from the start of a passage to ``width`` bytes before its end.
    edges = np.zeros(len(text), np.int8)
    edges[base], edges[base + length - width + 1] = 1, -1
    found = np.flatnonzero(repeated & (np.cumsum(edges, dtype=np.int8) > 0))
    row = np.searchsorted(base, found, "right") - 1
    row, start, end = _spans(row, found - base[row], width)
    offset = np.asarray(table.column("first"), dtype=np.int64)[row] if len(row) else row
    return pa.table({"key": table.column("key").take(pa.array(row, pa.int64())),
                     "start": pa.array(start + offset, pa.int32()), "end": pa.array(end + offset, pa.int32())})


def _window_hashes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row per window of each passage, with two independent hashes of its bytes."""
    one, two = _Rolling(), _Rolling()
    two.byte = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    for batch in slices(batches, "passage", 1 << 20):
        data, bounds = flat_bytes(batch.column("passage"))
        counts = np.diff(bounds) - width + 1
        starts = ragged(bounds[:-1], counts)
        row = np.repeat(np.arange(len(counts)), counts)
        first = np.asarray(batch.column("first"), dtype=np.int64)[row]
        yield pa.RecordBatch.from_arrays([
            batch.column("key").take(pa.array(row)), pa.array((first + starts - bounds[row]).astype(np.int32)),
            pa.array(one(data, width)[starts].view(np.int64)), pa.array(two(data, width)[starts].view(np.int64))],
            ["key", "start", "h1", "h2"])


def repeated_spans(texts: DataFrame, width: int, shard_bytes: int = SHARD_BYTES,
                   shared_anchor_runs: int = SHARED_ANCHOR_RUNS,
                   prepare: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter) -> DataFrame:
    """``key, copies, spans`` of texts with bytes covered by a ``width``-byte string that also starts elsewhere.

    ``texts`` has ``key`` (binary, equal exactly for equal bodies), ``owner``
    (long, any id) and ``body`` (UTF-8 bytes or other bytes without 0xFF).
    ``copies`` counts the rows of a key; if it is over 1, all windows of the
    body repeat and ``spans`` may lack them. ``spans`` is an array of
    ``start, end`` that may overlap. ``prepare`` may change the bodies of a
    task's batches right before they are read.

    Equal bodies are merged first, and of equal runs of windows only one is
    looked at further. Windows are grouped by an anchor that equal
    windows share; only anchors met twice keep their passages, which are dealt
    by anchor to shards of bounded size, and a suffix array of each shard
    finds the repeated windows. An anchor in more than ``shared_anchor_runs``
    passages would overfill a shard: its windows are counted by hash, which
    splits them over all tasks.
    """
    spark = texts.sparkSession
    runs = texts.mapInArrow(lambda b: _run_lists(prepare(b), width),
                            "key binary, owner long, runs array<struct<anchor:long,first:int,last:int,whole:long,recurs:boolean>>")
    unique = cut_lineage(runs.groupBy("key").agg(F.count("*").alias("copies"), F.min("owner").alias("owner"),
                                                 F.first("runs").alias("runs")))
    flat = unique.select("key", F.inline("runs"))
    shared = flat.groupBy("anchor").agg(F.count("*").alias("met"), F.max("recurs").alias("again")).filter(
        (F.col("met") > 1) | F.col("again")).select("anchor")
    alike = Window.partitionBy("anchor", "whole").orderBy("key", "first")
    every = cut_lineage(flat.drop("recurs").join(shared, "anchor").withColumns({
        "nth": F.row_number().over(alike), "more": F.lead("first").over(alike).isNotNull()}))
    equal = every.filter("nth > 1 or more").select("key", F.col("first").alias("start"), (F.col("last") + width).alias("end"))
    distinct = every.filter("nth = 1")
    common = cut_lineage(distinct.join(distinct.groupBy("anchor").agg(F.count("*").alias("met")), "anchor").select(
        "key", "anchor", "first", "last", "met"))
    size, hot = common.agg(F.sum(F.col("last") - F.col("first") + width), F.max("met")).first()
    wanted = common.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs")).join(
        unique.select("key", "owner"), "key")
    bodies = attach(texts.withColumnRenamed("owner", "_owner"), wanted.withColumnRenamed("key", "_key"),
                    (F.col("key") == F.col("_key")) & F.col("_owner").eqNullSafe(F.col("owner")),
                    F.size("runs") * 16 + 40, "inner").select("key", "body", "runs")
    passages = bodies.mapInArrow(lambda b: _passages(prepare(b), width), "key binary, anchor long, first int, passage binary")
    span_type = "key binary, start int, end int"
    if (hot or 0) > shared_anchor_runs:
        crowded = common.filter(F.col("met") > shared_anchor_runs).select("anchor").distinct()
        passages = cut_lineage(passages)
        windows = cut_lineage(passages.join(crowded, "anchor", "left_semi").select("key", "first", "passage").mapInArrow(
            lambda b: _window_hashes(b, width), "key binary, start int, h1 long, h2 long"))
        twice = windows.groupBy("h1", "h2").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
        counted = windows.join(twice, ["h1", "h2"]).select("key", "start", (F.col("start") + width).alias("end"))
        passages = passages.join(crowded, "anchor", "left_anti")
    else:
        counted = spark.createDataFrame([], span_type)
    shards = max(1, -(-int(size or 0) // shard_bytes))
    found = passages.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        lambda table: _shard_spans(table, width), span_type)
    spans = found.unionByName(counted).unionByName(equal).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    copied = unique.filter("copies > 1").select("key", "copies")
    return spans.join(copied, "key", "full").select("key", F.coalesce("copies", F.lit(1)).alias("copies"), "spans")
