"""Group documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shufflelens.llm.batches import LOWER, SPACE, attach, chunk_codes, flat_bytes, ragged, release_memory, slices
from shufflelens.operators.graph import connected_components
from shufflelens.session import cut_lineage
from shufflelens.tables import read_table

# Words of an n-gram, and least similarity (percent of the union) of a link.
WORDS = 5
PERCENT = 80

# Counters of the table that tells rare n-grams from common ones, and of one of its rows.
COUNTERS = 1 << 21
COUNTER_ROW = 1 << 15

# Input tasks whose counters are added up by one group.
ADDED_TASKS = 1024

# Documents compared in one go, and bytes of their n-grams dealt to one task, about.
MEMBERS = 1024
SHARD_BYTES = 8 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64((1 << 48) - 1)


def _ngram_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text, repeats included, and where each text begins.

    A text with fewer words has one n-gram, its whole sequence.
    """
    data, bounds = flat_bytes(column)
    codes, firsts, pieces = chunk_codes(LOWER[data], bounds)
    body, ends = flat_bytes(pieces)
    blank = np.zeros(len(pieces), np.int64)
    if len(pieces):
        blank = np.add.reduceat(SPACE[body], ends[:-1]).astype(np.int64)
    plain = np.array([hash_ for hash_ in pd.util.hash_array(
        np.array([p.lstrip(b" \t\n\v\f\r").decode("utf-8", "surrogateescape") for p in pieces.to_pylist()] or [""], object),
        categorize=False)], np.uint64)[:len(pieces)]
    is_word = (np.diff(ends) > blank)[codes] if len(codes) else np.zeros(0, bool)
    before = np.r_[0, np.cumsum(is_word)]
    starts = before[firsts]
    word = plain[codes[is_word]] if len(codes) else np.zeros(0, np.uint64)
    count = np.diff(starts)
    grams = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    hashes = np.zeros(len(word), np.uint64)
    short = np.repeat(count < words, count)
    reach = np.repeat(starts[1:], count) - np.arange(len(word))
    for step in range(words):
        at = np.minimum(np.arange(len(word)) + step, max(len(word) - 1, 0))
        mixed = (hashes ^ word[at]) * _MIX + np.uint64(step + 1)
        hashes = np.where(reach > step, mixed ^ (mixed >> np.uint64(31)), hashes)
    hashes = np.where(short, hashes * _MIX + np.uint64(77), hashes)
    return hashes[ragged(starts[:-1], grams)], np.r_[0, np.cumsum(grams)]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches, "text", 4 << 20):
        total += np.bincount(_slot(_ngram_hashes(batch.column("text"), words)[0]), minlength=COUNTERS)
    total = np.minimum(total, 2**32 - 1).astype(np.uint32).reshape(-1, COUNTER_ROW)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], ["part", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(row, np.uint32).astype(np.uint64) for row in table.column("counts").to_pylist())
    return pa.table({"part": table.column("part")[:1], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})


def _ranked_sets(column: pa.Array, words: int, levels: np.ndarray) -> list[np.ndarray]:
    """The distinct n-grams of each text, rare ones first.

    An n-gram is a number whose upper 16 bits grow with the count of its slot,
    so the order is the same in every text.
    """
    hashes, starts = _ngram_hashes(column, words)
    ranked = (levels[_slot(hashes)].astype(np.uint64) << np.uint64(48)) | ((hashes >> np.uint64(8)) & _LOW)
    return [np.unique(ranked[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def _prefix(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1 if size else 0


def _signatures(batches: Iterator[pa.RecordBatch], words: int, percent: int, levels) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        sets = _ranked_sets(batch.column("text"), words, levels.value)
        heads = [s[:_prefix(len(s), percent)] for s in sets]
        ends = np.r_[0, np.cumsum([len(h) for h in heads])].astype(np.int32)
        flat = np.concatenate(heads).view(np.int64) if heads else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_vertex(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
            ["doc_id", "n", "vertex", "prefix"])


def _vertex(ngrams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _members(batches: Iterator[pa.RecordBatch], words: int, levels) -> Iterator[pa.RecordBatch]:
    """The whole sets of documents that share a rare n-gram with another, once per task for repeated rows."""
    seen = set()
    for batch in slices(batches, "text", 4 << 20):
        sets = _ranked_sets(batch.column("text"), words, levels.value)
        new = []
        for ngrams, vertex in zip(sets, batch.column("vertex").to_pylist(), strict=True):
            new.append(vertex not in seen and _vertex(ngrams) == vertex)
            if new[-1]:
                seen.add(vertex)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("vertex", "hubs", "seats")), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["vertex", "hubs", "seats", "ngrams"]).filter(pa.array(new, pa.bool_()))


def _suffix_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Most n-grams that two sets can share, from how many lie on each side of a middle one."""
    middle = one[len(one) // 2]
    a, b = len(one) // 2, int(np.searchsorted(other, middle))
    return min(a, b) + min(len(one) - a, len(other) - b)


def _group_links(hub: int, vertices, hubs, sets, probe, percent: int) -> list[tuple[int, int]]:
    """Links that join the members of one group as all links among them would.

    Pairs come from common prefix n-grams and pass the length, positional and
    suffix filters before their sets are compared. A pair belongs to the group
    of the least hub that both have, and pairs already joined are skipped. With
    ``probe`` set for some members, only pairs of a probe and another count.
    """
    size = np.array([len(s) for s in sets])
    per = np.array([_prefix(len(s), percent) for s in sets])
    ngram = np.concatenate([s[:k] for s, k in zip(sets, per, strict=True)])
    place = ragged(np.zeros(len(sets), np.int64), per)
    owner = np.repeat(np.arange(len(sets)), per)
    lower = [h[h < hub] for h in hubs]
    low_hub, low_owner = np.concatenate(lower), np.repeat(np.arange(len(sets)), [len(h) for h in lower])
    order = np.lexsort((owner, ngram))
    listed = ngram[order]
    begins = np.r_[0, np.cumsum(per)]
    part = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        mine = slice(begins[i], begins[i + 1])
        low, high = np.searchsorted(listed, ngram[mine]), np.searchsorted(listed, ngram[mine], "right")
        entry = order[ragged(low, high - low)]
        source = np.repeat(np.arange(begins[i], begins[i + 1]), high - low)
        by_ngram = np.argsort(ngram[source], kind="stable")
        entry, source = entry[by_ngram], source[by_ngram]
        _, first = np.unique(owner[entry], return_index=True)
        entry, source = entry[first], source[first]
        other = owner[entry]
        need = -(-percent * (size[i] + size[other]) // (100 + percent))
        elsewhere = np.zeros(len(sets), bool)
        if len(lower[i]):
            elsewhere[low_owner[np.isin(low_hub, lower[i])]] = True
        keep = (~elsewhere[other] & (part[other] != part[i])
                & (100 * size[other] >= percent * size[i]) & (100 * size[i] >= percent * size[other])
                & (np.minimum(size[i] - place[source], size[other] - place[entry]) >= need))
        keep &= (probe[other] != probe[i]) & probe[i] if probe.any() else other < i
        other, need = other[keep], need[keep]
        bound = np.array([_suffix_bound(sets[i], sets[j]) for j in other], np.int64)
        other, need = other[bound >= need], need[bound >= need]
        for at in range(0, len(other), 256):
            some = other[at:at + 256]
            joined = np.concatenate([sets[j] for j in some])
            spot = np.minimum(np.searchsorted(sets[i], joined), size[i] - 1)
            common = np.add.reduceat(sets[i][spot] == joined, np.r_[0, np.cumsum(size[some])[:-1]])
            for j in some[common >= need[at:at + 256]]:
                if part[i] != part[j]:
                    part[part == part[j]] = part[i]
                    links.append((int(vertices[i]), int(vertices[j])))
    return links


def _shard_links(table: pa.Table, percent: int) -> pa.Table:
    """Links of all groups of a shard; a member that a split group leaves apart from its hub is linked to null."""
    release_memory()
    rows = table.to_pandas()
    links, apart = [], []
    for (hub, _, parts, _), group in rows.groupby(["hub", "part", "parts", "probes"], sort=False):
        group = group.drop_duplicates("vertex")
        vertices = group["vertex"].to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in group["ngrams"]]
        probe = group["probe"].to_numpy(bool)
        found = _group_links(hub, vertices, list(group["hubs"]), sets, probe, percent)
        links += [(hub, a, b) for a, b in found]
        if parts > 1 and not probe.any():
            near = {hub}
            for _ in found:
                grown = near | {a for a, b in found if b in near} | {b for a, b in found if a in near}
                if len(grown) == len(near):
                    break
                near = grown
            apart += [(hub, v, None) for v in vertices if v not in near]
    found = links + apart
    return pa.table({k: pa.array([row[at] for row in found], pa.int64()) for at, k in enumerate(("hub", "a", "b"))})


def _compare(texts: DataFrame, seats: DataFrame, least: DataFrame, words: int, percent: int, levels) -> DataFrame:
    """Links of the groups that ``seats`` names; each set goes from its text straight to the groups of its document."""
    size = seats.agg(F.sum(8 * F.col("n").cast("long"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    side = seats.groupBy("vertex").agg(
        F.first("hubs").alias("hubs"), F.collect_list(F.struct("hub", "part", "parts", "probes", "probe")).alias("seats"))
    found = attach(texts, side.join(least, "vertex"), F.col("doc_id").eqNullSafe(F.col("least")),
                   24 + 8 * F.size("hubs") + 32 * F.size("seats"), "inner").select("text", "vertex", "hubs", "seats")
    kinds = {f.name: f.dataType.simpleString() for f in found.schema}
    sets = found.mapInArrow(lambda b: _members(b, words, levels), ", ".join(
        f"{c} {kinds[c]}" for c in ("vertex", "hubs", "seats")) + ", ngrams binary")
    return sets.select("vertex", "hubs", "ngrams", F.inline("seats")).groupBy(
        F.pmod(F.xxhash64("hub", "part", "probes"), F.lit(shards)).alias("shard")).applyInArrow(
        lambda table: _shard_links(table, percent), "hub long, a long, b long")


def _may_link(one: Column, other: Column, percent: int) -> Column:
    """Whether two sets can link, by their sizes ``n`` and numbers of prefix n-grams met elsewhere ``k``.

    Common n-grams lie in both prefixes or beyond the end of one of them.
    """
    beyond = F.greatest(*(F.ceil(percent * s["n"] / 100) - 1 for s in (one, other)))
    return ((one["vertex"] != other["vertex"])
            & (100 * one["n"] >= percent * other["n"]) & (100 * other["n"] >= percent * one["n"])
            & ((100 + percent) * (F.least(one["k"], other["k"]) + beyond) >= percent * (one["n"] + other["n"])))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, members: int = MEMBERS) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents joined by links between nearly equal sets of word n-grams.

    Two documents link when their common n-grams are at least ``percent`` of
    all n-grams of both. ``component_id`` is the least doc_id that links
    reach. A text without words (or null) has no n-grams and no links; one
    with fewer than ``words`` words has its whole sequence as one n-gram.
    Repeated rows are documents like any other; other columns are ignored.

    Equal sets are merged first. In an order with rare n-grams first, linked
    sets share one of their first n-grams (the prefix), so only prefixes are
    joined, and an n-gram counts only for documents with another of like size.
    Documents that share a prefix n-gram meet in the group of the n-gram's
    hub, if their sizes and numbers of shared n-grams leave a link possible. A
    group of over ``members`` documents is split, each part with the hub, and
    only documents not joined to the hub meet the other parts.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    counts_type = "part int, counts binary"
    # Tasks are added up in two levels, so no group meets the tables of all of them.
    counted = texts.select("text").mapInArrow(lambda b: _count(b, words), counts_type).groupBy(
        "part", F.floor(F.spark_partition_id() / ADDED_TASKS)).applyInArrow(_add, counts_type).groupBy(
        "part").applyInArrow(_add, counts_type).collect()
    counts = np.concatenate([np.frombuffer(r.counts, np.uint32) for r in sorted(counted, key=lambda r: r.part)] or [
        np.zeros(COUNTERS, np.uint32)])
    levels = spark.sparkContext.broadcast((np.log2(counts + 1.0) * 1024).astype(np.uint16))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = cut_lineage(texts.mapInArrow(lambda b: _signatures(b, words, percent, levels),
                                          f"doc_id {kind}, n long, vertex long, prefix array<long>"))
    unique = signed.filter("n > 0").groupBy("vertex").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    listed = unique.select("vertex", F.col("n").cast("int").alias("n"), F.explode("prefix").alias("ngram"))
    by_size = Window.partitionBy("ngram").orderBy("n")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    near = listed.withColumn("hub", F.min("vertex").over(Window.partitionBy("ngram"))).withColumn("near", F.coalesce(
        100 * smaller >= percent * F.col("n"), F.lit(False)) | F.coalesce(100 * F.col("n") >= percent * larger, F.lit(False)))
    met = near.filter("near").groupBy("vertex").agg(
        F.first("n").cast("long").alias("n"), F.count("*").alias("k"), F.collect_set("hub").alias("hubs"))
    grouped = cut_lineage(met).withColumn("hub", F.explode("hubs"))
    least = cut_lineage(signed.filter("n > 0").groupBy("vertex").agg(F.min("doc_id").alias("least")))

    large = grouped.groupBy("hub").count().filter(F.col("count") > members).select(
        "hub", F.ceil(F.col("count") / members).cast("int").alias("parts"))
    parted = attach(grouped, large, "hub", F.lit(16)).withColumn("parts", F.coalesce("parts", F.lit(1)))
    whole = parted.filter("parts = 1").groupBy("hub").agg(F.collect_list(F.struct("vertex", "n", "k", "hubs")).alias("all"))
    likely = whole.select("hub", F.inline(F.filter(
        "all", lambda one: F.exists("all", lambda other: _may_link(one, other, percent)))))
    parted = cut_lineage(parted.filter("parts > 1").select("hub", "vertex", "n", "k", "hubs", "parts").union(
        likely.select("hub", "vertex", "n", "k", "hubs", F.lit(1))))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.pmod(F.xxhash64("vertex"), F.col("parts")).cast("int")
    columns = ["hub", "part", "parts", "probes", "probe", "vertex", "n", "hubs"]
    first = parted.withColumns({"probe": F.lit(False), "probes": F.lit(0)}).withColumn(
        "part", F.explode(F.when(F.col("vertex") == F.col("hub"), every).otherwise(F.array(own)))).select(columns)
    found = cut_lineage(_compare(texts, first, least, words, percent, levels))
    links = found.filter("b is not null").select("a", "b")
    apart = found.filter("b is null").select("hub", F.col("a").alias("vertex")).distinct()
    left = apart.groupBy("hub").agg(F.ceil(F.count("*") / members).cast("int").alias("blocks"))
    if not left.isEmpty():
        block = F.pmod(F.xxhash64("vertex", F.lit(1)), F.col("blocks")).cast("int")
        split = parted.join(left, "hub")
        probes = split.join(apart, ["hub", "vertex"], "left_semi").withColumns(
            {"probe": F.lit(True), "probes": block}).withColumn("part", F.explode(every)).filter(F.col("part") != own)
        others = split.withColumns({"probe": F.lit(False), "part": own}).withColumn(
            "probes", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        seats = cut_lineage(probes.select(columns).union(others.select(columns)))
        links = links.union(_compare(texts, seats, least, words, percent, levels).select("a", "b"))

    joined = connected_components(links, "a", "b").withColumnRenamed("vertex", "_vertex")
    reached = joined.join(least, F.col("_vertex") == F.col("vertex"))
    # Most texts may be copies of one, or lie in one component: what they need to know goes to them where it can.
    named = attach(reached, reached.groupBy("component").agg(F.min("least").alias("component_id")), "component", F.lit(16), "inner").select(
        "vertex", "component_id")
    classes = least.join(named, "vertex", "left").select("vertex", F.coalesce("component_id", "least").alias("component_id"))
    return attach(signed.filter("n > 0"), classes, "vertex", F.lit(16), "inner").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        signed.filter("n = 0").select("doc_id", "n", "doc_id"))


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
