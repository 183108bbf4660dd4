"""A Merkle tree over a dataset: one root for all rows, and a short proof for each that it belongs to it.

Every row is a leaf, the hash of its columns. The leaves of a group (one
language, say) are ranked by key, and every ``8 ** DEPTH`` neighbours form a
block. The base-8 digits of a rank name its place: grouping the last digit away
nests eight rows in their parent, grouping the next one away nests eight of
those, up to one row per block. Walking back down, each child receives its
siblings from the struct that holds it, so proofs need no join with the leaves.
Blocks are the leaves of the next round, and the roots of the groups those of
the top tree. Only a row per block is ever joined: the path from its root up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shufflelens.llm.batches import attach
from shufflelens.session import cut_lineage

# Children of a node, and the digits of a rank that one block holds (8 ** 4 leaves).
ARITY = 8
DEPTH = 4

# A proof: the digests left and right of a node's ancestors, from the leaf up.
_STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the columns as text, each with its length in UTF-8 bytes in front; ``-`` stands for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf up and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def ranked(nodes: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``rank`` (from 0) and ``size``: a node's place in its tree by ``order``, and the nodes that the tree has.

    Nodes are sorted into ranges balanced by sampling, so a tree may span many
    tasks; a table with one row per range and tree tells how many come before.
    """
    nodes = cut_lineage(nodes)
    nodes = cut_lineage(nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn(
        "_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    starts = nodes.groupBy(part, F.col(tree).alias("_tree")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    by_tree = Window.partitionBy("_tree")
    starts = starts.select("_part", "_tree", (F.coalesce(F.sum("_n").over(by_tree.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(by_tree).alias("size"))
    same = (F.shiftright("_at", 33) == F.col("_part")) & F.col(tree).eqNullSafe(F.col("_tree"))
    return attach(nodes, starts, same, F.lit(40) + F.coalesce(F.octet_length(F.col("_tree").cast("string")), F.lit(0)), "inner").withColumn(
        "rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_tree", "_shift")


def roll_up(nodes: DataFrame, tree: str, kept: Sequence[str]) -> DataFrame:
    """``tree, size, rank, digest, below``: one row per block of ranked nodes, with its levels nested in ``below``.

    The last nodes of a tree may be fewer than eight; levels above the single
    node that remains of a tree are no levels and keep its digest.
    """
    digits = [f"_digit{level}" for level in range(DEPTH)]
    rows = nodes.select(tree, "size", F.struct("digest", *kept).alias("_node"), F.floor(F.col("rank") / ARITY**DEPTH).alias("_block"), *[
        F.floor(F.col("rank") / ARITY**level % ARITY).cast("int").alias(name) for level, name in enumerate(digits)])
    # All levels group by the block too, so this one shuffle serves them all.
    rows = rows.repartition(tree, "_block")
    for level in range(DEPTH):
        children = F.transform(F.sort_array(F.collect_list(F.struct(digits[level], "_node"))), lambda c: c["_node"])
        rows = rows.groupBy(tree, "size", "_block", *digits[level + 1:]).agg(children.alias("_below"))
        joined = F.array_join(F.transform("_below", lambda c: c["digest"]), "")
        rows = rows.withColumn("_node", F.struct(F.when(F.col("size") > ARITY**level, F.sha2(joined, 256)).otherwise(
            F.col("_below")[0]["digest"]).alias("digest"), F.col("_below").alias("below"))).drop("_below")
    return rows.select(tree, "size", F.col("_block").alias("rank"), "_node.*")


def _walk_down(blocks: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The nodes of ``blocks`` (rows with ``size``, ``below`` and the block's own ``proof``), each with its proof."""
    rows = blocks
    for level in reversed(range(DEPTH)):
        digests = F.transform("below", lambda c: c["digest"])
        step = lambda i: F.array(F.struct(
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
            F.array_join(F.slice(digests, i + 2, F.lit(ARITY)), "").alias("right")))
        placed = F.transform("below", lambda c, i: F.struct(c.alias("node"), F.when(
            F.col("size") > ARITY**level, step(i)).otherwise(F.array().cast(_STEPS)).alias("step")))
        rows = rows.select("size", "proof", *carried, F.explode(placed).alias("_child")).select(
            "size", F.concat("_child.step", "proof").alias("proof"), *carried, "_child.node.*")
    return rows


def _prove(nodes: DataFrame, tree: str, order: Sequence[str], kept: Sequence[str],
           above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``digest``, ``kept`` and ``tree`` of each node, its tree's digest ``top``, and ``proof`` up to ``root``.

    ``above`` turns the roots of the trees (``tree, top``) into ``tree, top, root, proof``.
    """
    rounds = [cut_lineage(roll_up(ranked(nodes, tree, order), tree, kept))]
    while rounds[-1].filter("rank > 0").limit(1).count():
        rounds.append(cut_lineage(roll_up(rounds[-1].select(
            tree, F.ceil(F.col("size") / ARITY**DEPTH).alias("size"), "rank", "digest", F.col("rank").alias("block")), tree, ["block"])))
    found = above(rounds[-1].select(tree, F.col("digest").alias("top"))).withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        side = found.select(F.col(tree).alias("_tree"), "block", "top", "root", "proof")
        same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("rank") == F.col("block"))
        placed = attach(blocks, side, same, F.lit(400) + 600 * F.size("proof"), "inner")
        found = _walk_down(placed, [tree, "top", "root"])
    return found


def manifest(rows: DataFrame, key: str, group: str, columns: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """``key, group, leaf, group_root, root, proof`` and ``kept`` for each row.

    A leaf is the digest of ``columns``. Leaves ascend by ``key`` within their
    ``group`` (nulls first, rows with one key by their digest), groups in byte
    order of their names (null first). Repeated rows are leaves of their own.
    ``fold(leaf, proof)`` gives ``root``, which any change of a row's columns breaks.
    """
    leaves = rows.select(F.col(group).cast("string").alias("_group"), F.struct(F.col(key).alias("key"), *kept).alias("row"),
                         leaf_digest([F.col(c) for c in columns]).alias("digest"), F.col(key).alias("_key"))

    def top_tree(roots: DataFrame) -> DataFrame:
        groups = roots.select(F.lit(0).alias("_all"), F.col("_group").alias("name"), F.col("top").alias("digest"))
        return _prove(groups, "_all", ["name"], ["name"], lambda root: root.select(
            "_all", "top", F.col("top").alias("root"), F.array().cast(_STEPS).alias("proof"))).select(
            F.col("name").alias("_group"), F.col("digest").alias("top"), "root", "proof")

    proved = _prove(leaves, "_group", ["_key", "digest"], ["row"], top_tree)
    return proved.select(F.col("row.key").alias(key), F.col("_group").alias(group), F.col("digest").alias("leaf"),
                         F.col("top").alias("group_root"), "root", "proof", *[F.col(f"row.{c}").alias(c) for c in kept])
