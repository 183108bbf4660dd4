"""Connected components of an edge list by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shufflelens.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that does not depend on their order."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``vertex, component``: each vertex labelled with the least vertex of its component.

    Each round first links every vertex's larger neighbours to the least vertex
    it knows, then its smaller ones. Long chains halve in every round, so few
    rounds are needed; they run until no edge changes. Rows with a null end
    are ignored; an edge from a vertex to itself names a component of its own.
    """
    known = edges.select(F.col(u).alias("a"), F.col(v).alias("b")).filter("a is not null and b is not null")
    known = cut_lineage(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    vertices = known.select(F.col("a").alias("vertex")).union(known.select("b")).distinct()
    links, before = known.filter("a != b"), None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(smaller.union(least.select("a", "m")).filter("a != b").distinct())
    return vertices.join(links.withColumnRenamed("a", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("b", "vertex").alias("component"))
