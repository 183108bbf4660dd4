"""Resolve host names seen in logs (short, qualified, IP) to the host inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shufflelens.functions import strip_controls
from shufflelens.operators.joins import bounded_broadcast


def resolve_hosts(names: DataFrame, hosts: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``host, host_id, rack, matched_by`` to each row of ``names``.

    A name matches an inventory row whose host (stripped of white space)
    equals it exactly; else whose fqdn equals it ignoring case; else whose ip
    equals it exactly. Among several rows of the best kind the latest
    ``added_at`` wins (then the greatest id). Unmatched names get nulls.
    The inventory has one row per machine and is broadcast when small.
    """
    inv = hosts.select(strip_controls(F.col("host")).alias("_host"), F.col("host_id").cast("bigint").alias("_id"),
                       "rack", "added_at", F.lower("fqdn").alias("_fqdn"), "ip")
    distinct_names = names.select(F.col(name_col).alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    ways = [("host", "_host", F.col("_name")), ("fqdn", "_fqdn", F.lower(F.col("_name"))), ("ip", "ip", F.col("_name"))]
    inv_b = bounded_broadcast(inv)
    candidates = None
    for rank, (kind, key, name_expr) in enumerate(ways):
        side = inv_b.select(F.col(key).alias("_key"), "_host", "_id", "rack", "added_at")
        c = (distinct_names.withColumn("_key", name_expr).join(side, "_key")
             .select("_name", F.lit(kind).alias("matched_by"), F.lit(-rank).alias("_pref"),
                     "_host", "_id", "rack", "added_at"))
        candidates = c if candidates is None else candidates.unionByName(c)
    best = candidates.groupBy("_name").agg(F.max_by(
        F.struct(F.col("_host").alias("host"), F.col("_id").alias("host_id"), "rack", "matched_by"),
        F.struct("_pref", "added_at", "_id")).alias("_m"))
    return (names.join(best.withColumnRenamed("_name", name_col), name_col, "left")
            .withColumn("host", F.col("_m.host")).withColumn("host_id", F.col("_m.host_id"))
            .withColumn("rack", F.col("_m.rack")).withColumn("matched_by", F.col("_m.matched_by"))
            .drop("_m"))


def with_inventory_host(df: DataFrame, hosts: DataFrame, name_cols: dict[str, str]) -> DataFrame:
    """Add, for each ``{name column: new column}``, the inventory host that the name stands for, else the name itself.

    Names match as in :func:`resolve_hosts`. Only the inventory is looked up,
    so the names need not be collected first.
    """
    inv = hosts.select(strip_controls(F.col("host")).alias("_host"), F.lower("fqdn").alias("_fqdn"), "ip",
                       F.struct("added_at", F.col("host_id").cast("bigint")).alias("_age"))
    for key in ("_host", "_fqdn", "ip"):
        latest = bounded_broadcast(inv.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
            F.max_by("_host", "_age").alias("_found")))
        for name, out in name_cols.items():
            side = latest.select(F.col("_key").alias(f"{out}_key"), F.col("_found").alias(f"{out}{key}"))
            name_key = F.lower(name) if key == "_fqdn" else F.col(name)
            df = df.join(side, name_key == F.col(f"{out}_key"), "left").drop(f"{out}_key")
    for name, out in name_cols.items():
        ways = [f"{out}_host", f"{out}_fqdn", f"{out}ip"]
        df = df.withColumn(out, F.coalesce(*ways, name)).drop(*ways)
    return df


def rack_table(names: DataFrame, hosts: DataFrame, name_col: str = "name") -> DataFrame:
    """``name, rack`` for the distinct names: the resolved rack, 'unknown' if null, 'unresolved' if unmatched."""
    resolved = resolve_hosts(names.select(F.col(name_col).alias("name")).distinct(), hosts)
    return resolved.select(
        "name", F.when(F.col("matched_by").isNull(), "unresolved").when(F.col("rack").isNull(), "unknown")
        .otherwise(F.col("rack")).alias("rack"))


def rack_of(names: DataFrame, hosts: DataFrame, name_col: str, rack_col: str,
            racks: DataFrame | None = None) -> DataFrame:
    """Add ``rack_col``: the resolved rack, 'unknown' if the rack is null, 'unresolved' if no host matches.

    ``racks`` (from :func:`rack_table`) can be passed to resolve several name
    columns with one lookup table.
    """
    if racks is None:
        racks = bounded_broadcast(rack_table(names, hosts, name_col))
    lookup = racks.select(F.col("name").alias(name_col), F.col("rack").alias(rack_col))
    return names.join(lookup, name_col, "left").withColumn(
        rack_col, F.coalesce(F.col(rack_col), F.lit("unresolved")))
