"""Exact rank-based quantiles without sorting whole groups in one task.

Values are first reduced to ``(group, value, count)`` by a partial hash
aggregate, so a group with billions of rows costs one row per distinct value.
Those rows are range-partitioned, ranked locally and shifted by the counts of
earlier ranges, which gives each value's rank interval; every requested rank
is matched to the value whose interval holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shufflelens.operators.joins import bounded_broadcast
from shufflelens.session import cut_lineage


def _ranked_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Distinct values per group with their rank interval ``(_lo, _hi]`` and the group size ``_n``.

    Value counts are range-partitioned on ``(group, value)``; Spark samples
    the boundaries, so even one huge group is cut into balanced ranges.
    Each range ranks its rows locally, and a table of one row per (range,
    group) supplies how many values of the group precede the range.
    """
    by = list(by)
    spark = df.sparkSession
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*by, F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(parts, *by, "_v")
              .withColumn("_part", F.spark_partition_id()))
    ranged = cut_lineage(ranged)
    local = (Window.partitionBy("_part", *by).orderBy("_v")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranged.withColumn("_local", F.sum("_c").over(local))
    totals = ranged.groupBy("_part", *by).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *by, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
                            F.sum("_t").over(Window.partitionBy(*by)).alias("_n"))
    out = ranked.join(bounded_broadcast(offsets), ["_part", *by])
    return (out.withColumn("_hi", F.col("_off") + F.col("_local"))
            .withColumn("_lo", F.col("_hi") - F.col("_c"))
            .select(*by, "_v", "_c", "_lo", "_hi", "_n"))


def values_at_ranks(df: DataFrame, value_col: str, by: Sequence[str],
                    ranks: dict[str, Column]) -> DataFrame:
    """One row per group with the value at each 1-based rank.

    ``ranks`` maps an output name to an expression of ``n`` (the group's
    non-null count, available as column ``_n``). Groups without values give
    no row.
    """
    ranked = _ranked_values(df, value_col, by)
    picks = [F.max(F.when((r > F.col("_lo")) & (r <= F.col("_hi")), F.col("_v"))).alias(name)
             for name, r in ranks.items()]
    return ranked.groupBy(*by).agg(F.max("_n").alias("n"), *picks)


def deciles(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """The 11 deciles 0.0, 0.1, ..., 1.0 as rows ``(by..., decile, value)``.

    Decile i is the mean of the values at ranks ``max(1, (n*i + 9) div 10)``
    and ``min(n, (n*i) div 10 + 1)`` of the ascending values (the R-2
    estimator): 1.5 for decile 1 of 1..10. Groups without values give no rows.
    """
    n = F.col("_n")
    ranks = {}
    for i in range(11):
        ranks[f"lo{i}"] = F.greatest(F.lit(1), F.floor((n * i + 9) / 10))
        ranks[f"hi{i}"] = F.least(n, F.floor(n * i / 10) + 1)
    wide = values_at_ranks(df, value_col, by, ranks)
    rows = F.array(*[F.struct(F.lit(i).alias("decile"),
                              ((F.col(f"lo{i}") + F.col(f"hi{i}")) / 2).cast("double").alias("value"))
                     for i in range(11)])
    return wide.select(*by, F.inline(rows))


def rank_quantile(numerator: int, denominator: int = 100) -> Column:
    """Rank ``ceil(q * n)`` (at least 1) for ``q = numerator / denominator``, in integers."""
    n = F.col("_n")
    return F.greatest(F.lit(1), F.floor((n * numerator + (denominator - 1)) / denominator))


def medians(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """``by, median`` of each group: the middle value, or the mean of the middle two."""
    n = F.col("_n")
    return values_at_ranks(df, value_col, by, {"_lo": F.floor((n + 1) / 2), "_hi": F.floor(n / 2) + 1}).select(
        *by, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
