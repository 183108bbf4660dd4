"""Bounded-memory frequency sketches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(counters: int):
    def shrink(table: dict[str, int]) -> dict[str, int]:
        # Subtract the (k+1)-th largest count from every counter and drop what
        # reaches zero. Each cut removes at least k+1 times its size from the
        # total, so no estimate falls more than N/(k+1) below its count.
        cut = sorted(table.values(), reverse=True)[counters]
        return {key: v - cut for key, v in table.items() if v > cut}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[str, int] = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for item, weight in pdf.groupby("item", sort=False)["w"].sum().items():
                table[item] = table.get(item, 0) + int(weight)
            if len(table) > 2 * counters:
                table = shrink(table)
        if len(table) > counters:
            table = shrink(table)
        # The task's row count travels with its summary, flagged, so the
        # total needs no second pass over the data.
        yield pd.DataFrame({"item": list(table.keys()) + [None], "est": list(table.values()) + [rows],
                            "is_total": [False] * len(table) + [True]})
    return run


def heavy_hitters(df: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items whose frequency may reach ``support`` of all rows, with estimated counts.

    Each task keeps a Misra-Gries summary of ``k = ceil(1/error)`` counters
    over its rows (pre-aggregated per Arrow batch) plus its row count, and
    the summaries are added up; the data is read once. An estimate is at most the true count and at most
    ``error * N`` below it, so every item with count ``>= support * N`` is
    returned and none below ``(support - error) * N``. Memory per task is
    O(k) whatever the number of distinct items.
    """
    k = int(-(-1 // error))
    summaries = (df.select(F.col(item).alias("item"), F.lit(1).cast("long").alias("w"))
                 .filter(F.col("item").isNotNull())
                 .mapInPandas(_misra_gries(k), "item string, est long, is_total boolean"))
    # At most k rows per task: small, read twice (total and items).
    merged = summaries.groupBy("is_total", "item").agg(F.sum("est").alias("est")).cache()
    total = merged.filter(F.col("is_total")).agg(F.sum("est")).scalar()
    return (merged.filter(~F.col("is_total") & (F.col("est") >= F.lit(support - error) * total))
            .select("item", "est"))
