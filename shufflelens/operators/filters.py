"""Line filters. Marker filters run on the raw line before any parsing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shufflelens.operators.joins import MAX_BROADCAST_BYTES
from shufflelens.tables import LOG_LINE_COLUMNS


def whole_match(c: Column, pattern: str) -> Column:
    """True when the Java regex covers the whole text ('.' stops at line terminators)."""
    return c.rlike(r"\A(?:" + pattern + r")\z")


def grep_lines(lines: DataFrame, all_of: Sequence[str] = (), any_of: Sequence[str] = (),
               line_col: str = "line") -> DataFrame:
    """Keep lines matching every ``all_of`` pattern and, if given, one ``any_of`` pattern.

    Matches are whole-line and case-sensitive; null lines never match.
    """
    line = F.col(line_col)
    cond = line.isNotNull()
    for p in all_of:
        cond = cond & whole_match(line, p)
    if any_of:
        cond = cond & reduce(lambda a, b: a | b, [whole_match(line, p) for p in any_of])
    return lines.filter(cond)


def completed_fetch_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines naming a completed fetch and at least one of its metrics."""
    line = F.col(line_col)
    return lines.filter(
        line.contains("Completed")
        & (line.contains("CompressedSize") | line.contains("EndTime")
           | line.contains("TimeTaken") | line.contains("Rate"))
    )


def fetch_request_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines of fetch requests (``for url``)."""
    return lines.filter(F.col(line_col).contains("for url"))


def freed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines containing 'freed', shuffle or not."""
    return lines.filter(F.col(line_col).contains("freed"))


def with_row_id(lines: DataFrame) -> DataFrame:
    """Add ``row_id``, 128 bits of hashes of the whole row: copies of a row share it, other rows have their own."""
    marks = [*LOG_LINE_COLUMNS, *[F.col(c).isNull() for c in LOG_LINE_COLUMNS]]
    return lines.withColumn("row_id", F.struct(*[F.xxhash64(F.lit(seed), *marks).alias(f"h{seed}") for seed in (1, 2)]))


def once_per_row(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``lines``, counting the copies of a row (equal ``row_id``) once.

    Only these columns and the id are shuffled, so a report over all lines does
    not move or hold their text.
    """
    # Two plain numbers take half the memory of a struct that holds them.
    rows = lines.select(F.col("row_id.h1").alias("_h1"), F.col("row_id.h2").alias("_h2"), *columns)
    return rows.distinct().drop("_h1", "_h2")


def dedupe_lines(lines: DataFrame, columns: Sequence[str] = tuple(LOG_LINE_COLUMNS)) -> DataFrame:
    """One copy of each row delivered more than once (all columns compared, nulls equal).

    Deduplication is a hash aggregate on the full row, so it spreads evenly
    even when one machine or container wrote most of the lines. Apply row
    filters first: Spark pushes them below the aggregate and only the
    survivors are shuffled.
    """
    return lines.select(*columns).dropDuplicates()


def dedupe_in_place(lines: DataFrame) -> DataFrame:
    """:func:`dedupe_lines` for jobs that keep most of the text: only rows that may be copies are shuffled.

    A row whose hash no other row has is no copy and stays where it is; the
    others are compared whole. The shared hashes are counted first, and where
    they are too many to broadcast, all rows are shuffled.
    """
    marks = [*LOG_LINE_COLUMNS, *[F.col(c).isNull() for c in LOG_LINE_COLUMNS]]
    marked = lines.select(*LOG_LINE_COLUMNS, F.xxhash64(*marks).alias("_hash"))
    shared = marked.groupBy("_hash").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("_hash").cache()
    if 16 * shared.count() > MAX_BROADCAST_BYTES:
        return dedupe_lines(lines)
    alone = marked.join(F.broadcast(shared), "_hash", "left_anti").select(*LOG_LINE_COLUMNS)
    return alone.unionByName(dedupe_lines(marked.join(F.broadcast(shared), "_hash", "left_semi")))
