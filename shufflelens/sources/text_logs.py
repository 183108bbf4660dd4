"""Downloaded plain-text container logs laid out as ``<root>/<application>/<machine>/<container>/<log_file>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shufflelens.operators.joins import bounded_broadcast


def _path_part(part: Column) -> Column:
    """A part of a file's address as the name it stands for; a plus sign is itself."""
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))


def read_text_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per line: path parts, the 1-based line number in its file, and the text.

    Lines end at '\\n' only; one trailing carriage return is removed and
    empty lines are rows. Large files are split across tasks. As in Spark's
    ``zipWithIndex``, a first pass counts the lines of each split; one row per
    split then shifts the row ids of the second pass to line numbers, so the
    text is not shuffled.
    """
    raw = (spark.read.option("lineSep", "\n").option("wholetext", "false").text(f"{root}/*/*/*/*")
           .select(F.regexp_replace("value", "\r\\z", "").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"))
           # 128 bits of hashes name a split in less room than its path.
           .select("*", *[F.xxhash64(F.lit(seed), "_path", "_block").alias(f"_s{seed}") for seed in (1, 2)]))
    counts = raw.groupBy("_path", "_block", "_s1", "_s2").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_s1", "_s2", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    parts = F.split(F.col("_path"), "/")
    n = F.size(parts)
    return (raw.join(bounded_broadcast(shifts), ["_s1", "_s2"])
            .select(_path_part(F.get(parts, n - 4)).alias("application"),
                    _path_part(F.get(parts, n - 3)).alias("machine"),
                    _path_part(F.get(parts, n - 2)).alias("container"),
                    _path_part(F.get(parts, n - 1)).alias("log_file"),
                    (F.col("_row") + F.col("_shift")).alias("line_no"), "line"))
