"""An index of the words in all logs: which files hold a term, without reading them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.operators.filters import dedupe_in_place
from shufflelens.tables import log_lines

# A term: ASCII letters, digits, '_' and anything beyond ASCII, as long a run as there is.
TERM = r"[A-Za-z0-9_\x{80}-\x{10FFFF}]+"

FILE = ["application", "container", "log_file"]


def index_terms(lines: DataFrame) -> DataFrame:
    """``term``, file, ``lines, first_line_no, last_line_no``: the distinct log rows that hold a term, per file.

    A row counts once for a term however often it holds it. Each task adds up
    its own rows first, so a term in every line costs one row per file and task.
    """
    terms = F.array_distinct(F.regexp_extract_all("line", F.lit(TERM), F.lit(0)))
    rows = lines.filter(F.col("container").isNotNull() & F.col("line").isNotNull())
    return rows.select(*FILE, "line_no", F.explode(terms).alias("term")).groupBy("term", *FILE).agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))


def write_log_index(index: DataFrame, index_dir: str) -> None:
    """Store the index sorted by term, replacing ``index_dir`` alone.

    Files hold ranges of terms, balanced by sampling and cut within common
    terms as well, so the smallest and greatest term that Parquet notes for
    each part of a file tell a lookup what to skip.
    """
    index.repartitionByRange("term", *FILE).sortWithinPartitions("term", *FILE).write.mode("overwrite").parquet(index_dir)


def find_files(spark: SparkSession, index_dir: str, terms: Sequence[str]) -> DataFrame:
    """The files that hold all ``terms`` somewhere, with the first and last line that holds any of them."""
    wanted = sorted(set(terms))
    held = spark.read.parquet(index_dir).filter(F.col("term").isin(wanted))
    return held.groupBy(*FILE).agg(F.count("*").alias("_n"), F.min("first_line_no").alias("first_line_no"),
                                   F.max("last_line_no").alias("last_line_no")).filter(F.col("_n") == len(wanted)).drop("_n")


def build_log_index_job(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """The index of all logs; with ``index_dir`` stored there and read back."""
    index = index_terms(dedupe_in_place(log_lines(spark, tables_dir)))
    if index_dir is None:
        return index
    write_log_index(index, index_dir)
    return spark.read.parquet(index_dir)
