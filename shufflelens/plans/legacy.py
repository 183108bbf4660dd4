"""Reloading and validating result files exported by the earlier tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.operators.extract import timed_links
from shufflelens.operators.filters import dedupe_lines
from shufflelens.sources.legacy import LEGACY_KINDS, legacy_rejections, load_legacy_kind
from shufflelens.tables import log_lines, read_table


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_exports")


def load_legacy_end_to_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported end-to-end timing rows bound by position."""
    return load_legacy_kind(_exports(spark, tables_dir), "end_to_end_result.csv")


def load_legacy_attempt_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported per-fetch size, duration and rate rows bound by position."""
    return load_legacy_kind(_exports(spark, tables_dir), "rate.csv")


def load_legacy_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported fetch-request rows bound by position (a URL with commas is cut at the first)."""
    return load_legacy_kind(_exports(spark, tables_dir), "srcToAttempt.csv")


def quarantine_legacy_exports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exported rows that fail their kind's schema, one reason each.

    With ``out_dir``, accepted rows are written per kind below
    ``<out_dir>/accepted/<kind>`` and the rejections to ``<out_dir>/quarantine``.
    """
    checked = legacy_rejections(_exports(spark, tables_dir))
    rejected = checked.filter(F.col("reason").isNotNull()).select("export_path", "line_no", "kind", "reason")
    if out_dir is None:
        return rejected
    accepted = checked.filter(F.col("reason").isNull()).drop("reason").cache()
    for kind in LEGACY_KINDS:
        load_legacy_kind(accepted.filter(F.col("kind") == kind), kind).write.mode("overwrite").parquet(
            f"{out_dir}/accepted/{kind}")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def link_regression_vs_legacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link's mean shuffle time now against the earlier tool's exported results."""
    legacy = (load_legacy_kind(_exports(spark, tables_dir), "end_to_end_result.csv")
              .filter(F.col("src").isNotNull() & F.col("dest").isNotNull() & F.col("time_ms").isNotNull())
              .groupBy("src", "dest").agg(F.count(F.lit(1)).alias("legacy_transfers"),
                                          F.avg("time_ms").alias("legacy_mean_ms")))
    current = (timed_links(dedupe_lines(log_lines(spark, tables_dir)))
               .groupBy("src", "dest").agg(F.count(F.lit(1)).alias("current_transfers"),
                                           F.avg("time_ms").alias("current_mean_ms")))
    return legacy.join(current, ["src", "dest"]).select(
        "src", "dest", "legacy_transfers", "legacy_mean_ms", "current_transfers", "current_mean_ms",
        F.when(F.col("legacy_mean_ms") != 0, F.col("current_mean_ms") / F.col("legacy_mean_ms")).alias("ratio"))
