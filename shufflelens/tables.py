"""Locations and schemas of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("application", T.StringType()),
    T.StructField("machine", T.StringType()),
    T.StructField("container", T.StringType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LOG_LINE_COLUMNS = [f.name for f in LOG_LINES_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_small_input(df: DataFrame, columns: list[str]) -> DataFrame:
    """Hash-spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large row group is read by a single task; parsing
    log text there would run on one core. When the scan plans fewer
    partitions than the default parallelism, rows are hash-partitioned on
    ``columns`` first (cheap filters on raw columns still run before the
    shuffle). A large table already scans as many splits and is returned
    untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *columns)
    return df


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log line table, spread over the cores when its file has too few splits."""
    return spread_small_input(read_table(spark, tables_dir, "log_lines"),
                              ["application", "container", "log_file", "line_no"])
