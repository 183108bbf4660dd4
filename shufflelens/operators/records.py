"""Log lines to typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shufflelens.functions import normalize_machine, parse_time_ms, strip_controls, thread_parts
from shufflelens.functions.log4j import log4j_packed, log4j_parts

RECORD_FIELDS = ["ts_ms", "level", "thread", "logger", "message", "vertex", "thread_id"]


def materialize(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed once per row, as the output of a one-row generator.

    Catalyst may copy a projected expression into every filter that uses it
    and push those filters towards the scan, evaluating an expensive parse
    several times per row. Predicates on a generator's output stay above the
    generator, so ``expr`` runs exactly once per row wherever filters on it
    come from (including not-null filters inferred from join keys).
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def with_records(lines: DataFrame, tz: str = "UTC", line_col: str = "line",
                 machine_col: str = "machine", date_col: str | None = None) -> DataFrame:
    """Normalize ``machine`` once and add the parsed fields of ``line``.

    Adds ``ts_ms, level, thread, logger, message, vertex, thread_id``, all null
    for lines that do not parse. Row count and other columns are unchanged.
    With ``date_col``, lines start with the time of day and that column
    (``yyyy-MM-dd``) has their date; without a date only ``ts_ms`` is null.
    """
    dated = date_col is None
    # The grammar's groups are materialized once per row; fields are cheap
    # lookups into them.
    parts = F.col("_parts")
    out = (
        materialize(lines, "_pk", F.struct(strip_controls(F.col(line_col)).alias("s"),
                                           log4j_packed(strip_controls(F.col(line_col)), dated).alias("p")))
        .withColumn("_parts", log4j_parts(F.col("_pk.s"), F.col("_pk.p"), dated))
        .withColumn(machine_col, normalize_machine(F.col(machine_col)))
        .withColumn("_time", strip_controls(F.get(parts, 0)))
        .withColumn("level", strip_controls(F.get(parts, 1)))
        .withColumn("thread", strip_controls(F.get(parts, 2)))
        .withColumn("logger", strip_controls(F.get(parts, 3)))
        .withColumn("message", strip_controls(F.get(parts, 4)))
        .withColumn("ts_ms", parse_time_ms(F.col("_time") if dated else F.concat(date_col, F.lit(" "), "_time"), tz))
        .withColumn("_thr", thread_parts(F.col("thread")))
        .withColumn("vertex", F.col("_thr.vertex"))
        .withColumn("thread_id", F.col("_thr.thread_id"))
    )
    return out.drop("_pk", "_parts", "_time", "_thr")


def parse_log_records(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """One typed record per log line, repeats kept."""
    return with_records(lines, tz).select(
        "application", "machine", "container", "log_file", "line_no", *RECORD_FIELDS
    )


def parse_separately_dated_lines(lines: DataFrame, date_col: str = "log_date", line_col: str = "short_line",
                                 tz: str = "UTC") -> DataFrame:
    """One typed record per line that carries only a time of day, its date given by ``date_col``."""
    return with_records(lines, tz, line_col, date_col=date_col).select(
        "application", "machine", "container", "log_file", "line_no", date_col, *RECORD_FIELDS)
