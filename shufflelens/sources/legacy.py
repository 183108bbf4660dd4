"""Rows of the comma-separated result files written by the earlier tool.

Those files were written unquoted, so a field holding a comma was split on
reload. They are loaded here by position, exactly as their declared schemas
bind them, from a table of ``export_path, line_no, text`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shufflelens.functions import INTEGER_TEXT, to_long

# Declared layout of each exported file kind: column names in order and the
# 1-based positions that hold integers.
LEGACY_KINDS = {
    "machine_mapping.csv": (("id", "machine"), (1,)),
    "rate.csv": (("src", "ts_ms", "vertex", "thread_id", "compressed_size", "end_time", "time_taken", "rate"),
                 (2, 5, 6, 7)),
    "srcToAttempt.csv": (("src", "ts_ms", "vertex", "thread_id", "dest", "url"), (2,)),
    "end_to_end_result.csv": (("src", "ts_ms", "vertex", "thread_id", "dest", "time_ms"), (2, 6)),
    "end_to_end_result_for_plotting.csv": (("src_id", "ts_ms", "vertex", "thread_id", "dest_id", "time_ms"),
                                           (1, 2, 5, 6)),
}


def _text() -> Column:
    return F.regexp_replace(F.col("text"), "\r\\z", "")


def _fields() -> Column:
    return F.split(_text(), ",", -1)


def file_kind(path: Column) -> Column:
    """The last path component ending in '.csv', or null."""
    parts = F.filter(F.split(path, "/", -1), lambda p: p.endswith(".csv"))
    return F.get(parts, F.size(parts) - 1)


def load_legacy_kind(exports: DataFrame, kind: str) -> DataFrame:
    """Rows of one file kind bound by position; missing or empty fields null, extra fields dropped.

    Integer columns hold a value only when the field is an optional '-' and
    digits; text fields are kept exactly, leading spaces included.
    """
    names, int_positions = LEGACY_KINDS[kind]
    rows = exports.filter(F.array_contains(F.split(F.col("export_path"), "/", -1), kind)).filter(_text() != "")
    fields = _fields()
    cols = []
    for i, name in enumerate(names, start=1):
        raw = F.get(fields, i - 1)
        raw = F.when(raw != "", raw)
        cols.append((to_long(raw) if i in int_positions else raw).alias(name))
    return rows.select("export_path", "line_no", *cols)


def legacy_rejections(exports: DataFrame) -> DataFrame:
    """Adds ``kind`` and ``reason``: the first check a row fails, or null if it passes.

    Reasons: unknown_kind, empty, field_count, missing_value, bad_number.
    """
    kind = file_kind(F.col("export_path"))
    fields = _fields()
    expected = F.lit(None).cast("int")
    bad_number = F.lit(False)
    for k, (names, ints) in LEGACY_KINDS.items():
        expected = F.when(kind == k, F.lit(len(names))).otherwise(expected)
        k_bad = F.lit(False)
        for p in ints:
            k_bad = k_bad | ~F.get(fields, p - 1).rlike(INTEGER_TEXT)
        bad_number = F.when(kind == k, k_bad).otherwise(bad_number)
    reason = (F.when(kind.isNull() | expected.isNull(), "unknown_kind")
              .when(_text() == "", "empty")
              .when(F.size(fields) != expected, "field_count")
              .when(F.exists(fields, lambda f: f == ""), "missing_value")
              .when(bad_number, "bad_number"))
    return exports.withColumn("kind", kind).withColumn("reason", reason)
