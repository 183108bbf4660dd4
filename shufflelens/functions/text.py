"""Small text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a log writer's trim removes (space, tab,
# carriage return, line feed and the other control characters).
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))

# An integer field: an optional minus sign and ASCII digits, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(c, F.lit(CONTROL_CHARS))


def to_long(c: Column) -> Column:
    """Text that is an optional '-' and digits as a long; anything else, or overflow, as null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def mask_digits(c: Column) -> Column:
    """Replace every maximal run of ASCII digits by '#'."""
    return F.regexp_replace(c, "[0-9]+", "#")


def epoch_ms(c: Column) -> Column:
    """Milliseconds since 1970-01-01 of a wall-clock (zone-less) UTC timestamp, session zone ignored."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            c.cast("timestamp_ntz"))
