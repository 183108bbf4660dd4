"""Column expressions for log text: all JVM-side, no Python per row."""

from shufflelens.functions.text import INTEGER_TEXT, epoch_ms, mask_digits, strip_controls, to_long
from shufflelens.functions.machines import normalize_machine
from shufflelens.functions.log4j import LOG4J_PATTERN, log4j_fields, parse_time_ms, thread_parts
from shufflelens.functions.fetch import (
    completed_attempt,
    fetch_metrics,
    fetch_url,
    shuffle_time,
    task_attempts,
    url_host,
)

__all__ = [
    "INTEGER_TEXT",
    "epoch_ms",
    "strip_controls",
    "to_long",
    "mask_digits",
    "normalize_machine",
    "LOG4J_PATTERN",
    "log4j_fields",
    "parse_time_ms",
    "thread_parts",
    "completed_attempt",
    "fetch_metrics",
    "fetch_url",
    "shuffle_time",
    "task_attempts",
    "url_host",
]
