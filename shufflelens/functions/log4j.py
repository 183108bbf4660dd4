"""The log4j line grammar: ``<time> <level> [<thread>] <logger>: <message>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shufflelens.functions.text import strip_controls

# The grammar of one log line. It is searched for anywhere in the stripped line
# (leftmost match, greedy groups): junk before the time is skipped, the thread
# runs to the last '] ' that is followed by a logger and ': '.
LOG4J_PATTERN = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([^ ]*) \[(.*)\] ([^ ]*): (.*)$"

LOG4J_FIELDS = ("time", "level", "thread", "logger", "message")

# The time of a line, and of one whose date is kept elsewhere.
_DATED, _UNDATED = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}", r"\d\d:\d\d:\d\d,\d{3}"

# One regex pass fills all five groups: the whole line is rewritten to the
# groups joined by U+0001, behind a U+0002 flag that a stripped line can never
# start with. Lines that hold U+0001 themselves take the slower
# one-group-at-a-time path, so the split can never shift a field.
#
# The start of the grammar is an atomic group: in a line without inner line
# breaks, a thread that begins at the first possible '[' reaches as far as one
# that begins later, so a failed search need not try again and takes linear
# time. Lines with breaks take the slower path too.
_SEARCH = r"^(?>.*?({time}) ([^ ]*) \[)(.*)\] ([^ ]*): (.*)$"
_BREAKS = "\n\r\u0085\u2028\u2029"
_UNUSUAL = f"[\u0001{_BREAKS}]"
_PACKED = "\u0002$1\u0001$2\u0001$3\u0001$4\u0001$5"

# The slower path reads the line backwards. Its message ends the line and holds
# no break, and neither does the thread; only the level and the logger may. The
# leftmost match has the logger that holds the last break, if one does, else the
# last logger there is; either is found once and for all, then the thread reaches
# as far as a time allows. So this takes linear time as well.
_REST = r" \])([^{breaks}]*)\[ ([^ ]*) ({time})"
_LAST_BREAK_IN_LOGGER = r"^[{breaks}]?(?>([^{breaks}]*) :([^ {breaks}]*[{breaks}][^ ]*)" + _REST
_LAST_LOGGER = r"^[{breaks}]?(?>([^{breaks}]*?) :([^ ]*)" + _REST
_BACKWARDS = {_DATED: r"\d{3},\d\d:\d\d:\d\d \d\d-\d\d-\d{4}", _UNDATED: r"\d{3},\d\d:\d\d:\d\d"}

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS VV"

# Thread names like ``fetcher [Map_3] #6``: the vertex sits between the first
# '[' and the last ']'.
_THREAD_PATTERN = r"(?s)\[(.*)\](.*)"


def log4j_packed(stripped: Column, dated: bool = True) -> Column:
    """The stripped line rewritten to its five groups behind a U+0002 flag (unchanged if no match)."""
    return F.regexp_replace(stripped, _SEARCH.replace("{time}", _DATED if dated else _UNDATED), _PACKED)


def log4j_parts(stripped: Column, packed: Column | None = None, dated: bool = True) -> Column:
    """The five raw groups of the grammar as an array, or null; ``stripped`` is the stripped line.

    Pass ``packed`` as a column already holding :func:`log4j_packed` of the
    line, so the search runs once per row. With ``dated`` false, the time is a
    time of day.
    """
    if packed is None:
        packed = log4j_packed(stripped, dated)
    fast = F.when(packed.startswith("\u0002"), F.split(F.substring(packed, 2, 1 << 30), "\u0001", 5))
    backwards, slow = F.reverse(stripped), F.lit(None).cast("array<string>")
    for pattern in (_LAST_LOGGER, _LAST_BREAK_IN_LOGGER):
        pattern = pattern.replace("{breaks}", _BREAKS).replace("{time}", _BACKWARDS[_DATED if dated else _UNDATED])
        slow = F.when(backwards.rlike(pattern), F.array(*[
            F.reverse(F.regexp_extract(backwards, pattern, i)) for i in (5, 4, 3, 2, 1)])).otherwise(slow)
    return F.when(stripped.rlike(_UNUSUAL), slow).otherwise(fast)


def log4j_fields(line: Column) -> Column:
    """A struct ``time, level, thread, logger, message`` (each trimmed), or null.

    Null, empty and non-matching lines (stack traces, plain stderr, padded
    levels, empty messages) give null. For whole tables prefer
    :func:`shufflelens.operators.records.with_records`, which evaluates the
    search once per row.
    """
    parts = log4j_parts(strip_controls(line))
    return F.when(parts.isNotNull(), F.struct(
        *[strip_controls(F.get(parts, i)).alias(n) for i, n in enumerate(LOG4J_FIELDS)]))


def parse_time_ms(time_text: Column, tz: str = "UTC") -> Column:
    """``2014-09-25 18:02:07,830`` read as wall clock in ``tz``, in epoch ms.

    Impossible dates and malformed text give null; the session zone is not used.
    """
    return F.unix_millis(F.try_to_timestamp(F.concat(time_text, F.lit(" " + tz)), F.lit(_TIME_FORMAT)))


def thread_parts(thread: Column) -> Column:
    """A struct ``vertex, thread_id`` from a fetcher thread name.

    ``fetcher [Map_3] #6`` gives ``Map_3`` and ``#6``; the vertex is untrimmed,
    the thread id trimmed; both null when the name has no ``[...]``.
    """
    has = thread.rlike(_THREAD_PATTERN)
    return F.struct(
        F.when(has, F.regexp_extract(thread, _THREAD_PATTERN, 1)).alias("vertex"),
        F.when(has, strip_controls(F.regexp_extract(thread, _THREAD_PATTERN, 2))).alias("thread_id"),
    )
