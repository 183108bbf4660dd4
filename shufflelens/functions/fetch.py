"""Fields of the shuffle fetcher's messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shufflelens.functions.text import strip_controls, to_long

# Keys of a completion message, e.g. ``Completed fetch for attempt: a to MEMORY,
# CompressedSize=40, DecompressedSize=90,EndTime=1000, TimeTaken=7, Rate=0.05 MB/s``.
FETCH_METRIC_KEYS = ("CompressedSize", "EndTime", "TimeTaken", "Rate")

# ``h1:13562 freed by fetcher [Map_3] #6 in 26ms``: host before the port, and
# the word after the last `` in ``.
_FREED_PATTERN = r"^([^ :]+):[^ ]* freed by .* in ([^ ]+)"

# Host of a URL: after the scheme and an optional ``user@``; a bracketed IPv6
# host is kept whole.
_URL_HOST_PATTERN = r"^[A-Za-z0-9+.\-]+://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)"

_ATTEMPT_PATTERN = r"Completed fetch for attempt: ([^ ]*)"


_WS = r"\x00-\x20"


def _metric_pattern(key: str) -> str:
    # A comma-separated piece that, trimmed, is KEY=VALUE (key in any case)
    # with exactly one '=' and a value that is not blank. The leftmost match
    # is the first such piece.
    return rf"(?:^|,)[{_WS}]*(?i:{key})=([^,=]*[^,={_WS}][^,=]*)(?=,|\z)"


def fetch_metric_text(message: Column) -> Column:
    """A struct of the four metric values as logged text (trimmed), null where absent.

    The message splits on ','; a trimmed piece with exactly one '=' whose left
    side is a key (any case) binds the trimmed right side to it. Empty values
    are absent and the first piece per key wins, so missing, reordered or
    repeated keys never shift values into another column.
    """
    def value(key: str) -> Column:
        return strip_controls(F.nullif(F.regexp_extract(message, _metric_pattern(key), 1), F.lit("")))

    return F.struct(*[value(k).alias(n) for k, n in zip(
        FETCH_METRIC_KEYS, ("compressed_size", "end_time", "time_taken", "rate"))])


def typed_metrics(text: Column) -> Column:
    """Metric text (from :func:`fetch_metric_text`) typed: three integers and the rate as logged."""
    return F.struct(to_long(text["compressed_size"]).alias("compressed_size"),
                    to_long(text["end_time"]).alias("end_time"),
                    to_long(text["time_taken"]).alias("time_taken"),
                    text["rate"].alias("rate"))


def fetch_metrics(message: Column) -> Column:
    """A struct ``compressed_size, end_time, time_taken, rate`` from a completion message."""
    return typed_metrics(fetch_metric_text(message))


def url_host(url: Column) -> Column:
    """Host part of a URL, case kept; null when the URL has no scheme."""
    return F.when(url.rlike(_URL_HOST_PATTERN), F.regexp_extract(url, _URL_HOST_PATTERN, 1))


def fetch_url(message: Column) -> Column:
    """A struct ``dest, url`` from a fetch request message.

    The last space-separated token starting with ``url=`` gives the URL (kept
    whole, commas and inner ``url=`` included); ``dest`` is its host.
    """
    # Plain string search: the last ' url=' is found in the reversed text;
    # failing that, the first token may itself start with 'url='.
    from_end = F.instr(F.reverse(message), "=lru ")
    url = (F.when(from_end > 0, F.substring_index(F.substr(message, F.length(message) - from_end + 2), " ", 1))
           .when(message.startswith("url="), F.substring_index(F.substr(message, F.lit(5)), " ", 1)))
    return F.struct(url_host(url).alias("dest"), url.alias("url"))


def shuffle_time(message: Column) -> Column:
    """A struct ``dest, time_ms`` from a ``host:port freed by ... in 26ms`` message.

    Other messages with 'freed' give nulls; a time not in whole ms ('2s') gives
    a null time.
    """
    matches = message.rlike(_FREED_PATTERN)
    raw_time = F.regexp_replace(F.regexp_extract(message, _FREED_PATTERN, 2), r"ms\z", "")
    return F.struct(
        F.when(matches, F.regexp_extract(message, _FREED_PATTERN, 1)).alias("dest"),
        F.when(matches, to_long(raw_time)).alias("time_ms"),
    )


def completed_attempt(message: Column) -> Column:
    """The map attempt of a completion message: text after 'Completed fetch for attempt: ' up to a space."""
    return F.when(message.contains("Completed fetch for attempt: "),
                  F.regexp_extract(message, _ATTEMPT_PATTERN, 1))


def task_attempts(line: Column) -> Column:
    """The distinct task attempt ids, like ``attempt_1772_0002_1_03_000001_0``, that a line names anywhere.

    An id is ``attempt`` and one or more groups of ``_`` and digits, as many as follow.
    """
    # Digits and underscores are taken together and cut behind the last full group:
    # a pattern with a repeated group would need stack space for every one.
    found = F.regexp_extract_all(line, F.lit(r"attempt_[0-9][0-9_]*"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda a: F.regexp_replace(a, r"_(?:_.*)?$", "")))
