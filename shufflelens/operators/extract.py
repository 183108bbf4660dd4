"""Typed fetcher events from log lines: completions, requests and 'freed' timings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shufflelens.functions import fetch_url, shuffle_time
from shufflelens.functions.fetch import fetch_metric_text, typed_metrics
from shufflelens.operators.filters import completed_fetch_lines, fetch_request_lines, freed_lines
from shufflelens.operators.records import materialize, with_records

HEAD = ["application", "container", "src", "ts_ms", "vertex", "thread_id"]


def _events(lines: DataFrame, tz: str, keep: tuple[str, ...], extractor, finish=None) -> DataFrame:
    extra = [k for k in keep if k != "message"]
    ev = materialize(with_records(lines, tz).withColumnRenamed("machine", "src")
                     .select(*HEAD, "message", *extra), "_x", extractor(F.col("message")))
    if finish is not None:
        ev = ev.withColumn("_x", finish(F.col("_x")))
    return ev.select(*HEAD, "_x.*", *keep)


def fetch_completions(lines: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Size, end time, duration and rate of each completed fetch line.

    ``keep`` names extra input columns to carry (for example ``message``).
    """
    return _events(completed_fetch_lines(lines), tz, keep, fetch_metric_text, typed_metrics)


def fetch_requests(lines: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Destination host and URL of each fetch request line."""
    return _events(fetch_request_lines(lines), tz, keep, fetch_url)


def end_to_end_timings(lines: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Source host and time from 'freed' lines; other 'freed' lines stay with null dest.

    ``src`` wrote the line and fetched; bytes flowed from ``dest`` to ``src``;
    ``ts_ms`` marks the end of the transfer.
    """
    return _events(freed_lines(lines), tz, keep, shuffle_time)


def timed_links(lines: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """End-to-end timings with known ``src``, ``dest`` and ``time_ms``."""
    return end_to_end_timings(lines, tz, keep).filter(
        F.col("src").isNotNull() & F.col("dest").isNotNull() & F.col("time_ms").isNotNull()
    )


def fetch_events(lines: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Completions (``_kind`` 1) and requests (``_kind`` 0) from one scan and one parse.

    Completion rows carry the fetch metrics, request rows ``dest`` and
    ``url``. A line that is both yields one row of each kind.
    """
    line = F.col("line")
    is_completion = (line.contains("Completed")
                     & (line.contains("CompressedSize") | line.contains("EndTime")
                        | line.contains("TimeTaken") | line.contains("Rate")))
    is_request = line.contains("for url")
    marked = lines.filter(is_completion | is_request).withColumn(
        "_kinds", F.filter(F.array(F.when(is_request, F.lit(0)), F.when(is_completion, F.lit(1))),
                           lambda k: k.isNotNull()))
    extra = [k for k in keep if k != "message"]
    ev = (with_records(marked, tz).withColumnRenamed("machine", "src")
          .select(*HEAD, "message", "_kinds", *extra)
          .withColumn("_kind", F.explode("_kinds")))
    completion = F.col("_kind") == 1
    ev = materialize(ev, "_mt", F.when(completion, fetch_metric_text(F.col("message"))))
    ev = materialize(ev.withColumn("_m", typed_metrics(F.col("_mt"))), "_u",
                     F.when(~completion, fetch_url(F.col("message"))))
    metrics = F.col("_m")
    url = F.col("_u")
    return ev.select(
        *HEAD, "_kind",
        F.when(completion, metrics["compressed_size"]).alias("compressed_size"),
        F.when(completion, metrics["end_time"]).alias("end_time"),
        F.when(completion, metrics["time_taken"]).alias("time_taken"),
        F.when(completion, metrics["rate"]).alias("rate"),
        F.when(~completion, url["dest"]).alias("dest"),
        F.when(~completion, url["url"]).alias("url"),
        *keep)
