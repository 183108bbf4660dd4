"""What hosts went through while they served or fetched shuffle data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.operators.extract import end_to_end_timings
from shufflelens.operators.filters import dedupe_lines
from shufflelens.operators.hosts import with_inventory_host
from shufflelens.operators.intervals import concurrency_peaks, count_events_within
from shufflelens.operators.records import with_records
from shufflelens.tables import log_lines, read_table


def serving_host_concurrency(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per serving host: its transfers, the most fetchers reading from it at once, when first, and its busy time.

    A transfer ends at its line's time. A fetcher is one thread of a container
    (``#6`` whatever host its name adds); it counts once, however many of its
    transfers overlap. All forms of a host's name are one host. Transfers
    without a destination, an end or a positive duration are left out.
    """
    timings = end_to_end_timings(lines).filter(F.col("dest").isNotNull() & F.col("ts_ms").isNotNull() & (F.col("time_ms") > 0))
    fetcher = F.struct("application", "container", "src", "vertex", F.substring_index("thread_id", " ", 1).alias("thread"))
    spans = with_inventory_host(timings, hosts, {"dest": "host"}).select(
        "host", fetcher.alias("fetcher"), (F.col("ts_ms") - F.col("time_ms")).alias("start"), F.col("ts_ms").alias("end"))
    return concurrency_peaks(spans, "host", "fetcher").select(
        "host", F.col("intervals").alias("transfers"), F.col("peak").alias("peak_fetchers"), F.col("peak_at").alias("peak_ts_ms"),
        F.col("busy").alias("busy_ms"))


def serving_host_concurrency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts overloaded by readers: fetchers at once at each host's busiest moment."""
    return serving_host_concurrency(dedupe_lines(log_lines(spark, tables_dir)), read_table(spark, tables_dir, "cluster_hosts"))


def transfer_problems(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each complete transfer with the WARN and ERROR lines that its two hosts logged while it ran.

    Lines of any application count, the first and last millisecond included.
    All forms of a host's name are one host.
    """
    timings = end_to_end_timings(lines).dropna(subset=["src", "dest", "ts_ms", "time_ms"])
    spans = with_inventory_host(timings, hosts, {"src": "reader", "dest": "server"}).withColumn(
        "start", F.col("ts_ms") - F.col("time_ms")).withColumn("end", F.col("ts_ms"))
    # The level stands in the line as written, so most lines need no parsing.
    suspects = lines.filter(F.col("line").contains("WARN") | F.col("line").contains("ERROR"))
    problems = with_records(suspects).filter(F.col("level").isin("WARN", "ERROR") & F.col("ts_ms").isNotNull())
    events = with_inventory_host(problems.select("machine", "ts_ms"), hosts, {"machine": "place"}).select(
        "place", F.col("ts_ms").alias("at"))
    return count_events_within(spans, events, {"reader": "reader_problems", "server": "server_problems"}).select(
        "application", "container", "src", "dest", "vertex", "thread_id", "ts_ms", "time_ms", "reader_problems", "server_problems")


def transfer_problems_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings and errors of both hosts during every shuffle transfer."""
    return transfer_problems(dedupe_lines(log_lines(spark, tables_dir)), read_table(spark, tables_dir, "cluster_hosts"))
