"""Log health reports: volume, levels, errors, containers and ingest lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shufflelens.functions import epoch_ms, mask_digits, normalize_machine
from shufflelens.operators.filters import dedupe_lines, once_per_row, with_row_id
from shufflelens.operators.hosts import rack_of
from shufflelens.operators.quantiles import rank_quantile, values_at_ranks
from shufflelens.operators.records import with_records
from shufflelens.session import cut_lineage
from shufflelens.tables import log_lines, read_table

ONE_HOUR_MS = 3_600_000


def distinct_records(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Distinct log rows with their parsed fields (machine normalized; line and received_at kept)."""
    return with_records(dedupe_lines(log_lines(spark, tables_dir)), tz)


def identified_records(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """All log rows with their parsed fields, copies included; ``row_id`` tells them."""
    return with_records(with_row_id(log_lines(spark, tables_dir)), tz)


def _is(level: str):
    return F.col("level") == level


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def application_log_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application: lines, parsed, errors, warnings, machines, containers and time range."""
    rec = once_per_row(identified_records(spark, tables_dir), "application", "level", "machine", "container", "ts_ms", "received_at")
    return rec.groupBy("application").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(F.col("level").isNotNull()).alias("parsed_lines"),
        _count_if(_is("ERROR")).alias("error_lines"),
        _count_if(_is("WARN")).alias("warn_lines"),
        F.count_distinct("machine").alias("machines"),
        F.count_distinct("container").alias("containers"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.max("received_at").alias("last_received_at"))


def log_level_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per application, machine and level (unparsed lines under a null level)."""
    rec = once_per_row(identified_records(spark, tables_dir), "application", "machine", "level")
    return rec.groupBy("application", "machine", "level").agg(F.count(F.lit(1)).alias("lines"))


def container_log_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per container log file: lines, blank lines, bytes and the longest line in bytes."""
    rows = once_per_row(with_row_id(log_lines(spark, tables_dir)), "application", "container", "log_file",
                        F.octet_length("line").alias("size")).filter(F.col("container").isNotNull())
    size = F.col("size")
    return rows.groupBy("application", "container", "log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(size.isNull() | (size == 0)).alias("blank_lines"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.max(size), F.lit(0)).cast("bigint").alias("max_line_bytes"))


def _logged_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (log_lines(spark, tables_dir).filter(F.col("container").isNotNull())
            .select(F.col("container").alias("container_id")).distinct())


def containers_without_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated containers that left no log line at all."""
    containers = read_table(spark, tables_dir, "containers")
    return containers.join(_logged_containers(spark, tables_dir), "container_id", "left_anti").select(
        "container_id", "application", "node_id", "exit_status")


def logs_without_container_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers that wrote lines but are missing from the container records."""
    rows = once_per_row(with_row_id(log_lines(spark, tables_dir)), "application", "container", "machine").filter(
        F.col("container").isNotNull())
    known = read_table(spark, tables_dir, "containers").select(F.col("container_id").alias("container"))
    return (rows.join(known, "container", "left_anti")
            .groupBy("application", "container")
            .agg(F.min(normalize_machine(F.col("machine"))).alias("machine"), F.count(F.lit(1)).alias("lines")))


def container_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each allocated container with lifetime, exit status and its logging."""
    containers = read_table(spark, tables_dir, "containers")
    stats = (once_per_row(identified_records(spark, tables_dir), "container", "level", "ts_ms").filter(F.col("container").isNotNull())
             .groupBy(F.col("container").alias("container_id"))
             .agg(F.count(F.lit(1)).alias("lines"), _count_if(_is("ERROR")).alias("error_lines"),
                  F.min("ts_ms").alias("first_log_ms"), F.max("ts_ms").alias("last_log_ms")))
    alive = epoch_ms(F.col("finished_at")) - epoch_ms(F.col("allocated_at"))
    return containers.join(stats, "container_id", "left").select(
        "container_id", "application", "node_id", "exit_status", alive.alias("alive_ms"),
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("error_lines", F.lit(0)).alias("error_lines"),
        "first_log_ms", "last_log_ms")


_CONTAINER_ID = r"^container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)$"


def am_restarts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications whose master ran in two or more attempts, with the last master container."""
    ids = (read_table(spark, tables_dir, "containers").select(F.col("container_id").alias("id"))
           .unionByName(log_lines(spark, tables_dir).select(F.col("container").alias("id")))
           .filter(F.col("id").isNotNull()).distinct())
    masters = (ids.filter(F.col("id").rlike(_CONTAINER_ID)
                          & (F.regexp_extract("id", _CONTAINER_ID, 4) == "000001"))
               .select("id",
                       F.concat(F.lit("application_"), F.regexp_extract("id", _CONTAINER_ID, 1), F.lit("_"),
                                F.regexp_extract("id", _CONTAINER_ID, 2)).alias("application"),
                       F.regexp_extract("id", _CONTAINER_ID, 3).cast("decimal(38,0)").alias("attempt")))
    return (masters.groupBy("application")
            .agg(F.count_distinct("attempt").cast("int").alias("am_attempts"),
                 F.max_by("id", F.struct("attempt", "id")).alias("last_am_container"))
            .filter(F.col("am_attempts") >= 2))


def first_error_per_container_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ERROR line of every container that logged one."""
    # The least row is the same with and without its copies.
    errors = with_records(log_lines(spark, tables_dir)).filter(
        _is("ERROR") & F.col("container").isNotNull() & F.col("ts_ms").isNotNull())
    first = F.min_by(F.struct("machine", "log_file", "line_no", "ts_ms", "logger", "message"),
                     F.struct("ts_ms", "log_file", "line_no"))
    return errors.groupBy("application", "container").agg(first.alias("_f")).select(
        "application", "container", "_f.*")


def machine_error_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines per thousand lines for every machine, with its rack."""
    per = once_per_row(identified_records(spark, tables_dir), "machine", "level").groupBy("machine").agg(
        F.count(F.lit(1)).alias("lines"), _count_if(_is("ERROR")).alias("error_lines"))
    per = rack_of(per, read_table(spark, tables_dir, "cluster_hosts"), "machine", "rack")
    return per.select("machine", "rack", "lines", "error_lines",
                      (F.lit(1000.0) * F.col("error_lines") / F.col("lines")).alias("errors_per_1000"))


def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = identified_records(spark, tables_dir).filter(F.col("ts_ms").isNotNull())
    return once_per_row(rec, "machine", (epoch_ms(F.col("received_at")) - F.col("ts_ms")).alias("lag_ms"))


def ingest_lag_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each machine's lines reached the collector: median, p99, max and lines over an hour late."""
    lags = _lags(spark, tables_dir).select("machine", "lag_ms").cache()
    q = values_at_ranks(lags, "lag_ms", ["machine"], {"p50": rank_quantile(50), "p99": rank_quantile(99)})
    other = lags.groupBy("machine").agg(F.max("lag_ms").alias("max_lag_ms"),
                                        _count_if(F.col("lag_ms") > ONE_HOUR_MS).alias("late_lines"))
    return q.join(other, "machine").select(
        "machine", F.col("n").alias("lines"), F.col("p50").alias("p50_lag_ms"), F.col("p99").alias("p99_lag_ms"),
        "max_lag_ms", "late_lines")


def late_containers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers with lines that reached the collector more than an hour late.

    Until they are counted, rows carry 128 bits of hashes in place of their
    container's names, which would take most of a task's memory.
    """
    key = [F.xxhash64(F.lit(seed), "application", "container").alias(f"_k{seed}") for seed in (1, 2)]
    rec = identified_records(spark, tables_dir).filter(F.col("ts_ms").isNotNull() & F.col("container").isNotNull())
    late = (once_per_row(rec, *key, (epoch_ms(F.col("received_at")) - F.col("ts_ms")).alias("lag_ms"))
            .groupBy("_k1", "_k2")
            .agg(_count_if(F.col("lag_ms") > ONE_HOUR_MS).alias("late_lines"), F.count(F.lit(1)).alias("lines"),
                 F.max("lag_ms").alias("max_lag_ms"))
            .filter(F.col("late_lines") > 0))
    names = (read_table(spark, tables_dir, "log_lines").filter(F.col("container").isNotNull())
             .select("application", "container").distinct().select("*", *key))
    return names.join(late, ["_k1", "_k2"]).drop("_k1", "_k2")


def fetch_failures_by_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed shuffle connections per application, fetching machine and unreachable host."""
    prefix = "Failed to connect to "
    rec = identified_records(spark, tables_dir).filter(_is("WARN") & F.col("message").startswith(prefix))
    dest = F.regexp_extract(F.col("message"), "^" + prefix + "([^:, ]*)", 1)
    return once_per_row(rec, "application", F.col("machine").alias("src"), dest.alias("dest"), "ts_ms").groupBy("application", "src", "dest").agg(
        F.count(F.lit(1)).alias("failures"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))


def unusual_containers(records: DataFrame) -> DataFrame:
    """How far each container's mix of log messages is from that of its application, per log file.

    Messages are of one kind if they have the same logger, level and text but
    for its numbers. ``divergence`` is the relative entropy of the container's
    kinds to those of all containers that wrote such a file, itself included;
    ``own_lines`` counts its lines of kinds that no other of them logged.
    """
    group, kind = ["application", "log_file"], ["logger", "level", "template"]
    counts = records.filter(F.col("container").isNotNull() & F.col("level").isNotNull()).groupBy(
        *group, "container", "logger", "level", mask_digits(F.col("message")).alias("template")).agg(F.count("*").alias("n"))
    counts = cut_lineage(counts)
    usual = counts.groupBy(*group, *kind).agg(F.sum("n").alias("of_kind"), F.count("*").alias("containers"))
    totals = counts.groupBy(*group).agg(F.sum("n").alias("of_group"))
    whole = F.sum("n").over(Window.partitionBy(*group, "container"))
    shares = counts.withColumn("of_container", whole).join(usual, [*group, *kind]).join(totals, group)
    # Whole numbers up to the last division: equal shares give exactly 1, and so 0.
    ratio = F.col("n") * F.col("of_group").cast("double") / (F.col("of_kind") * F.col("of_container").cast("double"))
    return shares.groupBy(*group, "container").agg(
        F.sum("n").alias("lines"), F.count("*").alias("kinds"), F.sum(F.when(F.col("containers") == 1, F.col("n")).otherwise(0)).alias("own_lines"),
        F.greatest(F.lit(0.0), F.sum(F.col("n") / F.col("of_container") * F.log(ratio))).alias("divergence"))


def unusual_containers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers that logged something else than their application's others."""
    return unusual_containers(once_per_row(
        identified_records(spark, tables_dir).filter(F.col("level").isNotNull()), "application", "log_file", "container", "logger", "level",
        mask_digits(F.col("message")).alias("message")))
