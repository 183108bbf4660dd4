"""A lasting daily history of link times, fed by deliveries that may come in any order and more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.functions import strip_controls
from shufflelens.operators.extract import timed_links
from shufflelens.operators.filters import dedupe_lines
from shufflelens.operators.hosts import with_inventory_host
from shufflelens.session import fresh_path
from shufflelens.sources.legacy import load_legacy_kind
from shufflelens.tables import log_lines, read_table

DAY_MS = 86_400_000


def daily_links(transfers: DataFrame, hosts: DataFrame, delivery: Column, legacy: bool) -> DataFrame:
    """Per ``delivery``, day and link: how many transfers there were, their summed and their greatest time.

    Host names lose surrounding blanks and stand for their inventory host.
    """
    known = transfers.dropna(subset=["src", "dest", "ts_ms", "time_ms"]).withColumns(
        {"src": strip_controls(F.col("src")), "dest": strip_controls(F.col("dest")), "delivery": F.md5(delivery)})
    named = with_inventory_host(known, hosts, {"src": "reader", "dest": "server"})
    day = (F.floor(F.col("ts_ms") / DAY_MS) * DAY_MS).cast("bigint")
    return named.groupBy("delivery", day.alias("day_start_ms"), F.col("reader").alias("src"), F.col("server").alias("dest")).agg(
        F.count("*").alias("transfers"), F.sum("time_ms").alias("total_ms"), F.max("time_ms").alias("max_ms")).withColumn(
        "legacy", F.lit(legacy))


def add_deliveries(links: DataFrame, history_dir: str) -> None:
    """Store the sums of whole deliveries by day; one that came before is replaced by itself, others stay as they are.

    Each day keeps a delivery's sums apart, so nothing that was added earlier is read again.
    """
    links.repartition("day_start_ms", "delivery").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day_start_ms", "delivery").parquet(history_dir)


def link_history(links: DataFrame) -> DataFrame:
    """The history of all deliveries: one row per day and link."""
    return links.groupBy(F.col("day_start_ms").cast("bigint").alias("day_start_ms"), "src", "dest").agg(
        F.sum("transfers").alias("transfers"), F.sum(F.when(F.col("legacy"), F.col("transfers")).otherwise(0)).alias("legacy_transfers"),
        (F.sum("total_ms") / F.sum("transfers")).alias("mean_ms"), F.max("max_ms").alias("max_ms"))


def build_link_history_job(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Add today's logs and the earlier tool's exports to the history in ``history_dir`` and return all of it.

    An application and an export file are a delivery each. Without
    ``history_dir`` a new history is begun below the shared folder.
    """
    history_dir = history_dir or fresh_path(spark, "link_history")
    hosts = read_table(spark, tables_dir, "cluster_hosts")
    logged = timed_links(dedupe_lines(log_lines(spark, tables_dir)))
    exported = load_legacy_kind(read_table(spark, tables_dir, "legacy_exports").dropDuplicates(["export_path", "line_no"]), "end_to_end_result.csv")
    add_deliveries(daily_links(logged, hosts, F.concat(F.lit("application "), "application"), False).unionByName(
        daily_links(exported, hosts, F.concat(F.lit("export "), "export_path"), True)), history_dir)
    return link_history(spark.read.parquet(history_dir))
