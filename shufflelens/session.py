"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: times are read in UTC unless a zone is passed,
# adaptive execution re-plans joins and shuffles from runtime sizes, and skewed
# shuffle partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shufflelens", **conf) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch tables or state write below it, never to a
    machine-local folder.
    """
    location = spark.sparkContext.getCheckpointDir()
    if not location:
        location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return location


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once for several consumers and cut its lineage.

    The rows are checkpointed in the shared folder, so a lost executor does
    not force recomputing the plan; without such a folder this raises an
    error. Output partitioning is kept, so consumers grouping by the same keys
    need no new shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
