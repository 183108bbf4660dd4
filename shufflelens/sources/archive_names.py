"""What the names of log archives tell, without opening any."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.functions import normalize_machine
from shufflelens.sources.csv import read_csv, write_csv

_MACHINES = "application string, machine string"


def discover_archive_machines(spark: SparkSession, root: str, application: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """``application, machine`` for each archive ``<root>/<application>/<machine>``, ports cut off.

    Only names are read, so empty and damaged archives count as well. With
    ``application`` only its folder is listed; an unknown one gives no rows.
    With ``out_dir`` the list is stored there as headerless CSV, replacing that
    folder alone.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    if application is not None:
        folder = jvm.org.apache.hadoop.fs.Path(folder, application)
        if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            folder = None
    if folder is None:
        found = spark.createDataFrame([], _MACHINES)
    else:
        # The scan itself would pass over empty files; Spark's listing names them all and opens none.
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder.toString())
        names = {tuple(unquote(path).split("/")[-2:]) for path in listing.inputFiles()}
        found = spark.createDataFrame(sorted(names), "application string, archive string").select(
            "application", normalize_machine(F.col("archive")).alias("machine")).distinct()
    if out_dir is None:
        return found
    write_csv(found, out_dir)
    return read_csv(spark, out_dir, _MACHINES)
