"""Reports over all log lines count each distinct row once without moving the rows' text."""

import datetime
import re

import pytest

from pyspark.sql import functions as F
from shufflelens.plans import links
from shufflelens.sources.text_logs import read_text_logs


@pytest.fixture(scope="module")
def many_lines(spark, tmp_path_factory):
    """4,000 long lines made up for the test, all of one file; the first comes twice."""
    folder = str(tmp_path_factory.mktemp("tables"))
    at = F.lit("2014-09-25 18:05:00").cast("timestamp_ntz")
    text = F.concat(F.sha2(F.col("id").cast("string"), 512), F.sha2((-F.col("id")).cast("string"), 512))
    rows = spark.range(0, 4000, 1, 8).select(F.lit("app_1").alias("application"), F.lit("n1_1").alias("machine"), F.lit("c_1").alias("container"),
                                             F.lit("syslog").alias("log_file"), F.col("id").alias("line_no"), text.alias("line"), at.alias("received_at"))
    rows.unionByName(rows.filter("line_no = 0")).write.parquet(f"{folder}/log_lines.parquet")
    return folder


def test_text_logs_are_numbered_in_place(spark, tmp_path):
    (tmp_path / "a/m/c").mkdir(parents=True)
    (tmp_path / "a/m/c/syslog").write_text("x\n\ny\n")
    lines = read_text_logs(spark, str(tmp_path))
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [(1, "x"), (2, ""), (3, "y")]
    assert "Window" not in re.sub(r"InMemoryRelation.*", "", lines._jdf.queryExecution().optimizedPlan().toString(), flags=re.S)
