"""The word index on log rows made up for the test."""

import datetime
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shufflelens.plans.log_index import build_log_index_job, find_files
from shufflelens.tables import LOG_LINES_SCHEMA


def test_files_are_found_from_the_index(spark, workdir):
    texts = {"c1": ["read hn1.grid:13562 read", "Données perdues \U0001f600", ""], "c2": ["read hn1", "lost"], "c3": ["READ", None], None: ["read lost"]}
    rows = [("a", "m_1", c, "syslog", i, text, datetime.datetime(2026, 3, 2)) for c, lines in texts.items() for i, text in enumerate(lines, 1)]
    spark.createDataFrame(rows + rows[:2], LOG_LINES_SCHEMA).write.parquet(f"{workdir}/log_lines.parquet")
    index = build_log_index_job(spark, workdir, f"{workdir}/index")
    assert {(r.term, r.container): (r.lines, r.first_line_no, r.last_line_no) for r in index.collect()} == {
        ("read", "c1"): (1, 1, 1), ("hn1", "c1"): (1, 1, 1), ("grid", "c1"): (1, 1, 1), ("13562", "c1"): (1, 1, 1), ("Données", "c1"): (1, 2, 2),
        ("perdues", "c1"): (1, 2, 2), ("\U0001f600", "c1"): (1, 2, 2), ("read", "c2"): (1, 1, 1), ("hn1", "c2"): (1, 1, 1), ("lost", "c2"): (1, 2, 2),
        ("READ", "c3"): (1, 1, 1)}
    assert sorted(r.container for r in find_files(spark, f"{workdir}/index", ["read", "hn1", "read"]).collect()) == ["c1", "c2"]
    assert [tuple(r)[1:] for r in find_files(spark, f"{workdir}/index", ["read", "lost"]).collect()] == [("c2", "syslog", 1, 2)]
    assert find_files(spark, f"{workdir}/index", ["read", "nowhere"]).collect() == []


def test_a_lookup_skips_most_of_the_index(spark, data_root, workdir):
    # A small index would end up in one file otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    build_log_index_job(spark, os.path.join(data_root, "sf0.001"), f"{workdir}/index")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for path in glob.glob(f"{workdir}/index/*.parquet"):
        parts = pq.ParquetFile(path).metadata
        for i in range(parts.num_row_groups):
            terms = parts.row_group(i).column(0).statistics
            ranges.append((terms.min, terms.max))
    assert len(ranges) > 2 and sum(low <= "fetcher" <= high for low, high in ranges) <= 2
    plan = find_files(spark, f"{workdir}/index", ["fetcher"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(term, [fetcher])" in plan or "EqualTo(term,fetcher)" in plan
    assert spark.read.parquet(f"{workdir}/index").filter(F.col("term") == "fetcher").count() > 0
