"""Attempts followed through logs and runs compared with earlier ones, on rows made up for the test."""

import datetime
import math

from shufflelens.operators.records import parse_log_records, parse_separately_dated_lines, with_records
from shufflelens.plans.health import unusual_containers
from shufflelens.plans.links import link_time_trend
from shufflelens.tables import LOG_LINES_SCHEMA

NOW = datetime.datetime(2026, 3, 2)


def log_rows(spark, rows):
    return spark.createDataFrame([(app, machine, container, "syslog", i, line, NOW) for i, (app, machine, container, line) in enumerate(rows)],
                                 LOG_LINES_SCHEMA)


def test_lines_with_their_date_in_a_column(spark):
    times = ["10:00:00,000 INFO [fetcher [Map_3] #6] a.B: x", "junk 10:00:00,000  [t] l: a\r", "10:00:00,000 INFO [t]\n l: x", "", "no line", None]
    rows = [("a", "hn1_1", "c", text) for text in times]
    whole = log_rows(spark, [(*row[:3], row[3] and row[3].replace("10:00", "2026-03-02 10:00")) for row in rows])
    dated = log_rows(spark, rows).withColumnRenamed("line", "short_line").selectExpr("*", "'2026-03-02' log_date")
    expected = sorted(tuple(r) for r in parse_log_records(whole, "Europe/Berlin").collect())
    parsed = parse_separately_dated_lines(dated, tz="Europe/Berlin")
    assert sorted(tuple(r) for r in parsed.drop("log_date").collect()) == expected
    odd = dated.selectExpr("* except (log_date)", "if(line_no = 0, '2026-02-30', null) log_date")
    assert [r.ts_ms for r in parse_separately_dated_lines(odd).collect()] == [None] * 6
    assert parse_separately_dated_lines(odd).filter("level is not null").count() == 2


def test_trend_of_links(spark):
    """Slopes known by hand: transfers milliseconds apart, over hours, all alike, and all at one moment."""
    start = 1_772_445_600_000
    times = {"close": [(0, 5), (1, 6), (2, 7)], "hours": [(0, 0), (3_600_000, 100), (7_200_000, 50)], "flat": [(0, 7), (10, 7), (90_000_000, 7)],
             "once": [(0, 5), (0, 9)], "far": [(-start, 0), (1, 5), (2, 6)]}
    rows = [("a", "m", dest, start + at, took) for dest, points in times.items() for at, took in points]
    got = {r.dest: r.slope_ms_per_hour for r in link_time_trend(
        spark.createDataFrame(rows, "application string, src string, dest string, ts_ms long, time_ms long")).collect()}
    assert got["flat"] == 0 and got["once"] is None
    assert abs(got["close"] - 3_600_000) < 1e-3 and abs(got["hours"] - 25) < 1e-9 and abs(got["far"] - 5.5 / (start + 1.5) * 3_600_000) < 1e-9


def test_containers_with_a_mix_of_their_own(spark):
    line = "2026-03-02 10:00:00,000 INFO [t] l: {}"
    said = {"c1": ["read 1", "read 2"], "c2": ["read 7", "read 8"], "c3": ["read 5", "lost"]}
    lines = log_rows(spark, [("a", "m", c, line.format(text)) for c, texts in said.items() for text in texts] + [("b", "m", "c4", line.format("x"))])
    got = {r.container: tuple(r)[3:] for r in unusual_containers(with_records(lines)).collect()}
    assert got["c4"] == (1, 1, 1, 0) and got["c1"] == got["c2"] and got["c1"][:3] == (2, 1, 0)
    assert got["c3"][:3] == (2, 2, 1) and abs(got["c3"][3] - (0.5 * math.log(0.5 / (5 / 6)) + 0.5 * math.log(3))) < 1e-12
