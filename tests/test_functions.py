"""Edge cases of the column expressions, on rows built here."""

import pytest
from pyspark.sql import functions as F

from shufflelens.functions import fetch_metrics, fetch_url, normalize_machine, parse_time_ms, shuffle_time, thread_parts
from shufflelens.operators.records import with_records

T = "2014-10-17 01:00:17,319"


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("name, expected", [
    ("node01_45454", "node01"), ("node01", "node01"), ("node01:8041", "node01:8041"), ("_45454", ""),
    ("rack_node11_45454", "rack_node11"), ("edge_hn0235_45454", "edge_hn0235"), (None, None)])
def test_normalize_machine(spark, name, expected):
    assert one(spark, name, normalize_machine) == expected


@pytest.mark.parametrize("line, expected", [
    (f"{T} INFO [main] a.B:  started", ("INFO", "main", "a.B", "started")),
    (f"{T} INFO [fetcher [Map_5] #25 h1/192.0.2.1] a.B: ok", ("INFO", "fetcher [Map_5] #25 h1/192.0.2.1", "a.B", "ok")),
    (f"junk{T} ERROR [main] a.B: ok\r", ("ERROR", "main", "a.B", "ok")),
    (f"{T} INFO [main] a.B: got [x] y: z", ("INFO", "main] a.B: got [x", "y", "z")),
    (f"{T} INFO  [main] a.B: ok", None),
    (f"{T} INFO [main] a.B: ", None),
    ("\tat a.B.run(B.java:1)", None),
    ("", None),
    (None, None),
    # A line holding U+0001 takes the slower path and must give the same fields.
    (f"{T} WARN [main] a.B: x\u0001y", ("WARN", "main", "a.B", "x\u0001y")),
])
def test_log4j_fields(spark, line, expected):
    df = spark.createDataFrame([("m_1", line)], "machine string, line string")
    row = with_records(df).first()
    got = None if row["level"] is None else (row["level"], row["thread"], row["logger"], row["message"])
    assert got == expected
    if expected is not None:
        assert row["ts_ms"] == 1413507617319


@pytest.mark.parametrize("text, tz, expected", [
    ("2014-09-25 18:02:07,830", "UTC", 1411668127830),
    ("2014-09-25 18:02:07,830", "America/Los_Angeles", 1411693327830),
    ("2014-09-25 18:02:07,830 x", "UTC", None),
    ("2014-02-30 00:00:00,000", "UTC", None)])
def test_parse_time(spark, text, tz, expected):
    assert one(spark, text, lambda c: parse_time_ms(c, tz)) == expected


@pytest.mark.parametrize("thread, expected", [
    ("fetcher [Map_3] #6", ("Map_3", "#6")), ("fetcher [Map_5] #25 h1/192.0.2.1", ("Map_5", "#25 h1/192.0.2.1")),
    ("fetcher [Map_3]", ("Map_3", "")), ("a [b] c [d] e", ("b] c [d", "e")), ("main", (None, None))])
def test_thread_parts(spark, thread, expected):
    r = one(spark, thread, thread_parts)
    assert (r["vertex"], r["thread_id"]) == expected


@pytest.mark.parametrize("message, expected", [
    ("Completed x, CompressedSize=40, DecompressedSize=90,EndTime=1000, TimeTaken=7, Rate=0.05 MB/s",
     (40, 1000, 7, "0.05 MB/s")),
    ("Completed x, timetaken=7, CompressedSize=40", (40, None, 7, None)),
    ("Completed CompressedSize=40, Rate=1", (None, None, None, "1")),
    ("Completed x, TimeTaken=1, TimeTaken=2", (None, None, 1, None)),
    ("Completed x, Rate=, TimeTaken=1=2", (None, None, None, None)),
    ("Completed x, TimeTaken= , TimeTaken=5", (None, None, 5, None)),
    ("Completed x, CompressedSize=12.5", (None, None, None, None)),
])
def test_fetch_metrics(spark, message, expected):
    r = one(spark, message, fetch_metrics)
    assert (r["compressed_size"], r["end_time"], r["time_taken"], r["rate"]) == expected


@pytest.mark.parametrize("message, expected", [
    ("for url=http://h1:13562/m?map=a sent", ("h1", "http://h1:13562/m?map=a")),
    ("for url=http://h1/a url=http://h2/b", ("h2", "http://h2/b")),
    ("for url=http://rack_node11:13562/m", ("rack_node11", "http://rack_node11:13562/m")),
    ("for url=http://h1/m?map=a,b", ("h1", "http://h1/m?map=a,b")),
    ("for url=http://h1/m?next_url=x", ("h1", "http://h1/m?next_url=x")),
    ("for url=http://u:p@[::1]:80/x", ("[::1]", "http://u:p@[::1]:80/x")),
    ("for url=nonsense", (None, "nonsense")),
    ("waiting for url", (None, None)),
])
def test_fetch_url(spark, message, expected):
    r = one(spark, message, fetch_url)
    assert (r["dest"], r["url"]) == expected


@pytest.mark.parametrize("message, expected", [
    ("h1:13562 freed by fetcher [Map_3] #6 in 26ms", ("h1", 26)),
    ("h1:13562 freed by fetcher [Map_5] #25 h2/192.0.2.2 in 26ms", ("h1", 26)),
    ("h1:13562 freed by fetcher#6 in 26ms", ("h1", 26)),
    ("h1:13562 freed by fetcher [Map_3] #6 in 2s", ("h1", None)),
    ("h1:13562 freed by fetcher", (None, None)),
    ("pool has freed a lot of memory just now", (None, None)),
])
def test_shuffle_time(spark, message, expected):
    r = one(spark, message, shuffle_time)
    assert (r["dest"], r["time_ms"]) == expected


def test_parsing_plans_no_python(spark):
    df = spark.createDataFrame([("m_1", f"{T} INFO [main] a.B: x")], "machine string, line string")
    plan = with_records(df).withColumn("f", fetch_metrics(F.col("message")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hostile_and_odd_lines_parse_in_linear_time(spark):
    """Lines made up for the test: many times without a logger, and messages that end in unusual line breaks."""
    import time

    from pyspark.sql import functions as F

    from shufflelens.functions.log4j import log4j_fields
    from shufflelens.functions.text import to_long
    stamp = "2026-03-02 10:00:00,000 INFO [x "
    rows = [(stamp * 16_000,)] + [(f"2026-03-02 10:00:00,000 INFO [t] l: freed{end}",) for end in ("", "\u0085", "\u2028", "\u2029")]
    lines = spark.createDataFrame(rows, "line string")
    began = time.time()
    got = [r.f for r in lines.select(log4j_fields(F.col("line")).alias("f")).collect()]
    assert time.time() - began < 20
    assert got[0] is None and [f.message for f in got[1:]] == ["freed"] * 4
    numbers = spark.createDataFrame([("5",), ("-7",), ("5\r",), ("5\n",)], "t string")
    assert [r[0] for r in numbers.select(to_long(F.col("t"))).collect()] == [5, -7, None, None]


def test_lines_with_inner_breaks_equal_the_plain_search(spark):
    """Random lines, made up for the test, whose pieces often form almost a log line; then hostile long ones."""
    import random
    import time

    from pyspark.sql import functions as F

    from shufflelens.functions import LOG4J_PATTERN, strip_controls
    from shufflelens.functions.log4j import log4j_parts
    rng = random.Random(1)
    whole = ["2026-03-02 10:00:00,123 ", "INFO", " [", "t", "] ", "log", ": ", "msg"]
    pieces = [*whole, "\r", "\n", "\u2028", "\u0085", "\x01", " ", "[", "]", ":", "2026-03-02"]
    rows = [("".join(rng.choice(pieces) for _ in range(rng.randint(3, 14))),) for _ in range(10_000)]
    for _ in range(10_000):
        line = list(whole)
        for _ in range(rng.randint(1, 4)):
            line.insert(rng.randrange(len(line) + 1), rng.choice(pieces))
        rows.append(("".join(line),))
    line = strip_controls(F.col("line"))
    plain = F.when(line.rlike(LOG4J_PATTERN), F.array(*[F.regexp_extract(line, LOG4J_PATTERN, i) for i in range(1, 6)]))
    both = spark.createDataFrame(rows, "line string").select("line", plain.alias("plain"), log4j_parts(line).alias("parts")).cache()
    assert both.filter("plain is not null and line rlike '[\\\\n\\\\r]'").count() > 100
    assert both.filter("not (plain <=> parts)").collect() == []

    start = "2026-03-02 10:00:00,123 INFO ["
    for hostile in (start * 17_000 + "\rx", "\r" + " :" * 250_000, "a\rb" + "] a: " * 100_000, start + "[ " * 250_000 + "\rx] a: b"):
        one_line = spark.createDataFrame([(hostile,)], "line string")
        began = time.time()
        assert one_line.select(log4j_parts(line)).collect()[0][0] is None
        assert time.time() - began < 60
