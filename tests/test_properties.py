"""Property tests: rendered lines parse back; extractors never throw or drop rows on any text."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shufflelens.functions import fetch_metrics, fetch_url, shuffle_time
from shufflelens.operators.records import with_records

WORD = st.text(alphabet=st.characters(min_codepoint=0x21, max_codepoint=0x7E, exclude_characters="[]:"),
               min_size=1, max_size=8)
# Visible text: control characters (some are line terminators for the grammar) are left out.
TEXT = st.text(alphabet=st.characters(min_codepoint=0x21, max_codepoint=0x2FF, exclude_categories=("Cc",)),
               min_size=1, max_size=30)


@st.composite
def rendered(draw):
    when = draw(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1)))
    when = when.replace(microsecond=when.microsecond // 1000 * 1000)
    level = draw(st.sampled_from(["INFO", "WARN", "ERROR", "DEBUG"]))
    vertex = draw(WORD)
    number = draw(st.integers(min_value=0, max_value=999))
    logger = draw(WORD)
    message = draw(TEXT)
    stamp = when.strftime("%Y-%m-%d %H:%M:%S,") + f"{when.microsecond // 1000:03d}"
    line = f"{stamp} {level} [fetcher [{vertex}] #{number}] {logger}: {message}"
    ms = int((when - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    return line, (ms, level, logger, message.strip(), vertex, f"#{number}")


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rendered(), min_size=50, max_size=50))
def test_rendered_lines_parse_back(spark, cases):
    df = spark.createDataFrame([("m_1", line) for line, _ in cases], "machine string, line string")
    rows = with_records(df).select("ts_ms", "level", "logger", "message", "vertex", "thread_id").collect()
    # Messages made of visible characters parse back exactly (the grammar trims them).
    assert sorted(tuple(r) for r in rows) == sorted(expected for _, expected in cases)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=60, max_size=60))
def test_extractors_total_on_any_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "message string")
    out = df.select(fetch_metrics(F.col("message")).alias("m"), fetch_url(F.col("message")).alias("u"),
                    shuffle_time(F.col("message")).alias("t"))
    assert out.count() == len(texts)
    recs = with_records(spark.createDataFrame([("m_1", t) for t in texts], "machine string, line string"))
    assert recs.count() == len(texts)
