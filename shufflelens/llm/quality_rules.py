"""Quality rules for documents: a table of thresholds compiled into one projection."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.expressions import BLANK, let, window_hashes, words_of
from shufflelens.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in for it as was on are by this from at or "
    "der die das und ist von mit den ein eine nicht zu auf für im dem des sich als auch "
    "le la les des et est que qui dans pour un une du sur par au pas en ce il "
    "el los las que y por con para es del se lo al una su no más como"
).split()

# A run of this many words that a text holds twice counts as repeated.
REPEAT_WORDS = 8


class Rule(NamedTuple):
    """A measure of a text and the range it must lie in."""

    measure: str
    least: float | None = None
    most: float | None = None


# A text that breaks one of these is never kept.
BASE_RULES = (
    Rule("n_words", least=20),
    Rule("repeated_percent", most=30),
)

# The verdict on texts that pass the base rules.
RULES = (
    Rule("chars_per_word", least=2, most=16),
    Rule("symbols_per_word", most=0.1),
    Rule("repeated_line_chars", most=0.3),
    Rule("stop_words", least=2),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression that holds if every measure lies in its range."""
    bounds = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    bounds += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(and_, bounds, F.lit(True))


def _repeated_words(words: Column) -> Column:
    """Words inside a run of REPEAT_WORDS words that occurs twice or more in the text."""
    width = REPEAT_WORDS

    def places(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, i: F.coalesce(F.get(o, i - 1)["hash"] == x["hash"], F.lit(False))
                     | F.coalesce(F.get(o, i + 1)["hash"] == x["hash"], F.lit(False))), lambda x: x["place"])))

    def covered(found: Column) -> Column:
        return F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, p: F.struct(
            (s["n"] + p + width - F.greatest(p, s["end"])).alias("n"), (p + width).alias("end")), lambda s: s["n"])

    return F.when(F.size(words) <= width, F.lit(0)).otherwise(let(window_hashes(words, width), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(places(h)))))


def _counts(text: Column) -> Column:
    """All counts of one text as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK)) != "")
    stops = F.array(*map(F.lit, sorted(set(STOP_WORDS))))
    repeats = let(lines, lambda x: let(F.array_distinct(x), lambda once: F.struct(
        (F.size(x) - F.size(once)).cast("long").alias("n"),
        (F.length(F.array_join(x, "")) - F.length(F.array_join(once, ""))).alias("chars"))))
    return let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeats.alias("repeats"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.length(text).alias("n_chars"),
        F.size(F.array_intersect(w, stops)).alias("stop_words")))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed`` and ``kept``; the texts themselves are dropped.

    Null and blank texts count as having no words and are not kept. Rows are
    judged one by one, so ties and repeated rows do not matter; of the other
    columns only ``doc_id`` is returned.
    """
    counted = docs.select("doc_id", _counts(F.coalesce("text", F.lit(""))).alias("counts")).select("doc_id", "counts.*").withColumn("n_dup_lines", F.col("repeats.n"))
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    measured = counted.withColumns({
        "repeated_percent": 100 * per_word("n_repeat_words"), "chars_per_word": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeated_line_chars": F.col("repeats.chars") / F.greatest("n_chars", F.lit(1))}).drop("repeats")
    return measured.withColumn("base_failed", ~compile_rules(BASE_RULES)).withColumn(
        "kept", ~F.col("base_failed") & compile_rules(rules))


def apply_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return apply_rules(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
