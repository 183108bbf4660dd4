"""Find credentials in texts: fixed formats, and random-looking strings by sliding-window entropy."""

from __future__ import annotations

from functools import reduce
from math import log2
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.expressions import let, match_spans
from shufflelens.tables import read_table

ASSIGNMENT = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")

# Formats of known secrets, in the order in which equal starts are listed.
FORMATS = {
    "assign": (ASSIGNMENT, lambda found: F.length(F.regexp_extract(found, ASSIGNMENT, 2)) >= 8),
    "access": (r"AKIA[A-Z0-9]{12,}", None),
    "hex": (r"[0-9a-f]{32,}", None),
}

# Strings that may be secrets, and the characters over which their entropy is taken.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20

# Least bits per character of some window, by the narrowest class that holds the whole string: about what 19 of 20
# random strings of that class reach. Long words come near to lower-case letters, and words joined by signs to more,
# so these need more or do not count.
CLASS_BITS = (
    (r"^[0-9]+$", 2.65),
    (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.02),
    (r"^[A-Z]?[a-z]+$", 3.62),
    (r"^[a-z0-9]+$", 3.54),
    (r"^[A-Za-z]+$", 3.71),
    (r"^[A-Za-z+/_=-]+$", float("inf")),
    (r"^[a-z0-9+/_=-]+$", 3.9),
    (r"", 3.7),
)

# Random-looking strings that are no secrets: UUIDs, paths, runs of the alphabet or of digits.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?[A-Za-z_-][A-Za-z/_-]*/[A-Za-z0-9_-]*$",
    r"(?i)abcdefgh|01234567|12345678|example",
)


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The window slides by one character; only the counts of the character that
    enters and of the one that leaves change its sum of ``n * log2(n)``.
    """
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])
    gain = lambda n: F.get(weights, n + 1) - F.get(weights, n)

    def slide(chars: Column, state: Column, i: Column) -> Column:
        inner = F.slice(chars, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        count = lambda char: F.size(F.filter(inner, lambda c: c == char))
        leaving = F.when(i > window, gain(count(F.get(chars, i - window - 1)))).otherwise(0.0)
        return let(state["sum"] - leaving + gain(count(F.get(chars, i - 1))), lambda total: F.struct(
            total.alias("sum"), F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least")))

    # Characters are looked up in an array: finding them by position in the string would take longer the longer it is.
    return let(F.split(string, ""), lambda chars: F.aggregate(
        F.sequence(F.lit(1), F.length(string)), F.struct(F.lit(0.0).alias("sum"), F.lit(window * log2(window)).alias("least")),
        lambda state, i: slide(chars, state, i), lambda state: log2(window) - state["least"] / window))


def _looks_random(found: Column) -> Column:
    needed = reduce(lambda rest, rule: F.when(found.rlike(rule[0]), rule[1]).otherwise(rest), reversed(CLASS_BITS[:-1]),
                    F.lit(CLASS_BITS[-1][1]))
    allowed = reduce(or_, [found.rlike(p) for p in ALLOWED])
    return F.when((needed < float("inf")) & ~allowed, peak_entropy(found) >= needed).otherwise(False)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, known, random``: spans of secrets in each text as arrays of ``start, rank, kind, end``.

    ``known`` has the matches of FORMATS, ``random`` the strings that only their
    entropy gives away; both are sorted and count code points. A null text has
    none. Each row is judged alone; columns other than ``doc_id`` and ``text``
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def spans(kind: str, rank: int, pattern: str, accept) -> Column:
        return F.transform(match_spans(text, pattern, accept), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    known = F.sort_array(F.concat(*[spans(k, i, *f) for i, (k, f) in enumerate(FORMATS.items())]))
    found = docs.select("doc_id", known.alias("known"), spans("entropy", len(FORMATS), CANDIDATE, _looks_random).alias("random"))
    return found.withColumn("random", F.filter("random", lambda r: ~F.exists(
        "known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))))


def find_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of the known formats, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMATS), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("known", "random"))).alias("spans"))
