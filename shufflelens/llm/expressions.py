"""Column expressions over whole texts, built from Spark functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space and the control characters tab to carriage return.
BLANK = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often (or inside whatever lambda) it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a blank one."""
    return let(F.btrim(text, F.lit(BLANK)), lambda t: F.when(
        t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words; a shorter text has its whole sequence as one run.

    Hashes of runs are made from those of their halves, so a word is read once
    for any width.
    """
    def joined(left: Column, right: Column, step: int) -> Column:
        return F.transform(left, lambda h, i: F.xxhash64(h, F.get(right, i + step)))

    def grown(single: Column, runs: Column, length: int) -> Column:
        if length == width:
            return F.slice(runs, 1, F.size(single) - width + 1)
        if 2 * length <= width:
            return let(joined(runs, runs, length), lambda longer: grown(single, longer, 2 * length))
        return let(joined(runs, single, length), lambda longer: grown(single, longer, length + 1))

    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda single: F.when(
        F.size(single) >= width, grown(single, single, 1)).when(
        F.size(single) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))


def match_spans(text: Column, pattern: str, accept: Callable[[Column], Column] | None = None) -> Column:
    """``start, end, found`` (code points, end exclusive) of the leftmost non-overlapping matches of ``pattern``.

    ``pattern`` must not match the empty string. ``accept`` drops matches; a
    dropped match still uses up its characters.
    """
    spans = "array<struct<start:int,end:int,found:string>>"

    def add(state: Column, hit: Column) -> Column:
        return let(state["at"] + F.length(hit["gaps"]), lambda start: let(start + F.length(hit["hits"]), lambda end: F.struct(
            end.alias("at"), F.concat(state["spans"], F.array(F.struct(
                start.alias("start"), end.alias("end"), hit["hits"].alias("found")))).alias("spans"))))

    def add_block(state: Column, block: Column) -> Column:
        # Appending copies a list, so matches go to short lists first and those to a list of lists.
        return let(F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(spans).alias("spans")), add), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["spans"], F.array(done["spans"])).alias("spans")))

    pairs = let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps")),
                lambda s: F.arrays_zip(s["hits"], F.slice(s["gaps"], 1, F.size(s["hits"])).alias("gaps")))
    hits = let(pairs, lambda p: F.aggregate(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / 256).cast("int")), lambda i: F.slice(p, i * 256 + 1, F.lit(256))),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("spans")), add_block, lambda state: F.flatten(state["spans"])))
    return F.filter(hits, lambda s: accept(s["found"])) if accept else hits
