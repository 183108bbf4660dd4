"""Score documents for toxicity by a learned lexicon, matched with spelling mistakes and weighed by context."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.batches import attach, chunk_codes, flat_bytes, ragged, slices
from shufflelens.llm.fuzzy_lexicon import Automaton, Entry, build_automaton, find_entries
from shufflelens.session import cut_lineage
from shufflelens.tables import read_table

# Numbers by which a text is judged.
FEATURES = 6

# Most lexicon entries, letters of the stems tried, and the least likelihood ratio statistic of an entry.
ENTRIES = 200
STEMS = (4, 5, 6)
SIGNIFICANCE = 24.0

# Words around a hit in which another one makes it count as abuse.
CONTEXT_WORDS = 40

# Words by which the marks of a quotation may stand apart from a hit inside it.
QUOTED_WORDS = 40

# Score from which a document counts as toxic.
THRESHOLD = 0.3

QUOTES = "\"'“”„«»‘’‹›`"


class Model(NamedTuple):
    entries: list[Entry]
    automaton: Automaton
    weights: np.ndarray


def _in_quotation(at: np.ndarray, opens: np.ndarray, closes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether words ``at`` stand between a word that opens a quotation and one that closes it, in the same text.

    The opening must be the last mark before, and both ends at most QUOTED_WORDS away.
    """
    opening = np.r_[-1, opens][np.searchsorted(opens, at, "right")]
    closed_before = np.r_[-1, closes][np.searchsorted(closes, at)]
    closing = np.r_[closes, np.iinfo(np.int64).max][np.searchsorted(closes, at)]
    return ((opening >= np.maximum(begin, at - QUOTED_WORDS)) & (opening > closed_before)
            & (closing < np.minimum(end, at + QUOTED_WORDS + 1)))


def _features(column: pa.Array, automaton: Automaton) -> np.ndarray:
    """For each text: hits, misspelled ones, quoted ones, near another hit, distinct entries, and hits per word."""
    codes, firsts, pieces = chunk_codes(*flat_bytes(column))
    words = [w.strip().lower() for w in pieces.cast(pa.string()).to_pylist()]
    held, result = find_entries(automaton, words)
    opens, closes = (np.flatnonzero(np.array([mark != "" and mark in QUOTES for mark in marks], bool)[codes]) for marks in (
        [w[:1] for w in words], [w.rstrip(".,;:!?)")[-1:] for w in words]))
    found = np.flatnonzero(held[codes])
    code = codes[found]
    hit = result[ragged((np.cumsum(held) - held)[code], held[code])]
    found = np.repeat(found, held[code])
    row = np.searchsorted(firsts, found, "right") - 1
    wrong, quote = hit % 2 == 0, _in_quotation(found, opens, closes, firsts[row], firsts[row + 1])
    near = np.diff(found) <= CONTEXT_WORDS
    near &= np.diff(row) == 0
    near = np.r_[near, False] | np.r_[False, near] if len(found) else near
    pairs = np.unique(row * (1 << 20) + (hit - 1) // 2) >> 20
    n = len(column)
    count = lambda which: np.bincount(row[which], minlength=n)
    length = np.maximum(np.diff(firsts), 1)
    counts = [count(~quote), count(wrong), count(quote), count(near & ~quote), np.bincount(pairs, minlength=n)]
    return np.column_stack([*np.log1p(counts), np.log1p(100 * counts[0] / length)])


def _learn_entries(texts: DataFrame) -> list[Entry]:
    """The words and stems that mark toxic texts best, from ``text, toxic``.

    Whole words stay beside their stems: they are long enough to be found misspelled.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= 4))

    def stems_of(n: int) -> Column:
        stems = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.substring(w, 1, n)))
        return F.transform(stems, lambda w: F.struct(w.alias("letters"), F.lit(True).alias("stem")))

    whole = F.transform(words, lambda w: F.struct(w.alias("letters"), F.lit(False).alias("stem")))
    seen = texts.select("toxic", F.explode(F.concat(whole, *map(stems_of, STEMS))).alias("entry"))
    total = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not total[1] or total[0] == total[1]:
        return []
    base = total[1] / total[0]
    n, hits = F.count("*"), F.sum("toxic")
    surprise = 2 * (hits * F.log(hits / n / base) + F.when(n > hits, (n - hits) * F.log((n - hits) / n / (1 - base))).otherwise(0.0))
    best = seen.groupBy("entry").agg(n.alias("n"), hits.alias("hits"), F.when(hits > 0, surprise).otherwise(0.0).alias("surprise")).filter(
        (F.col("surprise") >= SIGNIFICANCE) & (F.col("hits") > 0.5 * F.col("n"))).orderBy(
        F.desc("surprise"), F.desc(F.length("entry.letters")), "entry").limit(20 * ENTRIES).collect()
    chosen: list[Entry] = []
    stems: dict[str, float] = {}
    for row in best:
        letters, stem = row.entry
        # A stem adds nothing to a shorter one, nor to a longer one found in the same texts.
        covered = stem and (any(letters[:k] in stems for k in STEMS) or any(
            longer.startswith(letters) and surprise == row.surprise for longer, surprise in stems.items()))
        if len(chosen) < ENTRIES and not covered:
            chosen.append(Entry(letters, stem))
            if stem:
                stems[letters] = row.surprise
    return chosen


def _newton_sums(features: np.ndarray, toxic: np.ndarray, n: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What a Newton step adds up over texts: second derivatives beside first ones, ``n`` texts to a row."""
    x = np.column_stack([features, np.ones(len(features))])
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return np.column_stack([(x.T * (n * p * (1 - p))) @ x, x.T @ (n * (toxic - p))]).ravel()


def _fit(measured: DataFrame) -> np.ndarray:
    """Weights of a logistic regression (bias last) on ``toxic, features, n``, by Newton steps with a small penalty.

    Tasks add up their own rows, so however many texts there are, only sums
    leave them. Ten clean texts without hits are added, so without labels
    nothing is toxic.
    """
    weights = np.zeros(FEATURES + 1)
    penalty = np.r_[np.full(FEATURES, 0.1), 1e-3]
    for _ in range(50):
        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights) * (len(weights) + 1))
            for batch in batches:
                toxic, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("toxic", "n"))
                features = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(n), -1)
                total += _newton_sums(features, toxic, n, weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])

        total = _newton_sums(np.zeros((1, FEATURES)), np.zeros(1), np.array([10]), weights)
        for row in measured.mapInArrow(add_up, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
            total[row.at] += row.total
        total = total.reshape(len(weights), -1)
        step = np.linalg.solve(total[:, :-1] + np.diag(penalty), total[:, -1] - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    # Sums differ in their last digits with the order of their terms; rounded weights do not.
    return weights.round(9)


def train(labelled: DataFrame) -> Model:
    """A model from ``doc_id, text, toxic`` (0 or 1; other rows are ignored), all of them.

    Two thirds of the rows give the lexicon, the others the weights, so words
    that mark toxic texts by chance get no weight.
    """
    known = labelled.filter("toxic in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    entries = _learn_entries(known.filter(third > 0))
    automaton = build_automaton(entries)
    measured = known.filter(third == 0).select("toxic", "text").mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays(
            [b.column("toxic"), pa.array(list(_features(b.column("text"), automaton)), pa.list_(pa.float64()))], ["toxic", "features"])
            for b in slices(batches, "text", 4 << 20)), "toxic int, features array<double>")
    return Model(entries, automaton, _fit(cut_lineage(measured.groupBy("toxic", "features").agg(F.count("*").alias("n")))))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of every labelled document; of several labels the greatest counts."""
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return attach(docs.select("doc_id", "text"), known, "doc_id", F.lit(16), "inner")


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic; a null text counts as empty.

    Only the text is looked at. An existing column ``score`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != "score"]
    names = [f.name for f in kept]
    # As bytes that hold the classes too: workers may have no copy of this package.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, automaton, weights = pickle.loads(shared.value)
        for batch in slices(batches, "text", 4 << 20):
            z = _features(batch.column("text"), automaton) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], [*names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[f"`{n}`" for n in names]).mapInArrow(score, f"{fields}, score double")


def held_out() -> Column:
    """Whether a document is kept from training, to measure the model."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train_on_tables(spark: SparkSession, tables_dir: str) -> Model:
    """A model from the labelled documents of a folder that are not held out."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    return train(labelled_texts(read_table(spark, tables_dir, "documents"), labels))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, train_on_tables(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
