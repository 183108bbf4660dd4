"""Fingerprints of documents: the share of shingle hashes below a fixed threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.expressions import let, window_hashes, words_of
from shufflelens.tables import read_table

# Words of a shingle, and the share of all hashes that a fingerprint keeps (one in SCALE).
WORDS = 5
SCALE = 4

# Bytes of text, about, that one stretch of neighbouring documents holds.
STRETCH_BYTES = 16 << 20

# Most stretches, so that the list of their bounds stays small.
STRETCHES = 4096


def fingerprint(text: Column, words: int = WORDS, scale: int = SCALE) -> Column:
    """The distinct shingle hashes of ``text`` in the lowest ``1 / scale`` of their range, sorted.

    The threshold is the same for every text, so the fingerprint of a union is
    the union of fingerprints, and shares of common hashes estimate shares of
    common shingles however unequal two texts are. A blank text has none.
    """
    top = -(2**63) + 2**64 // scale - 1
    return F.sort_array(F.array_distinct(F.filter(window_hashes(words_of(text), words), lambda h: h <= top)))


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text holds (0 if one has no hashes)."""
    return F.when((F.size(one) > 0) & (F.size(other) > 0), F.size(F.array_intersect(one, other)) / F.least(
        F.size(one), F.size(other))).otherwise(0.0)


def with_next(docs: DataFrame, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """``doc_id, text, next_text``: each document with the text of the next by ``doc_id``; after the last comes the first.

    Documents are dealt to stretches of neighbours, each with a copy of the
    first document of the stretch that follows. Null texts count as empty, null
    ids come first, and rows with one id are ordered by their text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size, count = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = min(STRETCHES, max(1, -(-(size or 0) // stretch_bytes)))
    shares = [i / parts for i in range(1, parts)]
    bounds = texts.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] if shares and count else []
    place = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds or []))]).cast("array<bigint>"),
                            lambda b: b < F.col("doc_id")))
    placed = texts.withColumn("stretch", F.when(F.col("doc_id").isNull(), 0).otherwise(place))
    order = F.struct(F.col("doc_id"), F.xxhash64("text").alias("h"), F.octet_length("text").alias("n"))
    heads = placed.groupBy("stretch").agg(F.min(order).alias("head")).orderBy("stretch").collect()
    before = {heads[i].head: heads[i - 1].stretch for i in range(len(heads))}
    follow = texts.sparkSession.createDataFrame(
        [(s, h.doc_id, h.h) for h, s in before.items()], "before int, head_id long, head_hash long")
    copies = texts.join(F.broadcast(follow), F.col("doc_id").eqNullSafe(F.col("head_id"))
                        & (F.xxhash64("text") == F.col("head_hash"))).select(
        "doc_id", "text", F.col("before").alias("stretch")).dropDuplicates(["stretch"])
    both = placed.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))
    return both.selectExpr(
        "doc_id", "text", "copy", "lead(text) over (partition by stretch order by copy, doc_id, xxhash64(text)) next_text"
    ).filter("not copy").drop("copy")


def with_edited(docs: DataFrame) -> DataFrame:
    """``with_next`` plus ``edited``: the text with its second half replaced by as much of the next text's beginning."""
    half = F.floor(F.length("text") / 2).cast("int")
    return with_next(docs).withColumn("edited", F.concat(
        F.left("text", F.length("text") - half), F.left("next_text", half)))


def compare_edited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how like it the edited and the next text are."""
    edited = with_edited(read_table(spark, tables_dir, "documents"))
    listed = lambda hashes: F.array_join(F.transform(hashes, F.hex), " ")
    compared = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), let(
        F.struct(fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("edited"),
                 fingerprint(F.col("next_text")).alias("next")), lambda f: F.struct(
            listed(f["own"]).alias("fingerprint"), listed(f["edited"]).alias("edited_fingerprint"),
            F.when(F.col("text") == F.col("edited"), 1.0).otherwise(containment(f["own"], f["edited"])).alias("near_edited"),
            F.when(F.col("text") == F.col("next_text"), 1.0).otherwise(containment(f["own"], f["next"])).alias("near_next"),
        )).alias("found"))
    return compared.select("doc_id", "n_chars", "edited_sha256", "found.*")
