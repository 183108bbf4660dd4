"""Prepare a corpus for training: filter, deduplicate, mask and pack its documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm import ngram_join, packing, personal_data, substring_dedup, toxicity
from shufflelens.llm.batches import attach
from shufflelens.session import fresh_path
from shufflelens.tables import read_table

# Words in a row that make a passage: over 50.
PASSAGE_WORDS = 51


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by a model from the folder's labels. Null and empty texts stay."""
    labels = read_table(spark, tables_dir, "labels").filter(~toxicity.held_out())
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    return toxicity.score_texts(docs, model).filter(F.col("score") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group. Rows with the same id stay or go together."""
    groups = ngram_join.near_duplicate_groups(docs)
    surplus = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return attach(docs, surplus, "doc_id", F.lit(16), "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages of PASSAGE_WORDS words or more that occur more than once. A null text becomes empty."""
    others = tuple(c for c in docs.columns if c != "text")
    return _with_length(substring_dedup.remove_repeats(docs, PASSAGE_WORDS, others, by_words=True).withColumnRenamed(
        "kept", "text").select(docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_length(personal_data.mask_personal_data(docs, personal_data.train(docs)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read again by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
