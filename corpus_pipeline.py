"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where
``docs`` is what the step before kept, and returns documents of the same columns; the
last returns the packed pieces. ``run`` writes every step's result to the shared folder
and reads it back, so an interrupted step never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import stored
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.language import UNKNOWN, identify_language, learn_profiles
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.packing import pack
from shelfcast.llm.simhash import near_duplicates
from shelfcast.sources.tables import read_table

LEAK_WORDS = 5


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without text or without a letter."""
    found = identify_language(docs, learn_profiles(docs.select("text", "lang")))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated passages, and drop documents that held nothing else."""
    cut = remove_repeated_lines(docs)
    changed = F.col("n_lines_removed") > 0
    return (cut.where(~changed | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows with the same id stay or go together, and go only if each of them copies an
    earlier document. Documents without an id stay.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.max("component_id").alias("first"))
    # The copies grow with the corpus, so they are never broadcast.
    copies = groups.where("first < doc_id").select("doc_id").hint("merge")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a phrase of the benchmark: their context gives the item away too.

    Fewer than ``LEAK_WORDS`` words in a row, as from a one-word item, give nothing away.
    """
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = F.exists("word_spans", lambda s: s["end"] - s["start"] >= LEAK_WORDS)
    return found.where(~leaks).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack(docs)


STAGES = [
    ("language_id", keep_languages),
    ("line_dedup", cut_repeated_passages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
