"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written before the next stage reads it. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import packing, quality_classifier, quality_rules, simhash, substring_dedup
from footfall.llm.pieces import tokenizer_path
from footfall.session import cut_lineage
from footfall.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones scores as poor."""
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut all but the first copy of each repeated passage out of the texts; documents without any other word go."""
    cut = substring_dedup.remove_repeats(docs, keep_first=True)
    return cut.filter("n_removed = 0 or n_removed < n_words").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences.

    Executors have grown over the earlier stages, so workers remember fewer pieces here than in a job of its own, and none
    after their task.
    """
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), capacity=100 << 20, forget=True)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
