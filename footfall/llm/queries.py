"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to a whole table and returns its result.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (nearest, packing, quality_classifier, quality_rules, sentencepiece_bpe, simhash,
                          substring_dedup, token_counts, token_file, url_templates, vector_codes, word_index)
from footfall.llm.pieces import tokenizer_path
from footfall.llm.url_templates import Rule
from footfall.session import fresh_dir
from footfall.sources.tables import read_table

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]
QUALITY_THRESHOLD = 0.7


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur more than once, as a digest of the words kept."""
    cut = substring_dedup.remove_repeats(texts(spark, data_dir))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among its chain of near copies."""
    found = simhash.near_duplicates(texts(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth id."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 100 == 0)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to Arrow stream files, and where the files hold each document."""
    files = token_file.write_tokens(texts(spark, data_dir), fresh_dir(spark, "tokens"),
                                    tokenizer_path("word_bpe_49k.json"))
    return token_file.read_documents(files).withColumnRenamed("id", "doc_id")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    return token_counts.count_tokens(texts(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document, and whether all quality rules keep it.

    Which of several failed rules came first follows from measured costs and can change between runs, so it is left out.
    """
    return quality_rules.measure_documents(texts(spark, data_dir)).drop("failed_rule")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's url is allowed, by the site rules or by what they teach about its host."""
    return url_templates.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, from a model trained on the labelled ones."""
    docs = texts(spark, data_dir)
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score(docs, model).select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return sentencepiece_bpe.encode_documents(texts(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"),
                                              with_ids=False).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    return packing.pack(texts(spark, data_dir), tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many other items they come near to."""
    found = word_index.find_passages(texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), slop=2)

    def items(exact: bool) -> Column:
        matches = F.filter("matches", lambda m: m["exact"] == exact)
        return F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item"].cast("string"))))

    return found.select("doc_id", "n_words", "n_hit", F.size(items(True)).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items(True), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size(items(False)).cast("long").alias("n_near_items"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-byte code for every vector, its error, the error of all vectors of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    per_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("entry")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
