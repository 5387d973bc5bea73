"""Queries over the text tables: each applies one operator to a whole table in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm import (html_text, languages, licenses, mixing, packing, quality_model, quality_rules,
                            sharding, shingle_join, vector_join)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def word_tokenizer_path() -> str:
    """The word-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").alias("n_chars"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenized and packed into sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share most of their four-word n-grams."""
    return shingle_join.near_duplicates(read(spark, folder, "documents"), words=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(read(spark, folder, "documents").select("doc_id", "text"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.STATISTICS, base_failed.alias("base_failed"), "kept", "rejected_by")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return vector_join.near_vectors(read(spark, folder, "embeddings"), cosine=0.9)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when its sources are mixed 1 : 2 : 3."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "part_words")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of every document."""
    return languages.identify_languages(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal size; equal texts stay together."""
    dealt = sharding.shard_documents(read(spark, folder, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
