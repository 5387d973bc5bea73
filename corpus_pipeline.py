"""Prepare the documents of a folder for training: filter, de-duplicate, mix and pack.

Each stage takes the session, the documents that its predecessor left and the
folder of the other tables. Its result is written to the shared checkpoint
folder and read again by the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from talentgrid.llm import mixing, packing, quality_model, quality_rules, shingle_join
from talentgrid.llm.queries import read, word_tokenizer_path
from talentgrid.operators.checks import materialize_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Documents are long, so only this many are sent to Python at a time: that bounds the memory of a task.
ROWS_AT_A_TIME = 1000


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` in a session that exchanges rows with Python in batches of ROWS_AT_A_TIME at most."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
        if not 0 < int(spark.conf.get(setting)) <= ROWS_AT_A_TIME:
            spark.conf.set(setting, ROWS_AT_A_TIME)
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def drop_low_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned classifier takes for good ones."""
    return quality_model.drop_bad(docs, read(spark, folder, "labels"))


@in_small_batches
def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    return quality_rules.apply_rules(docs, statistics=()).filter("kept").select(*docs.columns)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.repeat_taken(mixing.mix_sources(docs), docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids, packed into training sequences."""
    return packing.pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality classifier", drop_low_scores),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
