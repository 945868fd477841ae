"""Corpus jobs over a folder of Parquet tables.

Each takes ``(spark, root)``; ``root`` holds ``documents.parquet`` and, where a job
needs them, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    lm_score,
    mixing,
    ngram_join,
    packing,
    sharding,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    return language_id.language_report(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.exact_duplicate_report(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because many documents repeat them."""
    return line_dedup.line_report(_table(spark, root, "documents"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mixing.mixing_report(_table(spark, root, "documents"))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like those labelled as good."""
    return lm_score.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return decontaminate.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return ngram_join.link_similar(_table(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return sharding.shard_report(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024."""
    return packing.packing_report(_table(spark, root, "documents"))
