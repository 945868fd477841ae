"""Turn a folder of raw documents into shuffled shards of training text.

Each stage takes ``(spark, docs, root)`` and returns what it keeps; ``run`` stores the result of
each in the cluster's shared folder and continues from there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salescope.llm import decontaminate, language_id, mixing, ngram_join, sharding
from salescope.sources.sinks import publish_table, shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognizable language."""
    return language_id.keep_known_languages(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of ``benchmark.parquet``."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.mixed_rows(mixing.mix_sources(docs), docs.columns)


def shuffled_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = f"{shared_dir(spark)}/salescope/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        docs = publish_table(stage(spark, docs, root), f"{folder}/{number}")
    return docs
