"""Exact duplicates by progressive refinement.

Texts are first grouped by length, then by a hash of their beginning, and
only texts that still share both with another one are read in full and
hashed with SHA-256. Between the steps a small Bloom filter of the values
that occur more than once tells each row whether to go on, so texts are
judged where they are read and never travel; the rows that do are an id and a
fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import bloom
from salescope.llm.columns import filled, lower_ascii

PREFIX_CHARS = 256
FILTER_WORDS = 1 << 16


def _repeated(rows: DataFrame, key_hash: Column) -> Column:
    """Filter of the hashes that occur more than once."""
    counts = rows.groupBy(key_hash.alias("h")).count().where(F.col("count") > 1)
    return bloom.build(counts, F.col("h"), FILTER_WORDS)


def mark_exact_duplicates(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` and the columns named in ``keep``, for every row.

    Texts are equal when identical after lower-casing A-Z; NULL equals the
    empty text. The largest ``doc_id`` of a group stays; a NULL id never
    wins over a number, and rows that repeat the winning id all stay. An
    empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    text = filled("text")
    length = F.octet_length(text)
    by_length = F.xxhash64(length)
    by_prefix = F.xxhash64(length, lower_ascii(F.substring(text, 1, PREFIX_CHARS)))

    shared_length = bloom.might_contain(_repeated(docs, by_length), by_length, FILTER_WORDS)
    shared_prefix = bloom.might_contain(
        _repeated(docs.where(shared_length), by_prefix), by_prefix, FILTER_WORDS)

    # The value that told a text apart is its fingerprint: no row has a NULL or common one.
    fingerprint = (
        F.when(~shared_length, length.cast("string").cast("binary"))
        .when(~shared_prefix, F.concat_ws(":", length, by_prefix).cast("binary"))
        .otherwise(F.unhex(F.sha2(lower_ascii(text), 256))))
    rows = docs.select("doc_id", *keep, fingerprint.alias("_fingerprint"))
    groups = rows.groupBy("_fingerprint").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.where(F.col("group_size") > 1)
    single = F.col("group_size").isNull()
    return rows.join(groups, "_fingerprint", "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.when(single, True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        *keep)


def exact_duplicate_report(docs: DataFrame) -> DataFrame:
    """Every document with its group and the SHA-256 of its normalized text."""
    digest = F.sha2(lower_ascii(filled("text")), 256)
    return mark_exact_duplicates(docs.withColumn("text_sha256", digest), keep=["text_sha256"])
