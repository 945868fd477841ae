"""Reproducible global shuffle into shards.

Every row gets a global number from its id, a keyed Feistel permutation maps
the numbers 0..N-1 onto themselves, and the permuted number alone gives the
row's shard and its slot there. Nothing but the row count and the seed
is needed to compute where any row goes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.columns import filled, whole_row

#: Rows are numbered bucket by bucket, so that numbering runs in parallel.
BUCKETS = 4096
ROUNDS = 6
#: Steps of a cycle walk in large tables. A step leaves the range with a chance
#: below 1 in 64 there, so that a walk of 64 steps has a chance below 2**-384.
WALK = 64


def _quotient(x: Column, by: int) -> Column:
    return ((x - F.pmod(x, F.lit(by))) / by).cast("bigint")


def global_row_numbers(docs: DataFrame) -> DataFrame:
    """``row`` with all columns, and ``row_number``: 0..N-1, decided by the rows' content alone.

    Buckets of hashed rows are numbered separately and joined to the few
    offsets of the buckets before them. Rows alike in every column are
    interchangeable.
    """
    hashable = [c for c, kind in docs.dtypes if "map<" not in kind]
    bucketed = docs.select(whole_row(docs), F.xxhash64(*[docs[f"`{c}`"] for c in hashable]).alias("tie")).withColumn(
        "bucket", F.pmod("tie", F.lit(BUCKETS)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("row.doc_id", "tie"))
    # At most BUCKETS rows of two numbers: a proven bound for the broadcast.
    return bucketed.withColumn("within", within).join(F.broadcast(offsets), "bucket").select(
        "row", (F.col("offset") + F.col("within") - 1).alias("row_number"))


def feistel_permutation(number: Column, n: int, seed: int) -> Column:
    """A keyed one-to-one map of 0..n-1 onto itself.

    The halves are the quotient and remainder by ``b`` of numbers below
    ``a * b``, the smallest such product above ``n``; results outside
    0..n-1 are mapped again until they fall inside. At most ``a`` numbers lie
    outside, so a walk ends after ``a`` steps at the latest.
    """
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))

    def permute(x: Column) -> Column:
        halves = F.struct(_quotient(x, b).alias("l"), F.pmod(x, F.lit(b)).alias("r"))
        return F.aggregate(
            F.array(*[F.lit(k) for k in range(ROUNDS)]), halves,
            lambda h, k: F.struct(
                F.when(k % 2 == 0, F.pmod(h["l"] + F.pmod(F.xxhash64(F.lit(seed), k, h["r"]), F.lit(a)), F.lit(a)))
                .otherwise(h["l"]).cast("bigint").alias("l"),
                F.when(k % 2 == 1, F.pmod(h["r"] + F.pmod(F.xxhash64(F.lit(seed), k, h["l"]), F.lit(b)), F.lit(b)))
                .otherwise(h["r"]).cast("bigint").alias("r")),
            lambda h: h["l"] * F.lit(b) + h["r"])

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(a, WALK))), permute(number.cast("bigint")),
        lambda x, _: F.when(x < n, x).otherwise(permute(x)))


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot``; shard sizes differ by one row at most.

    Slots count from 0 without gaps in every shard. Columns of these names
    are replaced. NULL ids and repeated rows are placed like any others; an
    empty table stays empty.
    """
    n = docs.count()
    numbered = global_row_numbers(docs.drop("shard", "slot"))
    placed = numbered.select("row", feistel_permutation(F.col("row_number"), n, seed).alias("place"))
    return placed.select(
        "row.*", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        _quotient(F.col("place"), shards).alias("slot"))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where every document goes, with its size in bytes and its text's CRC-32."""
    text = filled("text")
    narrow = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(narrow, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
