"""A blocked Bloom filter made of DataFrame operations.

The filter is an array of 64-bit words. A key sets four bits of the one word
that its hash picks, so building it is one ``bit_or`` per word and testing a
key reads one array element. Its size is fixed by ``words``, whatever the
number of keys: with more keys than it was made for, more strangers pass, and
no key is ever missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: The largest filter has 32 MB.
MOST_WORDS = 1 << 22


def words_for(keys: int) -> int:
    """Words for a filter that lets about one stranger in 300 pass, or the most there may be."""
    return min(MOST_WORDS, 1 << max(10, (keys // 4).bit_length()))


def _word(key_hash: Column, words: int) -> Column:
    return F.pmod(key_hash, F.lit(words)).cast("int")


def _bits(key_hash: Column) -> Column:
    one = F.lit(1).cast("bigint")
    picks = [
        F.call_function("shiftleft", one, F.shiftrightunsigned(key_hash, s).bitwiseAND(F.lit(63)).cast("int"))
        for s in (58, 52, 46, 40)]
    return reduce(lambda a, b: a.bitwiseOR(b), picks)


def build(keys: DataFrame, key_hash: Column, words: int) -> Column:
    """The filter of all ``key_hash`` values in ``keys``, as one array-valued scalar."""
    spark = keys.sparkSession
    setbits = keys.groupBy(_word(key_hash, words).alias("word")).agg(F.bit_or(_bits(key_hash)).alias("bits"))
    dense = setbits.unionByName(
        spark.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits")))
    dense = dense.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    packed = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return dense.agg(F.transform(packed, lambda x: x["bits"]).alias("bloom")).scalar()


def might_contain(bloom: Column, key_hash: Column, words: int) -> Column:
    """False only if ``key_hash`` was never added."""
    bits = _bits(key_hash)
    return F.get(bloom, _word(key_hash, words)).bitwiseAND(bits) == bits
