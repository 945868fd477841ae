"""Mix sources to target weights by drawing blocks of documents.

Every source is cut into blocks by a hash of the document id. From the target
of a source follows how many of its blocks the mix draws (its quota, with
repeats where the target exceeds the source). A splitting tree then deals the
quotas of all sources out to the output shards: at each node the pooled draws
are halved at random without replacement, so the numbers per source follow a
multivariate hypergeometric law and every shard gets an equal number of
blocks. Each draw stands for the next block in its source's permutation, so
shards hold disjoint blocks. Documents are only joined to the small table of
blocks and shuffled locally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.columns import whole_row, word_count

#: Blocks per source. The tables of blocks and draws grow with the number of
#: sources of a mix, not with their documents.
BLOCKS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the words each source gives to the mix.

    Sources in code point order, NULL last, take the weights in turn and share
    the total of all sizes. A target stops at ``max_repeats`` times its source; the
    excess goes to the others by weight. Sources fill up in order of their
    limit per weight, so the level at which the rest is shared is found in one
    pass over the sorted sources.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank - 1, F.lit(len(weights))))
    limited = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * max_repeats)
    limited = limited.withColumn("_fill", F.col("_limit") / F.col("_weight"))
    filling = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0)))
             / F.sum("_weight").over(later))
    leveled = limited.withColumn("_level", level).withColumn("_full", F.col("_fill") <= F.col("_level"))
    # The first source that does not fill up has the level of all that follow.
    shared = F.min_by("_level", F.when(~F.col("_full"), F.struct("_fill", "_level"))).over(everything)
    return leveled.select(
        "source", "source_size",
        F.when(F.col("_full"), F.col("_limit").cast("double"))
        .otherwise(shared * F.col("_weight")).alias("target"))


def _deal(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to the draws by halving them at random, node by node."""
    dealt = draws.withColumn("_lo", F.lit(0)).withColumn("_hi", F.lit(shards))
    for level in range(math.ceil(math.log2(max(shards, 1)))):
        node = Window.partitionBy("_lo", "_hi")
        order = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "_draw"), "source", "_draw"))
        middle = F.floor((F.col("_lo") + F.col("_hi")) / 2).cast("int")
        share = (middle - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
        left = order <= F.round(F.count(F.lit(1)).over(node) * share)
        dealt = (dealt.withColumn("_middle", middle).withColumn("_left", left)
                 .withColumn("_lo", F.when(F.col("_left"), F.col("_lo")).otherwise(F.col("_middle")))
                 .withColumn("_hi", F.when(F.col("_left") & (F.col("_middle") > F.col("_lo")), F.col("_middle"))
                             .otherwise(F.col("_hi"))))
    return dealt.select("source", "_block", "_whole", F.col("_lo").alias("_shard"))


def plan_blocks(sized: DataFrame, weights: Sequence[float], max_repeats: int, shards: int, seed: int) -> DataFrame:
    """Per source and block: the shards that draw it whole, and at most one that draws a part.

    ``_room`` is the number of words that the partly drawn block still gives.
    """
    blocks = sized.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    targets = source_targets(
        blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_repeats)
    blocks = blocks.withColumnRenamed("source", "_from").join(
        targets, F.col("_from").eqNullSafe(F.col("source"))).drop("_from")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "_block"), "_block")
    before = F.sum("_words").over(permuted) - F.col("_words")
    place = F.row_number().over(permuted)
    blocks = (blocks.withColumn("_repeats", repeats.cast("int"))
              .withColumn("_room", F.col("target") - F.col("_repeats") * F.col("source_size") - before)
              .withColumn("_place", place))
    count = F.col("_repeats") + (F.col("_room") > 0).cast("int")
    draws = blocks.where(count > 0).select(
        "source", "_block", "_place", "_repeats", (F.col("_room") >= F.col("_words")).alias("_fits"),
        F.explode(F.sequence(F.lit(1), count)).alias("_turn"))
    draws = draws.select(
        "source", "_block", ((F.col("_turn") - 1) * BLOCKS + F.col("_place")).alias("_draw"),
        ((F.col("_turn") <= F.col("_repeats")) | F.col("_fits")).alias("_whole"))
    dealt = _deal(draws, shards, seed).groupBy("source", "_block").agg(
        F.array_sort(F.collect_list(F.when(F.col("_whole"), F.col("_shard")))).alias("_shards"),
        F.max(F.when(~F.col("_whole"), F.col("_shard"))).alias("_part"))
    dealt = dealt.withColumnRenamed("source", "_from").withColumnRenamed("_block", "_of")
    return blocks.join(
        dealt, F.col("_from").eqNullSafe(F.col("source")) & (F.col("_of") == F.col("_block")), "left").select(
        F.col("source").alias("_source"), F.col("_block").alias("_number"), "source_size", "target", "_room",
        F.coalesce("_shards", F.array().cast("array<int>")).alias("shards"), "_part")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                shards: int = 8, seed: int = 29) -> DataFrame:
    """Add ``size, source_size, target, shards`` to every document.

    ``shards`` lists the output shards that take the document, with one
    entry per copy; an untaken document has none. The words taken
    from a source miss its target by half a document at most. NULL text has no
    words, a NULL source is a source of its own, and repeated rows count and are drawn
    separately. An empty table stays empty. Columns of the added names are replaced.
    """
    added = ["size", "source_size", "target", "shards"]
    sized = docs.select(
        whole_row(docs, added), "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).alias("_block"))
    plan = plan_blocks(sized.select("source", "_block", "size"), weights, max_repeats, shards, seed)
    joined = sized.join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_number")))
    whole = joined.where(F.col("_part").isNull())
    # One block per source is cut: there documents are taken in order while the middle of each fits.
    order = Window.partitionBy("_source", "_number").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    cut = joined.where(F.col("_part").isNotNull()).withColumn(
        "_middle", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
    cut = cut.withColumn("shards", F.when(
        F.col("_middle") <= F.col("_room"), F.concat("shards", F.array("_part"))).otherwise(F.col("shards")))
    return whole.select("row.*", *added).unionByName(cut.select("row.*", *added))


def mixed_rows(mixed: DataFrame, columns: Sequence[str], seed: int = 31) -> DataFrame:
    """The mix itself: one row per taken copy, in random order within each partition."""
    copies = mixed.select(
        F.struct(*columns).alias("row"), F.posexplode("shards").alias("copy", "shard"))
    return copies.sortWithinPartitions(
        "shard", F.xxhash64(F.lit(seed), "shard", "row.doc_id", "copy")).select("row.*")


def mixing_report(docs: DataFrame) -> DataFrame:
    """What the mix takes from every document, in words."""
    return mix_sources(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target",
        (F.size("shards") * F.col("size")).cast("bigint").alias("taken"))
