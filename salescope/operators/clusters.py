"""Record linkage: connected components of records that share a normalized key.

Records sharing a key are linked to the smallest record of that key (a star,
not all pairs), so the number of edges grows linearly with the records even
when one key is shared by very many of them. Components are then found by
merging linked records round by round. Each round is stored in the cluster's shared
checkpoint folder, which cuts the plan's lineage and lets a lost executor
recompute only the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.quality import normalized_text
from salescope.sources.sinks import stored


def star_edges(records: DataFrame, key: Column) -> DataFrame:
    """``src, dst`` edges from every record to the smallest record sharing ``key``.

    ``records`` has ``id`` (a sortable label) and the key columns; NULL keys
    never link. The smallest id per key is a partial aggregate, joined back
    on the key.
    """
    keyed = records.select("id", key.alias("_key")).where(F.col("_key").isNotNull())
    anchors = keyed.groupBy("_key").agg(F.min("id").alias("dst"))
    return (
        keyed.join(anchors, "_key", "inner")
        .where(F.col("id") != F.col("dst"))
        .select(F.col("id").alias("src"), "dst")
    )


def connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, label``: the smallest id of each record's connected component.

    ``edges`` are undirected (``src``, ``dst``). Each round merges every linked record
    into a neighbour and carries on with the links between merged records, so the work shrinks
    by a constant factor a round and the loop ends when no link is left. Neighbours are picked in an order that
    is random anew in each round, which keeps long chains from merging one by one.
    """
    merges: list[DataFrame] = []
    links = stored(edges.select("src", "dst").where("src != dst").distinct())
    while not links.isEmpty():
        turn = F.lit(len(merges))
        ranked = lambda c: F.struct(F.xxhash64(turn, c).alias("rank"), F.col(c).alias("id"))
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        merged = stored(both.groupBy("src").agg(F.min(ranked("dst")).alias("near")).select(
            F.col("src").alias("id"), F.least("near", ranked("src"))["id"].alias("into")))
        merged = stored(_follow(_follow(merged, merged), merged))
        merges.append(merged)
        for end in ("src", "dst"):
            links = links.join(merged.withColumnRenamed("id", end), end).withColumn(end, F.col("into")).drop("into")
        links = stored(links.where("src != dst").distinct())
    if not merges:
        return ids.select("id", F.col("id").alias("label"))
    roots = merges.pop()
    while merges:
        roots = _follow(merges.pop(), roots)
    least = roots.groupBy("into").agg(F.min("id").alias("label"))
    return ids.select("id").join(roots.join(least, "into").select("id", "label"), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label"))


def _follow(merged: DataFrame, further: DataFrame) -> DataFrame:
    """Where records end up that are merged twice."""
    onward = further.select(F.col("id").alias("into"), F.col("into").alias("end"))
    return merged.join(onward, "into", "left").select("id", F.coalesce("end", "into").alias("into"))


def _clusters(records: DataFrame, keys: Sequence[Column]) -> DataFrame:
    edges = star_edges(records, keys[0])
    for k in keys[1:]:
        edges = edges.unionByName(star_edges(records, k))
    labels = connected_components(records.select("id"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label")


def contact_identity_clusters(contacts: DataFrame) -> DataFrame:
    """Contacts of one person, linked by normalized email or by name within a company.

    Ids are ordered by their numeric value; the cluster id is the smallest.
    """
    records = contacts.select(
        F.struct(F.col("contact_id").cast("decimal(38,0)").alias("n"),
                 F.col("contact_id").alias("t")).alias("id"),
        normalized_text("email").alias("email"),
        "company_id",
        normalized_text("first_name").alias("first"),
        normalized_text("last_name").alias("last"),
    )
    name_key = F.when(
        F.col("company_id").isNotNull() & F.col("first").isNotNull() & F.col("last").isNotNull(),
        F.struct("company_id", "first", "last"))
    out = _clusters(records, [F.col("email"), name_key])
    return out.select(
        F.col("id.t").alias("contact_id"), F.col("label.t").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


def company_duplicate_clusters(companies: DataFrame) -> DataFrame:
    """Companies that may be one, linked by normalized domain or normalized name."""
    domain = F.regexp_replace(normalized_text("domain"), r"^www\.", "")
    records = companies.select(
        F.col("company_id").alias("id"),
        domain.alias("domain"),
        normalized_text("company_name").alias("name"),
    )
    out = _clusters(records, [F.col("domain"), F.col("name")])
    return out.select(
        F.col("id").cast("bigint").alias("company_id"), F.col("label").cast("bigint").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))
