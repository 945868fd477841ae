"""Companies that were entered more than once: names with a typing slip, and records merged into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.clusters import company_duplicate_clusters
from salescope.operators.quality import normalized_text
from salescope.operators.staging import distinct_deals
from salescope.functions import strict_amount


def misspelt_names(companies: DataFrame) -> DataFrame:
    """Pairs of company names that a single slip turns into each other, with the companies of each name.

    A name with one character left out, or with two neighbours swapped, is looked up among all names. Names that
    differ in one character meet on what is left without it and its place. Nearly every pair that meets is one to
    report, so the work grows with the names and the result.
    """
    names = companies.select(normalized_text("company_name").alias("name")).where("name != ''").groupBy("name").agg(
        F.count(F.lit(1)).alias("companies"))
    length = F.char_length("name")
    part = lambda first, n: F.substring("name", first, n)

    def variants(last: Column, variant) -> DataFrame:
        places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return names.select("name", "companies", F.explode(places).alias("place")).select(
            "name", "companies", "place", variant(F.col("place")).alias("variant"))

    shorter = variants(length, lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, length)))
    swapped = variants(length - 1, lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, length)))
    other = names.select(F.col("name").alias("other"), F.col("companies").alias("other_companies"))
    looked_up = shorter.unionByName(swapped).select("name", "companies", F.col("variant").alias("other")).join(other, "other")
    rest = shorter.select(F.col("name").alias("other"), F.col("companies").alias("other_companies"), "place", "variant")
    replaced = shorter.join(rest, ["place", "variant"])
    columns = ["name", "companies", "other", "other_companies"]
    pairs = looked_up.select(*columns).unionByName(replaced.select(*columns)).where("name != other")
    one, two = F.struct(F.col("name").alias("n"), F.col("companies").alias("c")), F.struct(
        F.col("other").alias("n"), F.col("other_companies").alias("c"))
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct().select(
        F.col("a.n").alias("name_a"), F.col("b.n").alias("name_b"), F.col("a.c").alias("companies_a"), F.col("b.c").alias("companies_b"))


def merged_company_keys(companies: DataFrame) -> DataFrame:
    """``old_company_id, company_id``: the record that each company record is merged into."""
    return company_duplicate_clusters(companies).select(
        F.col("company_id").alias("old_company_id"), F.col("cluster_id").alias("company_id"))


def merge_companies(companies: DataFrame, keys: DataFrame) -> DataFrame:
    """One record per merged company: each value is that of its oldest record that has one."""
    values = ("company_name", "domain", "industry", "country", "number_of_employees")
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("old_company_id", c)))[c].alias(c) for c in values]
    return companies.withColumnRenamed("company_id", "old_company_id").join(keys, "old_company_id").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("merged_records"), *first)


def move_to_merged(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deals or contacts with their company key moved on; keys that match no company stay as they are."""
    moved = rows.join(keys.withColumnsRenamed({"old_company_id": "hubspot_company_id", "company_id": "merged_id"}),
                      "hubspot_company_id", "left")
    return moved.withColumn("hubspot_company_id", F.coalesce("merged_id", "hubspot_company_id")).select(*rows.columns)


def merged_company_report(merged: DataFrame, deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """The merged companies with what each has. ``deals`` and ``contacts`` are raw rows with moved company keys."""
    won = F.col("is_closed_won")
    per_deals = distinct_deals(deals).groupBy(F.col("hubspot_company_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(won).alias("won_deals"),
        F.sum(F.when(won, strict_amount("amount")).cast("decimal(24,4)")).cast("double").alias("won_revenue"))
    per_contacts = contacts.groupBy(F.col("hubspot_company_id").alias("company_id")).agg(
        F.count_distinct("contact_id").alias("contacts"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return merged.join(per_deals, "company_id", "left").join(per_contacts, "company_id", "left").select(
        *merged.columns, count("deals"), count("contacts"), count("won_deals"), "won_revenue")
