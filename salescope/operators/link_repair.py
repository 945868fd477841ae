"""Finds the company of CRM records whose company key is missing or points nowhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import spread
from salescope.operators.quality import normalized_text


def _matched(records: DataFrame, companies: DataFrame, key: Column) -> DataFrame:
    """One row per record: companies are reduced to one row per key first, so matches never multiply."""
    by_key = companies.select("company_id", key.alias("_key")).where(F.col("_key") != "").groupBy("_key").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("company_id").alias("company_id")).withColumn("_lone", spread("_key", "_key"))
    spread_out = records.withColumn("_key", F.nullif("_key", F.lit(""))).withColumn("_lone", spread("_key", "record_id"))
    return spread_out.join(by_key, ["_key", "_lone"], "left").select(
        "record_type", "record_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("company_id")).alias("company_id"))


def crm_link_repair(raw_deals: DataFrame, raw_contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Unlinked deals and contacts with the number of companies they match, and the company if it is one.

    A deal matches by the company name before the last `` - `` of its own name, a contact by the domain of its
    email address; case and outer spaces do not count. Records that match nothing are kept.
    """
    key = "hubspot_company_id"
    known = companies.select(F.col("company_id").alias(key)).where(F.col(key).isNotNull()).withColumn("_lone", spread(key, key))

    def unlinked(rows: DataFrame, record_id: str) -> DataFrame:
        return rows.withColumn("_lone", spread(key, record_id)).join(known, [key, "_lone"], "left_anti")

    name = normalized_text(F.regexp_extract("deal_name", r"(?s)^(.*) - ", 1))
    deals = unlinked(raw_deals.select("deal_id", "deal_name", key), "deal_id").dropDuplicates(["deal_id"]).select(
        F.lit("deal").alias("record_type"), F.col("deal_id").cast("string").alias("record_id"), name.alias("_key"))
    host = normalized_text(F.regexp_extract("email", r"(?s)@([^@]*)$", 1))
    contacts = unlinked(raw_contacts.select("contact_id", "email", key), "contact_id").select(
        F.lit("contact").alias("record_type"), F.col("contact_id").alias("record_id"), host.alias("_key"))
    domain = F.regexp_replace(normalized_text("domain"), r"^www\.", "")
    return _matched(deals, companies, normalized_text("company_name")).unionByName(
        _matched(contacts, companies, domain))
