"""Customers: companies with at least one won deal, and reports built on them.

Joins against the company table use left-semi or left joins on the company
key and leave the physical strategy to Spark's adaptive execution: the
company table grows with the data, so it is never broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import pct, ratio_round, spread
from salescope.operators.deals import won_deals
from salescope.operators.quality import normalized_text
from salescope.sources.sinks import stored

COMPANY_COLUMNS = (
    "company_id", "company_name", "domain", "industry", "country",
    "number_of_employees", "created_at",
)


def won_company_ids(deals: DataFrame) -> DataFrame:
    """Distinct company keys of won deals; orphans kept, NULL kept once."""
    return won_deals(deals).select("company_id").distinct()


def verified_customers(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Won company keys that exist in the company table."""
    return won_company_ids(deals).join(companies.select("company_id"), "company_id", "left_semi")


def total_customers(deals: DataFrame, companies: DataFrame | None = None) -> DataFrame:
    """The customer mart: one row, ``total_active_customers``.

    With ``companies`` only keys that exist count; without it every distinct
    won key counts, orphans and NULL included.
    """
    ids = won_company_ids(deals) if companies is None else verified_customers(deals, companies)
    return ids.agg(F.count(F.lit(1)).cast("bigint").alias("total_active_customers"))


def customer_companies(companies: DataFrame, deals: DataFrame) -> DataFrame:
    """Company rows that have at least one won deal, each once."""
    won = won_company_ids(deals).where(F.col("company_id").isNotNull())
    return companies.join(won, "company_id", "left_semi")


def customers_by(companies: DataFrame, deals: DataFrame, column: str) -> DataFrame:
    """Customer companies counted per non-NULL value of ``column``, compared exactly."""
    return (
        customer_companies(companies, deals)
        .where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_count_definitions(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Customer counts under the mart and dashboard definitions, and what separates them.

    Won deals are reduced to one row per company key (NULL included) with its
    number of distinct deals, then tagged with whether the company exists;
    one aggregate over those rows gives every count.
    """
    # Staged deals hold one row per deal, so counting rows counts deals.
    per_key = won_deals(deals).groupBy("company_id").agg(F.count(F.lit(1)).alias("_deals"))
    known = companies.select("company_id", F.lit(True).alias("_known"))
    tagged = per_key.join(known, "company_id", "left")
    key, is_known = F.col("company_id"), F.col("_known").isNotNull()
    return tagged.agg(
        F.count_if(is_known).cast("bigint").alias("mart_customers"),
        F.count(F.lit(1)).cast("bigint").alias("dashboard_customers"),
        F.count_if(key.isNotNull() & ~is_known).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(key.isNull(), F.col("_deals"))), F.lit(0))
        .cast("bigint").alias("null_key_won_deals"),
    )


def reconcile_customers(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Companies marked customer by contacts against companies with a won deal."""
    c = (contacts.where((F.col("lifecycle_stage") == "customer") & F.col("company_id").isNotNull())
         .select("company_id").distinct().withColumn("_c", F.lit(True)))
    d = (won_deals(deals).where(F.col("company_id").isNotNull())
         .select("company_id").distinct().withColumn("_d", F.lit(True)))
    both = c.join(d, "company_id", "full")
    return both.agg(
        F.count_if(F.col("_c").isNotNull() & F.col("_d").isNotNull()).alias("both"),
        F.count_if(F.col("_c").isNotNull() & F.col("_d").isNull()).alias("contacts_only"),
        F.count_if(F.col("_c").isNull() & F.col("_d").isNotNull()).alias("deals_only"),
    )


def contact_lifecycle_mix(companies: DataFrame, deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts per lifecycle stage, case and outer white space folded, by kind of company.

    ``company_group`` is ``customer`` (a known company with a won deal),
    ``prospect`` (a known company without one) or ``unknown`` (no company
    key, or a key missing from the company table). A stage that is empty
    after folding is NULL. ``contacts`` counts distinct contact ids and
    ``spellings`` the distinct raw stage texts folded into the stage.

    Contacts without a company key are spread over all tasks. The
    one-row-per-company flags are stored before the join, as adaptive execution splits a
    very large company's contacts only if the other side is a plain table.
    """
    stage = F.nullif(normalized_text("lifecycle_stage"), F.lit(""))
    rows = contacts.select(
        "company_id", stage.alias("lifecycle_stage"), F.col("lifecycle_stage").alias("_raw"), "contact_id",
        spread("company_id", "contact_id").alias("_lone"))
    won = (won_deals(deals).where(F.col("company_id").isNotNull()).select("company_id").distinct()
           .withColumn("_won", F.lit(True)))
    flags = (companies.where(F.col("company_id").isNotNull()).select("company_id").distinct()
             .join(won, "company_id", "left").withColumn("_known", F.lit(True)))
    tagged = rows.join(stored(flags).withColumn("_lone", spread("company_id", "company_id")), ["company_id", "_lone"], "left")
    group = (F.when(F.col("_won").isNotNull(), F.lit("customer"))
             .when(F.col("_known").isNotNull(), F.lit("prospect")).otherwise(F.lit("unknown")))
    return tagged.groupBy("lifecycle_stage", group.alias("company_group")).agg(
        F.count_distinct("contact_id").cast("bigint").alias("contacts"),
        F.count_distinct("_raw").cast("bigint").alias("spellings"),
    )

def customer_revenue_by_company(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Per won company key (orphans included): deals, revenue, first and last win."""
    per_key = (
        won_deals(deals).where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("won_deals"),
            F.sum("amount").alias("_revenue"),
            F.min("close_date").alias("first_won_close"),
            F.max("close_date").alias("last_won_close"),
        )
    )
    attrs = companies.select("company_id", "company_name", "country", "industry")
    return per_key.join(attrs, "company_id", "left").select(
        "company_id", "company_name", "country", "industry",
        F.col("won_deals").cast("bigint"),
        F.col("_revenue").cast("double").alias("won_revenue"),
        "first_won_close", "last_won_close",
    )


def top_customers_by_revenue(deals: DataFrame, companies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the largest won revenue; ties go to the smaller key.

    Revenue is summed per company with a partial aggregate before the
    shuffle; the ranking then runs over one row per company, and only the
    top ``k`` rows are kept, which is the report itself.
    """
    revenue = (
        won_deals(deals).where(F.col("amount").isNotNull())
        .groupBy("company_id").agg(F.sum("amount").alias("_revenue"))
        .join(companies.select("company_id"), "company_id", "left_semi")
    )
    top = revenue.orderBy(F.desc("_revenue"), F.asc("company_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("_revenue"), F.asc("company_id"))).cast("bigint"))
    names = companies.select("company_id", "company_name")
    return ranked.join(names, "company_id", "left").select(
        "rank", "company_id", "company_name", F.col("_revenue").cast("double").alias("revenue"))


def new_customers_by_month(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """New customers per month of their first dated win, with the running total."""
    first = (
        won_deals(deals).where(F.col("close_date").isNotNull())
        .groupBy("company_id").agg(F.trunc(F.min("close_date").cast("date"), "month").alias("month"))
        .join(companies.select("company_id"), "company_id", "left_semi")
    )
    monthly = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    running = F.sum("new_customers").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "month", F.col("new_customers").cast("bigint"),
        running.cast("bigint").alias("cumulative_customers"))


def contact_coverage_by_customer(companies: DataFrame, deals: DataFrame,
                                 contacts: DataFrame) -> DataFrame:
    """Per customer company: contacts, customer-stage contacts and contacts with email.

    Contacts are aggregated per company before the join, so the join meets
    one row per company on each side.
    """
    customers = customer_companies(companies, deals).select("company_id")
    per_company = (
        contacts.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.count_if(F.col("lifecycle_stage") == "customer").alias("customer_contacts"),
            F.count_if(F.col("email").isNotNull()).alias("contacts_with_email"),
        )
    )
    return customers.join(per_company, "company_id", "left").select(
        "company_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("contacts", "customer_contacts", "contacts_with_email")],
    )


def acv_by_country(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Won deals, revenue and average contract value per company country."""
    won = won_deals(deals).select("deal_id", "company_id", "amount")
    joined = won.join(companies.select("company_id", "country"), "company_id", "inner")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("won_deals"),
        F.sum("amount").alias("_rev"),
    ).select(
        "country", "won_deals", F.col("_rev").cast("double").alias("total_revenue"),
        ratio_round(F.col("_rev"), F.col("won_deals"), 2).alias("average_contract_value"),
    )


def win_rate_by_segment(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Closed-deal win rate per company industry and employee band."""
    closed = deals.where(F.col("is_closed")).select("company_id", "is_closed_won")
    joined = closed.join(
        companies.select("company_id", "industry", "number_of_employees"), "company_id", "inner")
    return joined.groupBy("industry", "number_of_employees").agg(
        F.count(F.lit(1)).cast("bigint").alias("closed_deals"),
        F.count_if(F.col("is_closed_won")).cast("bigint").alias("won_deals"),
    ).withColumn("win_rate_pct", pct(F.col("won_deals"), F.col("closed_deals"), 1))


def revenue_rollup_country_industry(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Won deals and revenue by country and industry, with country subtotals and a total.

    ``rollup`` makes all three levels in one aggregate; ``grouping_id``
    tells a subtotal's NULL apart from a NULL country or industry.
    """
    won = won_deals(deals).select("company_id", "amount")
    joined = won.join(companies.select("company_id", "country", "industry"), "company_id", "inner")
    agg = joined.rollup("country", "industry").agg(
        F.count(F.lit(1)).cast("bigint").alias("won_deals"),
        F.sum("amount").cast("double").alias("revenue"),
        F.grouping_id().alias("_g"),
    )
    level = (F.when(F.col("_g") == 0, F.lit("country_industry"))
             .when(F.col("_g") == 1, F.lit("country")).otherwise(F.lit("total")))
    return agg.select(level.alias("level"), "country", "industry", "won_deals", "revenue")


def deal_company_orphans(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Deals whose non-NULL company key matches no company."""
    return (
        deals.where(F.col("company_id").isNotNull())
        .join(companies.select("company_id"), "company_id", "left_anti")
        .select("deal_id", "company_id", "is_closed_won")
    )


__all__ = [
    "acv_by_country", "contact_coverage_by_customer", "contact_lifecycle_mix", "customer_companies",
    "customer_count_definitions", "customer_revenue_by_company", "customers_by",
    "deal_company_orphans", "new_customers_by_month", "reconcile_customers",
    "revenue_rollup_country_industry", "top_customers_by_revenue", "total_customers",
    "verified_customers", "win_rate_by_segment", "won_company_ids",
]
