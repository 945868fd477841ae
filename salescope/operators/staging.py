"""Staging: typed, renamed, de-duplicated copies of the raw inputs.

Each function takes a raw DataFrame with the declared raw schema and returns
the staged table. De-duplication keys on the table's key column only: copies
of a deal or an event are identical apart from receipt time, and keying on
one column lets Catalyst prune the columns a later job never reads out of the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import parse_time, parse_time_typed, strict_amount

# Funnel stages in order: display label and the raw column suffix of the
# stage's entry time (`date_entered_<suffix>`).
STAGES: tuple[tuple[str, str], ...] = (
    ("Pre-pitch", "pre_pitch"),
    ("Pitching", "pitching"),
    ("Product Testing", "product_testing"),
    ("Price Offering", "price_offering"),
    ("Contract Negotiation", "contract_negotiation"),
)
NEGOTIATION = "Contract Negotiation"

# Closing stages whose entry times are staged beside the funnel stages.
CLOSING_STAGES = ("closed_won", "closed_lost")

# Product event names the backend may send.
ACCEPTED_EVENT_NAMES = (
    "TokenGenerated", "SearchCreated", "SearchUpdated", "SearchExecuted",
    "SearchExported", "SearchResultAppraised", "SearchResultFullTextAppraised",
    "LabelCreated", "LabelUpdated", "LabelDeleted", "UserCreated", "UserUpdated",
    "OrganizationCreated", "OrganizationUpdated",
)

STAGED_DEAL_COLUMNS = (
    "deal_id", "company_id", "deal_name", "deal_type", "currency", "is_closed",
    "is_closed_won", "amount", "close_date", "date_entered_closed_won",
    *[f"entered_{s}_at" for _, s in STAGES],
    *[f"entered_{s}_at" for s in CLOSING_STAGES],
    "created_at",
)


def entered_at(suffix: str) -> str:
    """Staged column name of a stage's entry time."""
    return f"entered_{suffix}_at"


def distinct_deals(raw: DataFrame) -> DataFrame:
    """One raw row per deal: repeated export rows are identical copies."""
    return raw.dropDuplicates(["deal_id"])


def clean_deals(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Staged deals: renamed keys, strict amount, lenient stage and close times.

    ``pipeline`` is dropped; ``hubspot_company_id`` becomes ``company_id``;
    ``amount`` is trimmed text read as ``decimal(38,9)`` and non-numeric text
    fails the job; every time column is parsed leniently (junk gives NULL).
    The raw closed-won entry text is kept beside its parsed time.
    """
    src = distinct_deals(raw) if dedupe else raw
    return src.select(
        F.col("deal_id").cast("bigint").alias("deal_id"),
        F.col("hubspot_company_id").cast("bigint").alias("company_id"),
        "deal_name",
        "deal_type",
        "currency",
        F.col("is_closed").cast("boolean").alias("is_closed"),
        F.col("is_closed_won").cast("boolean").alias("is_closed_won"),
        strict_amount("amount").alias("amount"),
        parse_time("close_date").alias("close_date"),
        F.col("date_entered_closed_won").cast("string").alias("date_entered_closed_won"),
        *[parse_time(f"date_entered_{s}").alias(entered_at(s)) for _, s in STAGES],
        *[parse_time(f"date_entered_{s}").alias(entered_at(s)) for s in CLOSING_STAGES],
        parse_time("create_date").alias("created_at"),
    )


def clean_companies(raw: DataFrame) -> DataFrame:
    """Staged companies: every value unchanged, ``create_date`` as ``created_at``."""
    dtype = dict(raw.dtypes)["create_date"]
    return raw.select(
        F.col("company_id").cast("bigint").alias("company_id"),
        "company_name", "domain", "industry", "country", "number_of_employees",
        parse_time_typed("create_date", dtype).alias("created_at"),
    )


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Staged contacts: company key renamed, creation time parsed leniently."""
    return raw.select(
        F.col("contact_id").cast("string").alias("contact_id"),
        "first_name", "last_name", "email", "job_title", "lifecycle_stage",
        F.col("hubspot_company_id").cast("bigint").alias("company_id"),
        parse_time("create_date").alias("created_at"),
    )


def distinct_events(raw: DataFrame) -> DataFrame:
    """One raw row per ``event_id``: the earliest delivery.

    Redeliveries carry the same content with a later receipt time, so the
    earliest receipt is the original delivery; should copies ever disagree,
    the choice stays deterministic (ties broken by the remaining fields).
    """
    first = F.min(F.struct("received_at", "event_timestamp", "event_name", "user_id", "organization_id"))
    return raw.groupBy("event_id").agg(first.alias("_r")).select(
        "event_id", "_r.received_at", "_r.event_timestamp", "_r.event_name", "_r.user_id",
        "_r.organization_id")


def clean_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Staged events: one row per ``event_id`` with the parsed ``event_at``.

    Redeliveries share ``event_id`` and differ only in receipt time, which is
    not kept, so they collapse to one row. Rows without a usable time or user
    are kept here and dropped by the jobs that need them. With ``strict`` a
    non-NULL time text that does not parse fails the job.
    """
    at = parse_time("event_timestamp")
    if strict:
        at = F.when(
            F.col("event_timestamp").isNotNull() & at.isNull(),
            F.raise_error(F.concat(F.lit("bad event time: "), F.col("event_timestamp")))
            .cast("timestamp_ntz"),
        ).otherwise(at)
    return distinct_events(raw).select(
        F.col("event_id").cast("string").alias("event_id"),
        "event_name",
        at.alias("event_at"),
        "user_id",
        "organization_id",
    )


def timed_events(events: DataFrame) -> DataFrame:
    """Staged events whose time parsed."""
    return events.where(F.col("event_at").isNotNull())


def user_event_times(raw: DataFrame, *also: str) -> DataFrame:
    """``user_id, event_at``, and columns named in ``also``, of raw rows with a user and a parsable time.

    Repeated deliveries are not removed: every job built on this (first
    event, active months, distinct users) gives the same answer with or
    without copies, so it skips the de-duplication shuffle.
    """
    return (
        raw.select("user_id", parse_time("event_timestamp").alias("event_at"), *also)
        .where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
    )
