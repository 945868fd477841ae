"""Shared inputs of the jobs: raw tables read with their declared schemas, then staged.

Every loader takes the folder that holds the raw Parquet tables; nothing is
cached, so Catalyst prunes each job's scan to the columns it reads and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import parse_time
from salescope.operators.deals import enrich_deals
from salescope.operators.staging import (
    clean_companies,
    clean_contacts,
    clean_deals,
    clean_events,
    timed_events,
    user_event_times,
)
from salescope.sources import read_raw


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def deals(spark: SparkSession, root: str, only: str | None = None) -> DataFrame:
    """Staged deals, one row per deal.

    ``only`` is an SQL filter on raw columns. Repeated rows of a deal are identical, so it is applied before
    they are removed and reaches the scan.
    """
    rows = raw(spark, root, "deals")
    return clean_deals(rows if only is None else rows.where(only))


def companies(spark: SparkSession, root: str) -> DataFrame:
    return clean_companies(raw(spark, root, "companies"))


def contacts(spark: SparkSession, root: str) -> DataFrame:
    return clean_contacts(raw(spark, root, "contacts"))


def events(spark: SparkSession, root: str) -> DataFrame:
    """Staged events, one row per event id."""
    return clean_events(raw(spark, root, "backend_events"))


def timed(spark: SparkSession, root: str) -> DataFrame:
    """Staged events whose time parsed."""
    return timed_events(events(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_deals(deals(spark, root))


def user_events(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Raw event rows with a user and a parsable time (copies kept; see user_event_times)."""
    base = raw(spark, root, "backend_events")
    if not extra:
        return user_event_times(base)
    return base.select(
        "user_id", parse_time("event_timestamp").alias("event_at"), *extra
    ).where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())


def event_times(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """``event_at`` of raw event rows with a parsable time, and other columns (copies kept)."""
    return raw(spark, root, "backend_events").select(
        parse_time("event_timestamp").alias("event_at"), *extra).where(F.col("event_at").isNotNull())


def read_raw_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table whose file schema is first checked against the declared one."""
    return read_raw(spark, root, name, validate=True)


def timed_with_properties(spark: SparkSession, root: str) -> DataFrame:
    """Distinct timed events (earliest delivery) with their JSON ``properties``."""
    raw_events = raw(spark, root, "backend_events")
    first = F.min(F.struct("received_at", "event_timestamp", "properties"))
    return (raw_events.groupBy("event_id").agg(first.alias("_r"))
            .select("event_id", parse_time("_r.event_timestamp").alias("event_at"), "_r.properties")
            .where(F.col("event_at").isNotNull()))
