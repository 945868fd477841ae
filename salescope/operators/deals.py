"""Deal enrichment: outcome, furthest stage, stage flags, durations, close periods.

All of it is one projection over staged deals; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import half_year_label, month_start
from salescope.operators.staging import NEGOTIATION, STAGES, entered_at

Stages = Sequence[tuple[str, str]]

ENRICHED_DEAL_COLUMNS = (
    "deal_id", "deal_name", "deal_type", "company_id", "amount", "created_at",
    "close_date", "is_closed", "is_closed_won", "outcome", "last_stage_reached",
    *[f"entered_{s}" for _, s in STAGES],
    "days_in_contract_negotiation", "days_to_close", "close_half_year", "close_month",
)


def outcome_expr() -> Column:
    """``won`` if the won flag is true, ``lost`` if closed and not won, else ``open``.

    A closed deal with a NULL won flag is ``open``.
    """
    won, closed = F.col("is_closed_won"), F.col("is_closed")
    return (
        F.when(won, F.lit("won"))
        .when(closed & ~won, F.lit("lost"))
        .otherwise(F.lit("open"))
    )


def dashboard_outcome_expr() -> Column:
    """The dashboard's labels: anything closed and not won counts as ``lost``."""
    return (
        F.when(F.col("is_closed_won"), F.lit("won"))
        .when(F.col("is_closed"), F.lit("lost"))
        .otherwise(F.lit("open"))
    )


def last_stage_expr(stages: Stages = STAGES) -> Column:
    """Furthest entered stage by stage order (not by time); ``Unknown`` if none."""
    return F.coalesce(
        *[F.when(F.col(entered_at(s)).isNotNull(), F.lit(label)) for label, s in reversed(stages)],
        F.lit("Unknown"),
    )


def deal_outcome(deals: DataFrame) -> DataFrame:
    return deals.withColumn("outcome", outcome_expr())


def last_stage_reached(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    return deals.withColumn("last_stage_reached", last_stage_expr(stages))


def stage_flags(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """One non-NULL ``entered_<stage>`` flag per stage."""
    return deals.withColumns(
        {f"entered_{s}": F.col(entered_at(s)).isNotNull() for _, s in stages})


def deal_durations(deals: DataFrame) -> DataFrame:
    """Adds ``days_in_contract_negotiation`` and ``days_to_close``.

    Both end at the close date and count midnights crossed between calendar
    dates; NULL when an end is NULL; negative values are kept.
    """
    close = F.col("close_date")
    return deals.withColumns({
        "days_in_contract_negotiation":
            F.datediff(close, F.col(entered_at("contract_negotiation"))).cast("bigint"),
        "days_to_close": F.datediff(close, F.col("created_at")).cast("bigint"),
    })


def close_periods(deals: DataFrame) -> DataFrame:
    """Adds ``close_half_year`` (``2025-H1``) and ``close_month``; NULL without a close date."""
    return deals.withColumns({
        "close_half_year": half_year_label("close_date"),
        "close_month": month_start("close_date"),
    })


def won_deals(deals: DataFrame) -> DataFrame:
    """Deals with a true won flag; ``is_closed`` is not consulted."""
    return deals.where(F.col("is_closed_won"))


def lost_deals(deals: DataFrame) -> DataFrame:
    """Closed deals whose won flag is false; a NULL flag leaves the deal out."""
    return deals.where(F.col("is_closed") & ~F.col("is_closed_won"))


def closed_deals(deals: DataFrame) -> DataFrame:
    """Closed deals that have a parsable close date."""
    return deals.where(F.col("is_closed") & F.col("close_date").isNotNull())


def deals_entering_stage(deals: DataFrame, stage: str = NEGOTIATION,
                         stages: Stages = STAGES) -> DataFrame:
    suffix = dict(stages)[stage]
    return deals.where(F.col(entered_at(suffix)).isNotNull())


def enrich_deals(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """The enriched deal table, one row per staged deal.

    Durations count midnights crossed between calendar dates and end at the
    close date; negative values are kept. Close periods are NULL without a
    close date.
    """
    close = F.col("close_date")
    return deals.select(
        "deal_id", "deal_name", "deal_type", "company_id", "amount", "created_at",
        "close_date", "is_closed", "is_closed_won",
        outcome_expr().alias("outcome"),
        last_stage_expr(stages).alias("last_stage_reached"),
        *[F.col(entered_at(s)).isNotNull().alias(f"entered_{s}") for _, s in stages],
        F.datediff(close, F.col(entered_at("contract_negotiation"))).cast("bigint")
        .alias("days_in_contract_negotiation"),
        F.datediff(close, F.col("created_at")).cast("bigint").alias("days_to_close"),
        half_year_label(close).alias("close_half_year"),
        month_start(close).alias("close_month"),
    )
