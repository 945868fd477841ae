"""Approximate counts and quantiles with fixed-size sketches.

HyperLogLog++ (``approx_count_distinct``) keeps a few kilobytes per group
whatever the number of users, and merges across partitions, so the shuffle
carries sketches instead of user ids. Quantiles use Spark's Greenwald-Khanna
based ``percentile_approx``, which returns values taken from the data.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import month_start, pct
from salescope.operators.deals import won_deals
from salescope.operators.retention import _as_of_month, month_sets

# Relative standard deviation of the distinct-count sketches: 5% relative
# error is then five standard deviations away.
DISTINCT_RSD = 0.01

# Relative rank accuracy 1 / QUANTILE_ACCURACY for approximate quantiles.
QUANTILE_ACCURACY = 10_000

# Theta sketches keep 2**14 users; counts have a standard error below 1%.
SKETCH_BITS = 14


def approx_monthly_active_users(timed: DataFrame) -> DataFrame:
    """Estimated distinct users per month that has any timed event.

    Months whose only events lack a user get an estimate of 0. Repeated deliveries change nothing.
    """
    return timed.groupBy(month_start("event_at").alias("month")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("active_users_est"))


def approx_distinct_users_by_org(user_events: DataFrame) -> DataFrame:
    """Estimated distinct users per organization over the whole history."""
    return user_events.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("users_est"))


def approx_deal_size_quantiles(deals: DataFrame,
                               quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Approximate quartiles and 90th percentile of won amounts per deal type."""
    won = won_deals(deals).where(F.col("amount").isNotNull() & F.col("deal_type").isNotNull())
    agg = won.groupBy("deal_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        F.percentile_approx(F.col("amount").cast("double"), list(quantiles), QUANTILE_ACCURACY).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("deal_type", "deals", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_organizations(timed: DataFrame, k: int = 20) -> DataFrame:
    """Organizations sending the most events, with their event counts.

    Counting per organization is a partial aggregate whose output has one
    row per organization and map task, so exact counts cost no more than a
    count-min sketch here; the top ``k`` are then taken from that small
    table, which is the report itself.
    """
    counts = timed.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("events_est"))
    return counts.orderBy(F.desc("events_est"), F.asc("organization_id")).limit(k).select(
        "organization_id", F.col("events_est").cast("bigint"))


def approx_cohort_retention(user_events: DataFrame, horizon: int = 3,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Cohort retention with sketch-estimated user counts per cohort and month.

    Each user's month set gives the cohort; the users of each (cohort,
    offset) are counted with HyperLogLog++ sketches, so each cohort's state
    is a fixed number of registers regardless of its size.
    """
    sets = month_sets(user_events)
    agg = sets.groupBy("cohort_month").agg(*[
        F.approx_count_distinct(
            F.when(F.array_contains("months", F.add_months("cohort_month", n)), F.col("user_id")),
            DISTINCT_RSD).alias(f"e{n}")
        for n in range(horizon + 1)
    ]).where(F.col("cohort_month") < _as_of_month(as_of))
    return agg.select(
        "cohort_month",
        F.col("e0").cast("bigint").alias("starting_users"),
        *[F.col(f"e{n}").cast("bigint").alias(f"m{n}_returning") for n in range(1, horizon + 1)],
        *[pct(F.col(f"e{n}"), F.col("e0"), 2).alias(f"retention_rate_m{n}") for n in range(1, horizon + 1)],
    )


def monthly_action_users(user_events: DataFrame) -> DataFrame:
    """``month, event_name, users``: a theta sketch of the users who took each action in each month.

    Such sketches can be united and intersected later on, for any months and actions.
    """
    return user_events.groupBy(month_start("event_at").alias("month"), "event_name").agg(
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def shared_action_users(summaries: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Per quarter and pair of ``actions``, estimated users who took at least one of them, and both.

    ``actions`` are sorted. A quarter has one small sketch per action, so all its pairs are worked out in one row.
    """
    quarters = summaries.groupBy(F.trunc("month", "quarter").alias("quarter"), "event_name").agg(
        F.theta_union_agg("users", SKETCH_BITS).alias("users")).groupBy("quarter").agg(
        F.map_from_entries(F.collect_list(F.struct("event_name", "users"))).alias("users"))

    def pair(one: str, other: str) -> Column:
        a, b = F.try_element_at("users", F.lit(one)), F.try_element_at("users", F.lit(other))
        either = F.coalesce(F.theta_union(a, b, SKETCH_BITS), a, b)
        count = lambda users: F.coalesce(F.theta_sketch_estimate(users), F.lit(0)).cast("bigint")
        return F.struct(F.lit(one).alias("action_a"), F.lit(other).alias("action_b"), count(either).alias("either_est"),
                        count(F.theta_intersection(a, b)).alias("both_est"))

    return quarters.select("quarter", F.inline(F.array(*[pair(a, b) for a, b in itertools.combinations(actions, 2)])))


__all__ = [
    "approx_cohort_retention", "approx_deal_size_quantiles", "approx_distinct_users_by_org",
    "approx_monthly_active_users", "approx_top_organizations", "monthly_action_users", "shared_action_users",
]
