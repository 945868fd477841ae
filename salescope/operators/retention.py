"""User (or organization) cohorts and month-by-month retention.

The shape that scales: each unit's set of active months is built with one
partially aggregated ``collect_set`` (a set is bounded by the months of
history, so a very busy user costs no more than a quiet one), the cohort is
the set's minimum, and every retention count is a conditional count over
those per-unit rows. Events are scanned once and shuffled once, and repeated
events change nothing, so no event de-duplication is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import month_offset, month_start, pct
from salescope.sources.sinks import stored


def _as_of_month(as_of: dt.date | str | None) -> Column:
    d = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.trunc(d, "month")


def complete_cohorts(cohorts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Cohorts that start strictly before the month of ``as_of`` (today by default)."""
    return cohorts.where(F.col("cohort_month") < _as_of_month(as_of))


def drop_latest_cohort(cohorts: DataFrame) -> DataFrame:
    """Removes the newest cohort present, whatever the date.

    The unpartitioned window runs over aggregated cohort rows (one per
    month of history), never over events.
    """
    newest = F.max("cohort_month").over(Window.partitionBy())
    return cohorts.withColumn("_newest", newest).where(
        F.col("cohort_month") < F.col("_newest")).drop("_newest")


def month_sets(unit_events: DataFrame, unit: str = "user_id", at: str = "event_at") -> DataFrame:
    """``<unit>, months, cohort_month``: the active months of each unit and the first one."""
    return (
        unit_events.groupBy(unit)
        .agg(F.collect_set(month_start(at)).alias("months"))
        .withColumn("cohort_month", F.array_min("months"))
    )


def user_cohorts(user_events: DataFrame) -> DataFrame:
    """Each user's cohort: the first day of the month of their earliest event."""
    return user_events.groupBy("user_id").agg(month_start(F.min("event_at")).alias("cohort_month"))


def user_active_months(user_events: DataFrame) -> DataFrame:
    """Distinct ``user_id, activity_month`` pairs."""
    return user_events.select("user_id", month_start("event_at").alias("activity_month")).distinct()


def cohort_activity(user_events: DataFrame) -> DataFrame:
    """Each user's active months with cohort month and month offset, from one set per user."""
    sets = month_sets(user_events)
    return sets.select(
        F.col("user_id").alias("unique_user_id"), "cohort_month",
        F.explode("months").alias("activity_month"),
    ).withColumn("month_number", month_offset("activity_month", "cohort_month"))


def cohort_retention(unit_events: DataFrame, horizon: int = 3,
                     as_of: dt.date | str | None = None, unit: str = "user_id",
                     label: str = "users") -> DataFrame:
    """The retention mart: per complete cohort, units returning in exactly month N.

    A cohort is complete when it starts strictly before the month of
    ``as_of`` (today by default); older cohorts still count activity in
    later, partial months, and months not yet reached count 0. Rates are
    percentages of the cohort size, 2 places, half away from zero. The cut
    is applied to cohorts, never to events, so older cohorts keep all of
    their activity.
    """
    return complete_cohorts(retention_of_sets(month_sets(unit_events, unit), horizon, label), as_of)


def retention_of_sets(sets: DataFrame, horizon: int = 3, label: str = "users") -> DataFrame:
    """Retention of every cohort from the active ``months`` and ``cohort_month`` of each unit."""
    returning = [
        F.count_if(F.array_contains("months", F.add_months("cohort_month", n))).alias(f"m{n}_returning")
        for n in range(1, horizon + 1)
    ]
    start = f"starting_{label}"
    agg = sets.groupBy("cohort_month").agg(F.count(F.lit(1)).alias(start), *returning)
    return agg.select(
        "cohort_month",
        F.col(start).cast("bigint"),
        *[F.col(f"m{n}_returning").cast("bigint") for n in range(1, horizon + 1)],
        *[pct(F.col(f"m{n}_returning"), F.col(start), 2).alias(f"retention_rate_m{n}")
          for n in range(1, horizon + 1)],
    )


def add_months_seen(users: DataFrame, user_events: DataFrame) -> DataFrame:
    """``user_id, months, cohort_month`` of all users after more events; only the new events are read."""
    new = month_sets(user_events).select("user_id", F.col("months").alias("new"))
    months = F.array_union(*[F.coalesce(c, F.array().cast("array<date>")) for c in ("months", "new")])
    return users.select("user_id", "months").join(new, "user_id", "full").select("user_id", months.alias("months")).withColumn(
        "cohort_month", F.array_min("months"))


def changed_cohorts(marts: DataFrame) -> DataFrame:
    """The rows of ``marts``, one mart per ``delivery_month``, whose counts are new or differ from the mart before.

    A cohort that has lost its last user, because earlier events of all its users arrived, gets a row of zeros.
    """
    counts = [c for c in marts.columns if c == "starting_users" or c.endswith("_returning")]
    cohort = Window.partitionBy("cohort_month").orderBy("number")
    # A mart has one row per month of history, so all of them together are still a small table.
    rows = marts.select("delivery_month", "cohort_month", F.struct(*counts).alias("now")).withColumn(
        "number", F.dense_rank().over(Window.orderBy("delivery_month")))
    months = rows.select((F.col("number") - 1).alias("number"), F.col("delivery_month").alias("next_month")).distinct()
    before = F.when(F.lag("number").over(cohort) == F.col("number") - 1, F.lag("now").over(cohort))
    followed = F.coalesce(F.lead("number").over(cohort) == F.col("number") + 1, F.lit(False))
    none = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in counts])
    states = F.array(
        F.when(~F.col("now").eqNullSafe(before), F.struct(F.col("delivery_month").alias("month"), F.col("now").alias("counts"))),
        F.when(~followed & F.col("next_month").isNotNull(), F.struct(F.col("next_month").alias("month"), none.alias("counts"))))
    found = rows.join(months, "number", "left").withColumn("states", states)
    return found.select("cohort_month", F.explode("states").alias("state")).where(
        "state is not null").select(F.col("state.month").alias("delivery_month"), "cohort_month", "state.counts.*")


def retention_curve(user_events: DataFrame, horizon: int = 12,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Long-form retention: users and rate for every cohort and month offset.

    Every offset from 0 to ``horizon`` whose month falls before the month of
    ``as_of`` gets a row, with 0 users when nobody returned.
    """
    cut = _as_of_month(as_of)
    sets = month_sets(user_events)
    offsets = F.sequence(F.lit(0), F.lit(horizon))
    counts = sets.select(
        "cohort_month",
        F.transform(offsets, lambda n: F.array_contains("months", F.add_months("cohort_month", n)).cast("int"))
        .alias("hits"),
    ).groupBy("cohort_month").agg(
        *[F.sum(F.col("hits")[n]).alias(f"u{n}") for n in range(horizon + 1)])
    rows = counts.where(F.col("cohort_month") < cut).select(
        "cohort_month",
        F.inline(F.array(*[
            F.struct(F.lit(n).cast("bigint").alias("month_number"), F.col(f"u{n}").alias("users"))
            for n in range(horizon + 1)
        ])),
        F.col("u0").alias("_base"),
    )
    return rows.where(F.add_months("cohort_month", F.col("month_number").cast("int")) < cut).select(
        "cohort_month", "month_number", F.col("users").cast("bigint"),
        pct(F.col("users"), F.col("_base"), 2).alias("retention_pct"))


def retention_matrix(user_events: DataFrame, horizon: int = 3) -> DataFrame:
    """Dashboard cohort table: users at offsets 0..horizon and percentages of month 0.

    The newest cohort in the data is always dropped (it is still filling).
    Percentages have 1 place with ties to even.
    """
    sets = month_sets(user_events)
    counts = sets.groupBy("cohort_month").agg(*[
        F.count_if(F.array_contains("months", F.add_months("cohort_month", n))).alias(f"m{n}")
        for n in range(horizon + 1)
    ])
    kept = drop_latest_cohort(counts)
    return kept.select(
        "cohort_month",
        *[F.col(f"m{n}").cast("bigint") for n in range(horizon + 1)],
        *[pct(F.col(f"m{n}"), F.col("m0"), 1, half_even=True).alias(f"m{n}_pct")
          for n in range(1, horizon + 1)],
    )


def retention_long(matrix: DataFrame, horizon: int = 3) -> DataFrame:
    """The matrix's percentages as ``cohort`` (``yyyy-MM``), ``month`` label, ``retention_pct``."""
    wide = matrix.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        *[F.col(f"m{n}_pct").alias(f"M{n} %") for n in range(1, horizon + 1)],
    )
    return wide.unpivot(
        "cohort", [f"M{n} %" for n in range(1, horizon + 1)], "month", "retention_pct")


def events_with_cohort(timed: DataFrame, user_events: DataFrame,
                       horizon: int | None = None) -> DataFrame:
    """Every timed event tagged with its user's cohort month and month offset.

    The per-user cohort table is joined to the events on ``user_id``. It is
    stored first: adaptive execution splits the partitions of very busy users only if
    the other side of the join is a plain table. Events without a user skip the join.
    """
    cohorts = stored(user_cohorts(user_events))
    with_user = timed.where(F.col("user_id").isNotNull()).join(cohorts, "user_id", "left")
    no_user = timed.where(F.col("user_id").isNull()).withColumn(
        "cohort_month", F.lit(None).cast("date"))
    tagged = with_user.unionByName(no_user.select(*with_user.columns))
    out = tagged.select(
        "event_id", "user_id", "event_at", "cohort_month",
        month_offset(month_start("event_at"), "cohort_month").alias("month_number"),
    )
    if horizon is not None:
        out = out.where(F.col("month_number").between(0, horizon))
    return out


def search_funnel_by_cohort(user_events: DataFrame) -> DataFrame:
    """Per cohort: users who created a search, then executed one, then exported one.

    Per user, the first event, the first search creation and the last export
    are plain partial aggregates. The first execution at or after the
    creation depends on that creation time. Executions are therefore reduced to the earliest of each
    user and day before they meet it; only those of the very day of the creation are compared one by one.
    """
    name = F.col("event_name")
    per_user = user_events.groupBy("user_id").agg(
        F.min("event_at").alias("_first"),
        F.min(F.when(name == "SearchCreated", F.col("event_at"))).alias("_c"),
        F.max(F.when(name == "SearchExported", F.col("event_at"))).alias("_x"),
    )
    created = per_user.where(F.col("_c").isNotNull()).select("user_id", "_c")
    day = F.col("event_at").cast("date")
    runs = user_events.where(name == "SearchExecuted").select("user_id", day.alias("_day"), "event_at")
    later = (
        runs.groupBy("user_id", "_day").agg(F.min("event_at").alias("event_at"))
        .join(created, "user_id").where(F.col("_day") > F.col("_c").cast("date"))
    )
    same_day = runs.join(created.withColumn("_day", F.col("_c").cast("date")), ["user_id", "_day"]).where(
        F.col("event_at") >= F.col("_c"))
    executed = later.select("user_id", "event_at").unionByName(same_day.select("user_id", "event_at")).groupBy(
        "user_id").agg(F.min("event_at").alias("_e"))
    staged = per_user.join(executed, "user_id", "left").select(
        month_start("_first").alias("cohort_month"),
        F.col("_c").isNotNull().alias("created"), "_e", "_x")
    return staged.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_users"),
        F.count_if("created").cast("bigint").alias("created"),
        F.count_if(F.col("_e").isNotNull()).cast("bigint").alias("executed"),
        F.count_if(F.col("_e").isNotNull() & (F.col("_x") >= F.col("_e"))).cast("bigint").alias("exported"),
    )
