"""What users do in their last week before they leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.sinks import stored

#: Hours without an event after which a user has left, and hours of a last week.
GONE_HOURS, WEEK_HOURS = 720, 168


def last_weeks(named_events: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """``user_id, has_left, event_at, names``: every moment of each user's last week with the actions taken then.

    ``named_events`` has ``user_id, event_at, event_name`` without NULLs; events after ``as_of`` (by default the latest one) don't count.
    """
    end = F.lit(str(as_of)).cast("timestamp_ntz") if as_of else named_events.agg(F.max("event_at")).scalar()
    events = named_events.where(F.col("event_at") <= end)
    last = events.groupBy("user_id").agg(F.max("event_at").alias("last"))
    hours = lambda n: F.make_dt_interval(hours=F.lit(n))
    recent = events.join(last, "user_id").where(F.col("event_at") > F.col("last") - hours(WEEK_HOURS))
    return recent.groupBy("user_id", (F.col("last") < end - hours(GONE_HOURS)).alias("has_left"), "event_at").agg(
        F.collect_set("event_name").alias("names"))


def paths_before_leaving(weeks: DataFrame, share: float = 0.1) -> DataFrame:
    """Sequences of actions that at least ``share`` of the users who left took in their last week.

    Paths grow by one action a round, as in PrefixSpan: of each user and path only the earliest moment at which the path is
    complete is kept, and from there the next moment of every action is known. Only paths that are common enough are grown.
    So a round is one join on user and moment, which spreads even a very busy user over many tasks. Users and moments are
    numbered first, as every round shuffles them.
    """
    weeks = stored(weeks)
    users = {r.has_left: r.n for r in weeks.groupBy("has_left").agg(F.count_distinct("user_id").alias("n")).collect()}
    left, stayed = users.get(True, 0), users.get(False, 0)
    least = share * left
    nothing = weeks.sparkSession.createDataFrame(
        [], "path string, length bigint, left_users bigint, left_pct double, stayed_users bigint, stayed_pct double")
    if not left:
        return nothing

    def common(steps: DataFrame) -> DataFrame:
        counts = steps.groupBy("path").agg(F.count_if("has_left").alias("left_users"), F.count_if(~F.col("has_left")).alias("stayed_users"))
        return stored(counts.where(F.col("left_users") >= least))

    found = [common(weeks.select("user_id", "has_left", F.explode("names").alias("path")).distinct())]
    names = sorted(r.path for r in found[0].collect())
    if not names:
        return nothing
    # A user's number is that of their last row; their moments are numbered from the last one backwards.
    backwards = Window.partitionBy("user_id").orderBy(F.desc("event_at"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    numbered = weeks.withColumn("row", F.monotonically_increasing_id()).withColumns({
        "user": F.first("row").over(backwards), "moment": F.row_number().over(backwards)})
    moments = stored(numbered.select("user", "moment", "has_left", "names", F.array(*[
        F.max(F.when(F.array_contains("names", n), F.col("moment"))).over(later) for n in names]).alias("following")))
    following = moments.select("user", "moment", "following")
    name = F.array(*[F.lit(n) for n in names])[F.col("name")]
    steps = moments.select("user", "has_left", "moment", F.explode("names").alias("path")).join(
        found[0].select("path"), "path", "left_semi").groupBy("user", "has_left", "path").agg(F.max("moment").alias("moment"))
    while True:
        grown = steps.join(following, ["user", "moment"]).select(
            "user", "has_left", "path", F.posexplode("following").alias("name", "moment")).where("moment is not null")
        steps = stored(grown.select("user", "has_left", F.concat_ws(" > ", "path", name).alias("path"), "moment"))
        counts = common(steps)
        if counts.isEmpty():
            break
        found.append(counts)
        steps = steps.join(counts.select("path"), "path", "left_semi")
    rows = [counts.withColumn("length", F.lit(i).cast("bigint")) for i, counts in enumerate(found, 1)]
    every = rows[0]
    for more in rows[1:]:
        every = every.unionByName(more)
    return every.select(
        "path", "length", "left_users", (F.col("left_users") * 100.0 / left).alias("left_pct"), "stayed_users",
        (F.col("stayed_users") * 100.0 / stayed if stayed else F.lit(None).cast("double")).alias("stayed_pct"))
