"""Whether new people of a company join while one of its deals is in progress, and at which stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import pct
from salescope.operators.deals import outcome_expr
from salescope.operators.staging import STAGES, entered_at


def stage_spans(deals: DataFrame) -> DataFrame:
    """``deal_id, company_id, won, stage_order, begin, end, close``: when each closed deal was at most at each stage it entered.

    A deal is at the furthest stage it has entered so far, from ``begin`` up to but without ``end``, and with ``close``. Where a later
    stage was entered first, or the deal was closed before, that is no time at all.
    """
    spans, later = [], F.lit(None).cast("timestamp_ntz")
    for order, (_, suffix) in reversed(list(enumerate(STAGES, 1))):
        entered = F.col(entered_at(suffix))
        spans.append(F.when(entered.isNotNull(), F.struct(
            F.lit(order).cast("bigint").alias("stage_order"), F.greatest(entered, "created_at").alias("begin"), later.alias("end"))))
        later = F.least(later, entered)
    closed = deals.where((outcome_expr() != "open") & F.col("company_id").isNotNull() & F.col("created_at").isNotNull()
                         & F.col("close_date").isNotNull())
    return closed.select("deal_id", "company_id", (outcome_expr() == "won").alias("won"), F.col("close_date").alias("close"),
                         F.explode(F.filter(F.array(*spans), lambda s: s.isNotNull())).alias("s")).select("*", "s.*").drop("s")


def next_arrival(spans: DataFrame, contacts: DataFrame) -> DataFrame:
    """``spans`` with ``joined_at``: when the next contact of the company was created, at ``begin`` or later.

    Spans and contacts of a company are sorted together day by day, which spreads a large company over as many tasks as it has
    days. Where a day has no later contact, the first of the next day with any follows from one row per day.
    """
    people = contacts.where(F.col("company_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "company_id", F.col("created_at").alias("begin"), F.lit(True).alias("person")).distinct()
    moments = spans.withColumn("person", F.lit(False)).unionByName(people, allowMissingColumns=True).withColumn(
        "day", F.col("begin").cast("date"))
    arrival = F.min(F.when(F.col("person"), F.col("begin")))
    same_day = Window.partitionBy("company_id", "day").orderBy(F.desc("begin")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_days = moments.withColumn("same_day", arrival.over(same_day)).where(~F.col("person"))
    later_days = Window.partitionBy("company_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("company_id", "day").agg(arrival.alias("first")).select(
        "company_id", "day", F.min("first").over(later_days).alias("later_day"))
    return sorted_days.join(days, ["company_id", "day"], "left").select(
        *spans.columns, F.coalesce("same_day", "later_day").alias("joined_at"))


def contacts_joining_by_stage(deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Win rates of closed deals with and without a new contact during each stage, one row per stage.

    ``deals`` and ``contacts`` are staged.
    """
    found = next_arrival(stage_spans(deals), contacts)
    joined = F.coalesce((F.col("joined_at") <= F.col("close")) & F.coalesce(F.col("joined_at") < F.col("end"), F.lit(True)), F.lit(False))
    counts = found.select("stage_order", "won", joined.alias("joined")).groupBy("stage_order").agg(
        F.count_if("joined").alias("joined_deals"), F.count_if(F.col("joined") & F.col("won")).alias("joined_won"),
        F.count_if(~F.col("joined")).alias("other_deals"), F.count_if(~F.col("joined") & F.col("won")).alias("other_won"))
    stages = deals.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("stage_name"), F.lit(i).cast("bigint").alias("stage_order")) for i, (label, _) in enumerate(STAGES, 1)])))
    n = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return stages.join(counts, "stage_order", "left").select(
        "stage_name", "stage_order", *[c for side in ("joined", "other") for c in (
            n(f"{side}_deals"), n(f"{side}_won"), pct(f"{side}_won", f"{side}_deals", 1).alias(f"{side}_rate"))])
