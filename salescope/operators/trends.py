"""Win-rate trends over close months.

Monthly rows are aggregated first; windows then run over those few rows
(one per month), never over the deals themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import month_start, pct
from salescope.operators.deals import closed_deals


def monthly_win_rate(enriched: DataFrame) -> DataFrame:
    """Closed deals per close month: counts, win rate, won revenue and mean won size."""
    won = F.col("outcome") == "won"
    won_amount = F.when(won, F.col("amount"))
    return closed_deals(enriched).groupBy("close_month", "close_half_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_closed"),
        F.count_if(won).cast("bigint").alias("total_won"),
        F.count_if(F.col("outcome") == "lost").cast("bigint").alias("total_lost"),
        F.round(F.sum(won_amount), 0).cast("double").alias("won_revenue"),
        F.round(F.try_divide(F.sum(won_amount).cast("decimal(30,9)"),
                             F.count(won_amount).cast("decimal(20,0)")), 0)
        .cast("double").alias("avg_won_deal_size"),
    ).withColumn("win_rate_pct", pct(F.col("total_won"), F.col("total_closed"), 1))


def half_year_win_rate(monthly: DataFrame) -> DataFrame:
    """Adds ``half_year_win_rate_pct``: all wins over all closed deals of the half-year."""
    w = Window.partitionBy("close_half_year")
    return monthly.withColumn(
        "half_year_win_rate_pct",
        pct(F.sum("total_won").over(w), F.sum("total_closed").over(w), 1))


def win_rate_trend(enriched: DataFrame) -> DataFrame:
    """The trend mart: monthly win rates with the half-year rate beside each month."""
    return half_year_win_rate(monthly_win_rate(enriched)).select(
        "close_month", "close_half_year", "total_closed", "total_won", "total_lost",
        "win_rate_pct", "won_revenue", "avg_won_deal_size", "half_year_win_rate_pct")


def rolling_win_rate(enriched: DataFrame, months: int = 3) -> DataFrame:
    """Win rate over each close month and the ``months - 1`` calendar months before it."""
    monthly = closed_deals(enriched).groupBy("close_month").agg(
        F.count(F.lit(1)).alias("closed"),
        F.count_if(F.col("is_closed_won")).alias("won"),
    )
    idx = (F.year("close_month") * 12 + F.month("close_month")).cast("bigint")
    w = Window.orderBy(idx).rangeBetween(-(months - 1), 0)
    return monthly.select(
        "close_month",
        F.sum("closed").over(w).cast("bigint").alias(f"closed_{months}m"),
        F.sum("won").over(w).cast("bigint").alias(f"won_{months}m"),
    ).withColumn(
        f"win_rate_{months}m_pct", pct(F.col(f"won_{months}m"), F.col(f"closed_{months}m"), 1))


def monthly_outcome_matrix(deals: DataFrame) -> DataFrame:
    """Dashboard table: closed deals per ``yyyy-MM`` split into won and everything else."""
    closed = closed_deals(deals)
    label = F.date_format(month_start("close_date"), "yyyy-MM")
    counts = closed.groupBy(label.alias("close_month")).agg(
        F.count_if(F.col("is_closed_won")).alias("won"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "close_month",
        F.col("won").cast("bigint"),
        (F.col("total") - F.col("won")).cast("bigint").alias("lost"),
        F.col("total").cast("bigint"),
        pct(F.col("won"), F.col("total"), 1, half_even=True).alias("win_rate"),
    )


def win_rate_breaks(enriched: DataFrame, companies: DataFrame) -> DataFrame:
    """The month that best splits closed deals into a before and an after, overall and per industry.

    The evidence for a month is how much likelier two win rates make the outcomes than a single one. Deals are counted
    per company and month before they meet the companies; running totals over those counts judge every month at once.
    """
    per_company = enriched.where(F.col("is_closed") & F.col("close_date").isNotNull()).groupBy("company_id", "close_month").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(F.col("outcome") == "won").alias("won"))
    by_industry = per_company.join(companies.select("company_id", "industry"), "company_id", "left")
    scopes = F.array(F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("industry")),
                     F.struct(F.lit("industry").alias("scope"), "industry"))
    counts = by_industry.select("close_month", "deals", "won", F.inline(scopes)).groupBy("scope", "industry", "close_month").agg(
        F.sum("deals").alias("deals"), F.sum("won").alias("won"))
    group = Window.partitionBy("scope", "industry")
    earlier = group.orderBy("close_month").rowsBetween(Window.unboundedPreceding, -1)

    def likelihood(n: Column, won: Column) -> Column:
        term = lambda k: F.when(k > 0, k * F.ln(k / n)).otherwise(0.0)
        return term(won) + term(n - won)

    sides = counts.select("scope", "industry", "close_month", *[
        F.sum(c).over(w).alias(f"{c}_{side}") for c in ("deals", "won") for side, w in (("before", earlier), ("all", group))])
    sides = sides.where("deals_before is not null").withColumns(
        {f"{c}_after": F.col(f"{c}_all") - F.col(f"{c}_before") for c in ("deals", "won")})
    before, after, whole = (likelihood(F.col(f"deals_{s}"), F.col(f"won_{s}")) for s in ("before", "after", "all"))
    judged = sides.withColumn("evidence", before + after - whole)
    best = judged.withColumn("best", F.max("evidence").over(group)).where(F.col("evidence") >= F.col("best") - 1e-9)
    return best.groupBy("scope", "industry").agg(F.min_by(F.struct("*"), "close_month").alias("b")).select(
        "scope", "industry", F.col("b.close_month").alias("break_month"),
        *[f"b.{c}" for c in ("deals_before", "won_before", "deals_after", "won_after")], F.round("b.evidence", 6).alias("evidence"))
