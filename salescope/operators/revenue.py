"""Contract value, revenue breakdowns, deal-size distribution and open pipeline."""

from __future__ import annotations

from functools import reduce
from operator import add

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import euro_text, exact_mean, month_start, pct, ratio_round
from salescope.operators.deals import last_stage_expr, lost_deals, won_deals
from salescope.operators.quality import check_not_null
from salescope.operators.staging import NEGOTIATION


def contract_value(deals: DataFrame, skip_null_amounts: bool = False) -> DataFrame:
    """The contract-value mart: ``total_revenue, total_contracts, average_contract_value``.

    Won deals only. By default a won deal without an amount still counts as
    a contract, which lowers the average; ``skip_null_amounts`` averages the
    known amounts only. The average rounds half away from zero to 2 places.
    """
    won = won_deals(deals)
    n = F.count("amount") if skip_null_amounts else F.count(F.lit(1))
    total = F.sum("amount")
    return won.agg(
        total.cast("double").alias("total_revenue"),
        n.cast("bigint").alias("total_contracts"),
        ratio_round(total, n, 2).alias("average_contract_value"),
    )


def revenue_by_deal_type(deals: DataFrame) -> DataFrame:
    """Won revenue, number of won deals with an amount and mean amount per deal type."""
    won = won_deals(deals).where(F.col("deal_type").isNotNull())
    return won.groupBy("deal_type").agg(
        F.sum("amount").cast("double").alias("total"),
        F.count("amount").cast("bigint").alias("deals"),
        exact_mean("amount").alias("avg_amount"),
    )


def format_report(report: DataFrame) -> DataFrame:
    """Revenue by deal type as display text: ``€402,000`` totals, ``€12,967.74`` means.

    Means are rounded once, from the exact quotient.
    """
    mean = ratio_round(F.col("total"), F.col("deals"), 2, half_even=True)
    return report.select(
        "deal_type",
        euro_text("total", 0).alias("total_revenue"),
        F.col("deals").cast("string").alias("deals"),
        euro_text(mean, 2).alias("avg_amount"),
    )


def deal_size_histogram(deals: DataFrame, bins: int = 10) -> DataFrame:
    """Won amounts in ``bins`` equal-width bins from the least to the greatest amount.

    The least and greatest amounts are scalar subqueries: Spark computes them
    once (merged into one aggregate) and uses them as constants in the
    binning, so no join is needed. The top bin is closed so it holds the
    maximum; when all amounts are equal everything lands in bin 1.
    """
    amounts = won_deals(deals).where(F.col("amount").isNotNull()).select("amount")
    lo = amounts.agg(F.min("amount")).scalar()
    hi = amounts.agg(F.max("amount")).scalar()
    span = hi - lo
    # Bin edges are compared, not divided by, so no rounding moves an amount to another bin.
    exact = "decimal(30,9)"
    above = (F.col("amount") - lo).cast(exact) * bins
    edges = [(above >= span.cast(exact) * k).cast("bigint") for k in range(1, bins)]
    b = F.when(span == 0, F.lit(1)).otherwise(reduce(add, edges, F.lit(1))).cast("bigint")
    counted = amounts.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("deals"))
    width = span / bins
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).cast("double").alias("lower"),
        F.when(span == 0, lo).otherwise(lo + F.col("bin") * width).cast("double").alias("upper"),
        F.col("deals").cast("bigint"),
    )


def dashboard_kpis(deals: DataFrame, stage: str = NEGOTIATION) -> DataFrame:
    """The dashboard's headline tiles in one aggregate over staged deals.

    Customers here are distinct won company keys with orphans included and a
    NULL key counting as one value (the dashboard's definition).
    """
    won = F.col("is_closed_won")
    lost = F.col("is_closed") & ~F.col("is_closed_won")
    key = F.col("company_id")
    lost_at = lost & (last_stage_expr() == stage)
    won_amount = F.when(won, F.col("amount"))
    return deals.agg(
        (F.count_distinct(F.when(won, key))
         + F.max(F.when(won & key.isNull(), F.lit(1)).otherwise(F.lit(0)))).alias("customers"),
        F.sum(won_amount).alias("_rev"),
        exact_mean(won_amount, 2, half_even=True).alias("average_contract_value"),
        F.count_if(won).alias("won_contracts"),
        F.count_if(lost).alias("lost_deals"),
        F.count_if(lost_at).alias("lost_at_negotiation"),
    ).select(
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.col("_rev").cast("double").alias("total_revenue"),
        "average_contract_value",
        F.col("won_contracts").cast("bigint"),
        F.col("lost_deals").cast("bigint"),
        F.col("lost_at_negotiation").cast("bigint"),
        pct(F.col("lost_at_negotiation"), F.col("lost_deals"), 0, half_even=True)
        .alias("pct_lost_at_negotiation"),
    )


def won_deals_missing_amount(deals: DataFrame) -> DataFrame:
    """Won deals without an amount (the won-amount audit)."""
    return check_not_null(won_deals(deals), "amount").select("deal_id", "deal_name", "company_id")


def lost_deals_with_won_time(deals: DataFrame) -> DataFrame:
    """Lost deals that nevertheless carry a closed-won entry time."""
    return lost_deals(deals).where(F.col("entered_closed_won_at").isNotNull()).select(
        "deal_id", "entered_closed_won_at", "entered_closed_lost_at")


def monthly_deal_flow(enriched: DataFrame) -> DataFrame:
    """Per month: deals created (with amount) and deals closed won and lost.

    Each deal contributes a creation entry and, when dated, a close entry;
    both are laid out with ``inline`` so one aggregate covers both months.
    """
    entries = F.array(
        F.struct(month_start("created_at").alias("month"), F.lit(1).alias("c"),
                 F.col("amount").alias("amt"), F.lit(None).cast("string").alias("o")),
        F.struct(month_start("close_date").alias("month"), F.lit(0).alias("c"),
                 F.lit(None).cast("decimal(38,9)").alias("amt"), F.col("outcome").alias("o")),
    )
    rows = enriched.select(F.inline(entries)).where(F.col("month").isNotNull())
    return rows.groupBy("month").agg(
        F.sum("c").cast("bigint").alias("created"),
        F.sum(F.when(F.col("c") == 1, F.col("amt"))).cast("double").alias("created_amount"),
        F.count_if(F.col("o") == "won").cast("bigint").alias("closed_won"),
        F.count_if(F.col("o") == "lost").cast("bigint").alias("closed_lost"),
    )


def _nearest_rank(c: str, p: float) -> Column:
    """Nearest-rank percentile: the value at position ceil(p * n) of the sorted values."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {c})")


def sales_cycle_percentiles(enriched: DataFrame) -> DataFrame:
    """Median and 90th percentile days from creation to close of won deals.

    ``percentile_disc`` is an exact aggregate that keeps a count per distinct
    value, so memory follows the number of distinct day counts, not deals.
    """
    won = enriched.where((F.col("outcome") == "won") & F.col("days_to_close").isNotNull())
    return won.groupBy("deal_type", "close_half_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        _nearest_rank("days_to_close", 0.5).cast("bigint").alias("median_days"),
        _nearest_rank("days_to_close", 0.9).cast("bigint").alias("p90_days"),
        exact_mean("days_to_close").alias("mean_days"),
    )


AGE_BUCKETS = ((0, 30, "0-30"), (31, 90, "31-90"), (91, 180, "91-180"), (181, 365, "181-365"))


def open_deal_aging(enriched: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open deals and pipeline amount by age bucket at ``as_of``."""
    age = F.datediff(F.lit(str(as_of)).cast("date"), F.col("created_at"))
    bucket = F.lit(">365")
    for lo, hi, label in reversed(AGE_BUCKETS):
        bucket = F.when(age.between(lo, hi), F.lit(label)).otherwise(bucket)
    rows = enriched.where(
        (F.col("outcome") == "open") & F.col("created_at").isNotNull() & (age >= 0))
    return rows.groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        F.sum("amount").cast("double").alias("pipeline_amount"),
    )


def open_deals_by_stage(enriched: DataFrame) -> DataFrame:
    """Open deals (closed deals with a NULL won flag included) by furthest stage."""
    return enriched.where(F.col("outcome") == "open").groupBy("last_stage_reached").agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        F.sum("amount").cast("double").alias("pipeline_amount"),
        exact_mean("amount").alias("avg_amount"),
    )
