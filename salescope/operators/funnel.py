"""Deal funnel: stage entries, conversion, outcomes at the furthest stage.

Per-stage counts are taken in a single aggregate over the deals and then laid
out as one row per stage with ``inline``; the stage table is never built by
scanning the deals once per stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import exact_mean, pct
from salescope.operators.deals import (
    Stages,
    dashboard_outcome_expr,
    last_stage_expr,
    lost_deals,
    outcome_expr,
)
from salescope.operators.staging import NEGOTIATION, STAGES, entered_at


def _entered(suffix: str) -> Column:
    return F.col(entered_at(suffix)).isNotNull()


def _stage_rows(values: list[dict[str, Column]]) -> Column:
    """An ``inline`` over one struct per stage."""
    return F.inline(F.array(*[F.struct(*[c.alias(k) for k, c in v.items()]) for v in values]))


def stage_entries(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """``stage_name, stage_order, deals_entered``: one row per stage, always.

    Each stage is counted on its own entry time, regardless of the others or
    of the outcome. Empty input gives zero counts.
    """
    counts = deals.agg(*[F.count_if(_entered(s)).alias(f"n{i}") for i, (_, s) in enumerate(stages)])
    return counts.select(_stage_rows([
        {"stage_name": F.lit(label), "stage_order": F.lit(i + 1).cast("bigint"),
         "deals_entered": F.col(f"n{i}").cast("bigint")}
        for i, (label, _) in enumerate(stages)
    ]))


def stage_conversion(entries: DataFrame) -> DataFrame:
    """Adds ``pct_of_prev_stage``: entries as a percentage of the previous stage.

    One decimal place, half away from zero; NULL on the first stage or after
    a stage with no entries. It can exceed 100 because stages can be skipped.
    The window is unpartitioned and meant for the few rows of a stage table.
    """
    prev = F.lag("deals_entered").over(Window.orderBy("stage_order"))
    return entries.withColumn("pct_of_prev_stage", pct(F.col("deals_entered"), prev, 1))


def stage_share_of_first(entries: DataFrame) -> DataFrame:
    """Adds ``pct_of_first``: entries as a percentage of the first stage (ties to even)."""
    first = F.first("deals_entered").over(Window.orderBy("stage_order"))
    return entries.withColumn("pct_of_first", pct(F.col("deals_entered"), first, 1, half_even=True))


def _outcome_aggregates(outcome: Column) -> list[Column]:
    won, lost = outcome == "won", outcome == "lost"
    return [
        F.count_if(won).alias("deals_won"),
        F.count_if(lost).alias("deals_lost"),
        F.count_if(outcome == "open").alias("deals_open"),
        pct(F.count_if(won), F.count(outcome), 1).alias("win_rate_pct"),
        exact_mean(F.when(won, F.col("days_in_contract_negotiation")), 1).alias("avg_days_neg_won"),
        exact_mean(F.when(lost, F.col("days_in_contract_negotiation")), 1).alias("avg_days_neg_lost"),
        exact_mean(F.when(won, F.col("amount")), 0).alias("avg_deal_size_won"),
        exact_mean(F.when(lost, F.col("amount")), 0).alias("avg_deal_size_lost"),
    ]


OUTCOME_COLUMNS = (
    "deals_won", "deals_lost", "deals_open", "win_rate_pct", "avg_days_neg_won",
    "avg_days_neg_lost", "avg_deal_size_won", "avg_deal_size_lost",
)


def stage_outcomes(enriched: DataFrame, stage: str = NEGOTIATION) -> DataFrame:
    """Outcomes of enriched deals whose furthest stage is ``stage``; no row if none."""
    rows = enriched.where(F.col("last_stage_reached") == stage)
    agg = rows.agg(F.count(F.lit(1)).alias("_n"), *_outcome_aggregates(F.col("outcome")))
    return agg.where(F.col("_n") > 0).select(F.lit(stage).alias("stage_name"), *OUTCOME_COLUMNS)


def funnel_conversion(enriched: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """The funnel mart: five stage rows with entries, conversion and last-stage outcomes.

    One aggregate computes the stage counts and the outcomes of deals whose
    furthest stage is the last stage; the outcome columns are filled only on
    that stage's row, and only when such deals exist.
    """
    last_label = stages[-1][0]
    at_last = F.col("last_stage_reached") == last_label
    outcome = F.when(at_last, F.col("outcome"))
    agg = enriched.agg(
        *[F.count_if(F.col(f"entered_{s}")).alias(f"n{i}") for i, (_, s) in enumerate(stages)],
        F.count_if(at_last).alias("_n_last"),
        *_outcome_aggregates(outcome),
    )
    types = {
        "deals_won": "bigint", "deals_lost": "bigint", "deals_open": "bigint",
    }
    rows = []
    for i, (label, _) in enumerate(stages):
        is_last = i == len(stages) - 1
        row = {"stage_name": F.lit(label), "stage_order": F.lit(i + 1).cast("bigint"),
               "deals_entered": F.col(f"n{i}").cast("bigint")}
        for c in OUTCOME_COLUMNS:
            t = types.get(c, "double")
            row[c] = (F.when(F.col("_n_last") > 0, F.col(c)) if is_last else F.lit(None)).cast(t)
        rows.append(row)
    table = agg.select(_stage_rows(rows))
    return stage_conversion(table).select(
        "stage_name", "stage_order", "deals_entered", "pct_of_prev_stage", *OUTCOME_COLUMNS)


def skipped_stages(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Per stage, deals that did not enter it but entered a later stage."""
    aggs = []
    for i, (_, s) in enumerate(stages):
        later = [_entered(t) for _, t in stages[i + 1:]]
        cond = (~_entered(s)) & F.greatest(*later, F.lit(False)) if later else F.lit(False)
        aggs.append(F.count_if(cond).alias(f"n{i}"))
    return deals.agg(*aggs).select(_stage_rows([
        {"stage_name": F.lit(label), "stage_order": F.lit(i + 1).cast("bigint"),
         "skipped": F.col(f"n{i}").cast("bigint")}
        for i, (label, _) in enumerate(stages)
    ]))


def lost_stage_share(deals: DataFrame, stage: str = NEGOTIATION,
                     stages: Stages = STAGES) -> DataFrame:
    """Lost deals, those whose furthest stage is ``stage``, and their share (whole %)."""
    lost = lost_deals(deals)
    at_stage = last_stage_expr(stages) == stage
    return lost.agg(
        F.count(F.lit(1)).alias("lost_deals"),
        F.count_if(at_stage).alias("lost_at_stage"),
    ).select(
        "lost_deals", "lost_at_stage",
        pct(F.col("lost_at_stage"), F.col("lost_deals"), 0, half_even=True).alias("pct_at_stage"),
    )


def stage_outcome_counts(deals: DataFrame, stage: str = NEGOTIATION,
                         stages: Stages = STAGES) -> DataFrame:
    """Outcome counts and shares of deals that entered ``stage`` (dashboard labels)."""
    entered = deals.where(_entered(dict(stages)[stage]))
    counts = entered.groupBy(dashboard_outcome_expr().alias("outcome")).agg(
        F.count(F.lit(1)).alias("deals"))
    total = F.sum("deals").over(Window.partitionBy())
    return counts.select("outcome", "deals", pct(F.col("deals"), total, 1, half_even=True).alias("pct"))


def stage_win_summary(deals: DataFrame, stage: str = NEGOTIATION,
                      stages: Stages = STAGES) -> DataFrame:
    """One row over deals that entered ``stage``: win rate and mean won / lost amounts."""
    entered = deals.where(_entered(dict(stages)[stage]))
    outcome = dashboard_outcome_expr()
    return entered.agg(
        pct(F.count_if(outcome == "won"), F.count(F.lit(1)), 0, half_even=True).alias("win_rate_pct"),
        exact_mean(F.when(outcome == "won", F.col("amount")), 0, half_even=True).alias("avg_won_amount"),
        exact_mean(F.when(outcome == "lost", F.col("amount")), 0, half_even=True).alias("avg_lost_amount"),
    )


def _entered_path(stages: Stages) -> Column:
    """Entered stages of a deal, in stage order: ``array<struct<order,label,at>>``."""
    items = [
        F.when(_entered(s), F.struct(
            F.lit(i + 1).cast("bigint").alias("order"), F.lit(label).alias("label"),
            F.col(entered_at(s)).alias("at")))
        for i, (label, s) in enumerate(stages)
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _adjacent_pairs(path: Column) -> Column:
    """Adjacent pairs of an array as ``array<struct<a, b>>``."""
    return F.filter(
        F.transform(path, lambda x, i: F.struct(x.alias("a"), F.get(path, i + 1).alias("b"))),
        lambda p: p["b"].isNotNull(),
    )


def stage_time_anomalies(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Deals with at least one entered-stage pair whose later stage has an earlier time."""
    pairs = _adjacent_pairs(_entered_path(stages))
    backward = F.size(F.filter(pairs, lambda p: p["b"]["at"] < p["a"]["at"]))
    return (
        deals.select("deal_id", backward.cast("bigint").alias("backward_pairs"))
        .where(F.col("backward_pairs") > 0)
    )


def stage_transition_durations(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Days between consecutive entered stages, summarised per stage pair."""
    pairs = deals.select(F.explode(_adjacent_pairs(_entered_path(stages))).alias("p"))
    days = F.datediff(F.col("p.b.at"), F.col("p.a.at")).cast("bigint")
    return (
        pairs.select(
            F.col("p.a.label").alias("from_stage"), F.col("p.a.order").alias("_from_order"),
            F.col("p.b.label").alias("to_stage"), F.col("p.b.order").alias("_to_order"),
            days.alias("days"))
        .groupBy("from_stage", "to_stage")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            exact_mean("days").alias("avg_days"),
            F.count_if(F.col("days") < 0).alias("negative_transitions"),
        )
    )


def stage_win_probability_chain(enriched: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Probability of ending won from each stage, as a stage-to-stage chain.

    Each closed deal's path is its entered stages in order followed by its
    outcome. Transition probabilities are estimated from adjacent pairs of
    all paths; because paths only move forward, the chance of ending won from
    a stage is solved backwards from the last stage in one pass over the
    small transition table (at most ``len(stages) ** 2`` rows).
    """
    closed = enriched.where(F.col("outcome").isin("won", "lost"))
    orders = [F.when(F.col(f"entered_{s}"), F.lit(i + 1)) for i, (_, s) in enumerate(stages)]
    end = F.when(F.col("outcome") == "won", F.lit(100)).otherwise(F.lit(101))
    path = F.concat(F.filter(F.array(*orders), lambda x: x.isNotNull()), F.array(end))
    steps = closed.select(path.alias("path"))
    pairs = steps.select(F.explode(_adjacent_pairs(F.col("path"))).alias("p"))
    trans = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.count(F.lit(1)).alias("n"))
    through = steps.select(F.explode(F.array_distinct(F.col("path"))).alias("a")).where(
        F.col("a") <= len(stages)).groupBy("a").agg(F.count(F.lit(1)).alias("deals_through"))
    # Backward induction over the stage order: P(won | s) = sum_t P(s,t) * P(won | t),
    # with P(won | won) = 1 and P(won | lost) = 0. Every transition moves to a
    # higher order, so stage k only needs the values of stages after it.
    out = F.sum("n").over(Window.partitionBy("a"))
    probs = trans.select("a", "b", (F.col("n") / out).alias("p"))
    value = {100: F.lit(1.0), 101: F.lit(0.0)}
    per_stage = probs.groupBy("a").agg(F.map_from_entries(F.collect_list(F.struct("b", "p"))).alias("m"))
    # The per-stage maps are tiny (one row per stage), so the recursion is
    # expressed as columns over the single row that holds them all.
    table = per_stage.agg(F.map_from_entries(F.collect_list(F.struct("a", "m"))).alias("all"))
    win = dict(value)
    for k in range(len(stages), 0, -1):
        m = F.col("all")[k]
        terms = [F.coalesce(m[t], F.lit(0.0)) * F.coalesce(win[t], F.lit(0.0)) for t in list(win)]
        win[k] = F.when(m.isNotNull(), sum(terms[1:], terms[0]))
    result = table.select(F.array(*[
        F.struct(F.lit(k).cast("bigint").alias("stage_order"), win[k].alias("win_probability"))
        for k in range(1, len(stages) + 1)
    ]).alias("rows")).select(F.inline("rows")).where(F.col("win_probability").isNotNull())
    labels = F.array(*[F.lit(label) for label, _ in stages])
    return (
        result.join(through.withColumnRenamed("a", "stage_order"), "stage_order", "left")
        .select(
            F.element_at(labels, F.col("stage_order").cast("int")).alias("stage_name"),
            "stage_order",
            F.coalesce(F.col("deals_through"), F.lit(0)).cast("bigint").alias("deals_through"),
            "win_probability",
        )
    )


__all__ = [
    "funnel_conversion",
    "lost_stage_share",
    "skipped_stages",
    "stage_conversion",
    "stage_entries",
    "stage_outcome_counts",
    "stage_outcomes",
    "stage_share_of_first",
    "stage_time_anomalies",
    "stage_transition_durations",
    "stage_win_probability_chain",
    "stage_win_summary",
    "outcome_expr",
]


def funnel_by_created_month(deals: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Per deal creation month: deals created, deals entering each stage, and outcomes.

    Shows whether newer deals move through the funnel better than older
    ones. The win rate is the share of closed deals, so deals still open don't
    make a new month look worse. One aggregate per month; stage columns are ``entered_<stage>``.
    """
    outcome = outcome_expr()
    return deals.where(F.col("created_at").isNotNull()).groupBy(
        F.trunc(F.col("created_at").cast("date"), "month").alias("created_month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("deals_created"),
        *[F.count_if(_entered(s)).cast("bigint").alias(f"entered_{s}") for _, s in stages],
        F.count_if(outcome == "won").cast("bigint").alias("won"),
        F.count_if(outcome == "lost").cast("bigint").alias("lost"),
        F.count_if(outcome == "open").cast("bigint").alias("open"),
    ).withColumn("win_rate_pct", pct(F.col("won"), F.col("won") + F.col("lost"), 1))
