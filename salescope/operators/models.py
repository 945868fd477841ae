"""Predictive jobs: deal win probability, user churn risk, won-revenue forecast.

Models are Spark ML estimators trained on distributed DataFrames; features
are built with Spark expressions, and scoring is a distributed transform.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import month_offset, month_start
from salescope.operators.staging import STAGES

DEAL_CATEGORIES = ("deal_type", "industry", "country", "number_of_employees")


def deal_features(enriched: DataFrame, companies: DataFrame) -> DataFrame:
    """Per deal: amount, stage flags, furthest stage index and company attributes."""
    attrs = companies.select("company_id", "industry", "country", "number_of_employees")
    stage_index = F.coalesce(*[
        F.when(F.col(f"entered_{s}"), F.lit(float(i + 1))) for i, (_, s) in reversed(list(enumerate(STAGES)))
    ], F.lit(0.0))
    return enriched.join(attrs, "company_id", "left").select(
        "deal_id", "company_id", "outcome", "amount",
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("f_amount"),
        F.col("amount").isNull().cast("double").alias("f_no_amount"),
        stage_index.alias("f_stage"),
        *[F.col(f"entered_{s}").cast("double").alias(f"f_{s}") for _, s in STAGES],
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in DEAL_CATEGORIES],
    )


def train_win_model(features: DataFrame) -> PipelineModel:
    """Fit the win model on labelled deal features (``label`` 1 for won, 0 for lost).

    Categorical attributes are one-hot encoded; values unseen in training
    fall into a reserved bucket at scoring time. The training rows are kept
    for the duration of the fit only, because each iteration re-reads them.
    """
    indexer = StringIndexer(inputCols=list(DEAL_CATEGORIES), outputCols=[f"{c}_ix" for c in DEAL_CATEGORIES],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in DEAL_CATEGORIES],
                            outputCols=[f"{c}_oh" for c in DEAL_CATEGORIES], handleInvalid="keep")
    numeric = ["f_amount", "f_no_amount", "f_stage", *[f"f_{s}" for _, s in STAGES]]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in DEAL_CATEGORIES],
                                outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, standardization=True)
    train = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    finally:
        train.unpersist()


def labelled_deals(features: DataFrame) -> DataFrame:
    """Closed deals with ``label``: won = 1, lost = 0 (a NULL won flag is neither)."""
    return features.where(F.col("outcome").isin("won", "lost")).withColumn(
        "label", (F.col("outcome") == "won").cast("double"))


def deal_win_probability(enriched: DataFrame, companies: DataFrame) -> DataFrame:
    """Train the win model on closed deals and score every open deal."""
    feats = deal_features(enriched, companies)
    model = train_win_model(labelled_deals(feats))
    scored = model.transform(feats.where(F.col("outcome") == "open"))
    return scored.select(
        F.col("deal_id").cast("bigint"), F.col("company_id").cast("bigint"),
        F.col("amount").cast("double").alias("amount"),
        vector_to_array("probability")[1].alias("win_probability"),
    )


def _user_month_features(user_events: DataFrame) -> DataFrame:
    """One row per active (user, month): activity counts and tenure."""
    # Day and name sets are bounded (31 days, a few names), so they stay small
    # however busy the user is, and no distinct-count expansion is needed.
    per_month = user_events.groupBy("user_id", month_start("event_at").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set(F.col("event_at").cast("date"))).alias("active_days"),
        F.size(F.collect_set("event_name")).alias("kinds"),
    )
    w = Window.partitionBy("user_id").orderBy("month")
    return per_month.select(
        "user_id", "month", "events", "active_days", "kinds",
        month_offset("month", F.min("month").over(w)).alias("tenure"),
        F.coalesce(month_offset("month", F.lag("month").over(w)), F.lit(0)).alias("since_prev"),
        F.lead("month").over(w).alias("next_month"),
    )


def churn_training_rows(user_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled (user, month) rows before the latest month, and the latest month's rows.

    A row is churned when the user's next active month is not the following
    calendar month.
    """
    rows = _user_month_features(user_events)
    # The latest month, as a scalar subquery computed once.
    tagged = rows.withColumn("last", rows.agg(F.max("month")).scalar())
    churned = (F.col("next_month").isNull() | (F.col("next_month") != F.add_months("month", 1))).cast("double")
    cast = [F.col(c).cast("double").alias(c) for c in CHURN_FEATURES]
    train = tagged.where(F.col("month") < F.col("last")).select(
        "user_id", "month", churned.alias("label"), *cast)
    current = tagged.where(F.col("month") == F.col("last")).select("user_id", "month", *cast)
    return train, current


CHURN_FEATURES = ("events", "active_days", "kinds", "tenure", "since_prev")


def train_churn_model(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01)
    rows = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[assembler, lr]).fit(rows)
    finally:
        rows.unpersist()


def user_churn_risk(user_events: DataFrame) -> DataFrame:
    """Risk that a user active in the latest month has no events the next month.

    Learned from every earlier (user, month) and its outcome. The per-user
    window behind the features covers at most one row per month of history.
    """
    train, current = churn_training_rows(user_events)
    scored = train_churn_model(train).transform(current)
    return scored.select(
        "user_id", F.col("month").alias("scored_month"),
        F.col("events").cast("bigint"), F.col("active_days").cast("bigint"),
        vector_to_array("probability")[1].alias("churn_risk"),
    )


def won_revenue_forecast(enriched: DataFrame, horizon: int = 6) -> DataFrame:
    """Monthly won revenue with a linear-trend forecast for the next ``horizon`` months.

    The trend is an ordinary least-squares line over the month index, fitted
    with Spark's ``regr_slope`` and ``regr_intercept`` aggregates over the
    monthly totals. History months get their actual revenue beside the
    fitted value, and 0 where nothing was won or no won deal has an amount; future months have a
    forecast only.
    """
    monthly = (
        enriched.where((F.col("outcome") == "won") & F.col("close_month").isNotNull())
        .groupBy("close_month").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("won_revenue"))
    )
    calendar = monthly.agg(F.min("close_month").alias("lo"), F.max("close_month").alias("hi")).where(
        F.col("lo").isNotNull()).select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("close_month"))
    monthly = calendar.join(monthly, "close_month", "left").select(
        F.col("close_month").cast("date").alias("close_month"), F.coalesce("won_revenue", F.lit(0.0)).alias("won_revenue"))
    idx = (F.year("close_month") * 12 + F.month("close_month") - 1).cast("double")
    series = monthly.withColumn("t", idx)
    # Fit and last month are scalar subqueries over the monthly rows.
    slope = series.agg(F.regr_slope("won_revenue", "t")).scalar()
    intercept = series.agg(F.regr_intercept("won_revenue", "t")).scalar()
    last = series.agg(F.max("close_month")).scalar()
    future = series.limit(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    ).select(F.add_months(last, F.col("k")).alias("month"), F.lit(None).cast("double").alias("won_revenue"),
             F.lit(True).alias("is_forecast"))
    hist = series.select(F.col("close_month").alias("month"), "won_revenue", F.lit(False).alias("is_forecast"))
    t = (F.year("month") * 12 + F.month("month") - 1).cast("double")
    return hist.unionByName(future).select(
        "month", "won_revenue",
        F.greatest(intercept + slope * t, F.lit(0.0)).alias("forecast_revenue"),
        "is_forecast",
    )
