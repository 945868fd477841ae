"""Report jobs: each takes the input folder and returns the report as a DataFrame.

Jobs only build plans; the caller decides when to run them. The few that
must store something (quarantine, clustering checkpoints) say so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import activity, approx, clusters, customers, funnel, models, quality
from salescope.operators import retention, revenue, trends
from salescope.operators.staging import NEGOTIATION, clean_events
from salescope.plans import inputs
from salescope.sources import publish_table, table_location

# ---------------------------------------------------------------- deals and funnel

#: Raw rows of won deals.
WON = "is_closed_won"


def stage_outcomes(spark: SparkSession, root: str, stage: str = NEGOTIATION) -> DataFrame:
    return funnel.stage_outcomes(inputs.enriched(spark, root), stage)


def stage_share_of_first(spark: SparkSession, root: str) -> DataFrame:
    return funnel.stage_share_of_first(funnel.stage_entries(inputs.deals(spark, root)))


def lost_stage_share(spark: SparkSession, root: str) -> DataFrame:
    return funnel.lost_stage_share(inputs.deals(spark, root))


def negotiation_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.stage_outcome_counts(inputs.deals(spark, root), NEGOTIATION)


def negotiation_win_summary(spark: SparkSession, root: str) -> DataFrame:
    return funnel.stage_win_summary(inputs.deals(spark, root), NEGOTIATION)


def skipped_stages(spark: SparkSession, root: str) -> DataFrame:
    return funnel.skipped_stages(inputs.deals(spark, root))


def stage_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return funnel.stage_time_anomalies(inputs.deals(spark, root))


def stage_transition_durations(spark: SparkSession, root: str) -> DataFrame:
    return funnel.stage_transition_durations(inputs.deals(spark, root))


def stage_win_probability_chain(spark: SparkSession, root: str) -> DataFrame:
    return funnel.stage_win_probability_chain(inputs.enriched(spark, root))


def funnel_by_created_month(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_by_created_month(inputs.deals(spark, root))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return revenue.dashboard_kpis(inputs.deals(spark, root))


def monthly_outcome_matrix(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_outcome_matrix(inputs.deals(spark, root))


def rolling_win_rate_3m(spark: SparkSession, root: str) -> DataFrame:
    return trends.rolling_win_rate(inputs.enriched(spark, root), months=3)


def revenue_by_deal_type(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_deal_type(inputs.deals(spark, root))


def formatted_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return revenue.format_report(revenue.revenue_by_deal_type(inputs.deals(spark, root)))


def deal_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return revenue.deal_size_histogram(inputs.deals(spark, root, only=WON), bins=10)


def won_deals_missing_amount(spark: SparkSession, root: str) -> DataFrame:
    return revenue.won_deals_missing_amount(inputs.deals(spark, root, only=WON))


def lost_deals_with_won_time(spark: SparkSession, root: str) -> DataFrame:
    return revenue.lost_deals_with_won_time(inputs.deals(spark, root, only="date_entered_closed_won is not null"))


def monthly_deal_flow(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_deal_flow(inputs.enriched(spark, root))


def sales_cycle_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return revenue.sales_cycle_percentiles(inputs.enriched(spark, root))


def open_deal_aging(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    as_of = as_of or dt.date.today()
    return revenue.open_deal_aging(inputs.enriched(spark, root), as_of)


def open_deals_by_stage(spark: SparkSession, root: str) -> DataFrame:
    return revenue.open_deals_by_stage(inputs.enriched(spark, root))


# ---------------------------------------------------------------- customers


def won_company_ids(spark: SparkSession, root: str) -> DataFrame:
    return customers.won_company_ids(inputs.deals(spark, root, only=WON))


def customer_companies(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_companies(inputs.companies(spark, root), inputs.deals(spark, root, only=WON))


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_by(inputs.companies(spark, root), inputs.deals(spark, root, only=WON), "country")


def customers_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_by(inputs.companies(spark, root), inputs.deals(spark, root, only=WON), "industry")


def customer_count_definitions(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_count_definitions(inputs.deals(spark, root), inputs.companies(spark, root))


def reconcile_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.reconcile_customers(inputs.contacts(spark, root), inputs.deals(spark, root))


def customer_revenue_by_company(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_revenue_by_company(inputs.deals(spark, root), inputs.companies(spark, root))


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return customers.top_customers_by_revenue(inputs.deals(spark, root, only=WON), inputs.companies(spark, root), k)


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_customers_by_month(inputs.deals(spark, root, only=WON), inputs.companies(spark, root))


def contact_lifecycle_mix(spark: SparkSession, root: str) -> DataFrame:
    return customers.contact_lifecycle_mix(
        inputs.companies(spark, root), inputs.deals(spark, root), inputs.contacts(spark, root))

def contact_coverage_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return customers.contact_coverage_by_customer(
        inputs.companies(spark, root), inputs.deals(spark, root), inputs.contacts(spark, root))


def acv_by_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.acv_by_country(inputs.deals(spark, root), inputs.companies(spark, root))


def win_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return customers.win_rate_by_segment(inputs.deals(spark, root), inputs.companies(spark, root))


def revenue_rollup_country_industry(spark: SparkSession, root: str) -> DataFrame:
    return customers.revenue_rollup_country_industry(inputs.deals(spark, root), inputs.companies(spark, root))


def deal_company_orphans(spark: SparkSession, root: str) -> DataFrame:
    return customers.deal_company_orphans(inputs.deals(spark, root), inputs.companies(spark, root))


# ---------------------------------------------------------------- audits


def top_job_titles(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return quality.top_values(inputs.contacts(spark, root), "job_title", k, "contacts")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = {"deals": "deal_id", "companies": "company_id", "contacts": "contact_id",
            "backend_events": "event_id"}
    return quality.duplicate_keys({n: (inputs.raw(spark, root, n), k) for n, k in keys.items()})


def unknown_event_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_event_names(inputs.raw(spark, root, "backend_events"))


def non_eur_deals(spark: SparkSession, root: str) -> DataFrame:
    return quality.non_eur_deals(inputs.deals(spark, root, only="currency <> 'EUR'"))


def org_company_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_overlap(
        inputs.raw(spark, root, "backend_events"), "organization_id",
        inputs.companies(spark, root), "company_id")


def contact_duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.contact_duplicate_emails(inputs.contacts(spark, root))


def events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split raw events into valid and quarantined rows; store both, return the quarantine.

    Quarantined rows (first failed check as ``reason``) go to their own
    table; valid rows are staged (one per event id) into the staged event
    table. Both writes replace earlier runs in full.
    """
    events = inputs.raw(spark, root, "backend_events")
    bad = quality.rejected_events(events)
    good = clean_events(events.where(quality.event_rejection_reason().isNull()))
    publish_table(good, table_location(spark, root, "staged", "events"))
    return publish_table(bad, table_location(spark, root, "quarantine", "events"))


def contact_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.contact_identity_clusters(inputs.contacts(spark, root))


def company_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.company_duplicate_clusters(inputs.companies(spark, root))


# ---------------------------------------------------------------- product usage


def user_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return retention.user_cohorts(inputs.user_events(spark, root))


def user_active_months(spark: SparkSession, root: str) -> DataFrame:
    return retention.user_active_months(inputs.user_events(spark, root))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_activity(inputs.user_events(spark, root))


def cohort_retention_curve(spark: SparkSession, root: str, horizon: int = 12,
                           as_of: dt.date | str | None = None) -> DataFrame:
    return retention.retention_curve(inputs.user_events(spark, root), horizon, as_of)


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_matrix(inputs.user_events(spark, root))


def retention_long(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_long(retention.retention_matrix(inputs.user_events(spark, root)))


def events_with_cohort(spark: SparkSession, root: str, horizon: int | None = None) -> DataFrame:
    return retention.events_with_cohort(
        inputs.timed(spark, root), inputs.user_events(spark, root), horizon)


def org_cohort_retention(spark: SparkSession, root: str,
                         as_of: dt.date | str | None = None) -> DataFrame:
    orgs = inputs.event_times(spark, root, "organization_id").where(F.col("organization_id").isNotNull())
    return retention.cohort_retention(orgs, 3, as_of, unit="organization_id", label="orgs")


def search_funnel_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return retention.search_funnel_by_cohort(inputs.user_events(spark, root, "event_name"))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_users(inputs.timed(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users(inputs.timed(spark, root))


def rolling_28d_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_active_users(inputs.user_events(spark, root), days=28)


def org_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.org_monthly_activity(inputs.timed(spark, root))


def event_name_monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    return activity.event_name_monthly_mix(inputs.timed(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_activity_summary(inputs.timed(spark, root))


def stickiness_dau_mau(spark: SparkSession, root: str) -> DataFrame:
    return activity.stickiness(inputs.timed(spark, root).where(F.col("user_id").isNotNull()))


def search_result_quality(spark: SparkSession, root: str) -> DataFrame:
    return activity.search_result_quality(inputs.timed_with_properties(spark, root))


def event_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    return activity.event_delivery_latency(inputs.raw(spark, root, "backend_events"))


def event_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return activity.event_redeliveries(inputs.raw(spark, root, "backend_events"))


# ---------------------------------------------------------------- approximate


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_users(inputs.event_times(spark, root, "user_id"))


def approx_distinct_users_by_org(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_users_by_org(inputs.user_events(spark, root, "organization_id"))


def approx_deal_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_deal_size_quantiles(inputs.deals(spark, root, only=WON))


def approx_top_organizations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approx.approx_top_organizations(inputs.timed(spark, root), k)


def approx_cohort_retention(spark: SparkSession, root: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    return approx.approx_cohort_retention(inputs.user_events(spark, root), 3, as_of)


# ---------------------------------------------------------------- predictive


def deal_win_probability(spark: SparkSession, root: str) -> DataFrame:
    return models.deal_win_probability(inputs.enriched(spark, root), inputs.companies(spark, root))


def user_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return models.user_churn_risk(inputs.user_events(spark, root, "event_name"))


def won_revenue_forecast(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    return models.won_revenue_forecast(inputs.enriched(spark, root), horizon)
