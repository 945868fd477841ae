"""Jobs that keep a result current: each run adds only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import month_start
from salescope.operators import approx, company_records, retention
from salescope.operators.staging import ACCEPTED_EVENT_NAMES, user_event_times
from salescope.plans import inputs
from salescope.sources import point_name, publish_names, publish_table, table_location
from salescope.sources.sinks import stored
from salescope.sources.steps import Steps

def retention_mart_updates(spark: SparkSession, root: str) -> DataFrame:
    """Bring the retention mart up to date with each month's newly received events; list what every month changed.

    Kept between runs are the active months of every user, and the mart after each delivery. The newest mart can be read as
    ``retention_mart_to_date``. A delivery is all events received in a calendar month. One that was taken
    before is not read again, so run this after a month has ended.
    """
    raw = inputs.raw(spark, root, "backend_events")
    steps = Steps(spark, table_location(spark, root, "retention_updates"))
    received = raw.withColumn("delivery_month", F.trunc("received_at", "month"))
    deliveries = [r.delivery_month for r in received.select("delivery_month").where("delivery_month is not null").distinct().collect()]
    users = spark.createDataFrame([], "user_id string, months array<date>, cohort_month date")
    mart = retention.retention_of_sets(users).withColumn("delivery_month", F.lit(None).cast("date"))
    kept = {"users": users.schema, "mart": mart.schema}

    def read(name: str, *paths: str) -> DataFrame:
        return spark.read.schema(kept[name]).parquet(*[f"{path}/{name}" for path in paths])

    if steps.done:
        users = read("users", list(steps.done.values())[-1])
    deliveries = sorted(month for month in deliveries if month.isoformat() not in steps.done)
    if deliveries:
        # Events are read once for all deliveries. Kept of them are the months in which users were active, in a folder per delivery.
        new = user_event_times(received.where(F.col("delivery_month").isin(deliveries)), "delivery_month")
        active = new.withColumn("event_at", month_start("event_at")).distinct()
        path = steps.begin("new_events")
        active.hint("rebalance", F.col("delivery_month")).write.partitionBy("delivery_month").parquet(path)
        active = spark.read.schema(active.schema).parquet(path)
    for month in deliveries:
        path = steps.begin(month.isoformat())
        retention.add_months_seen(users, active.where(F.col("delivery_month") == F.lit(month))).write.parquet(f"{path}/users")
        users = read("users", path)
        retention.retention_of_sets(users).withColumn("delivery_month", F.lit(month)).coalesce(1).write.parquet(f"{path}/mart")
        steps.finish(month.isoformat(), path)
    if steps.done:
        point_name(spark, "retention_mart_to_date", f"{list(steps.done.values())[-1]}/mart")
        mart = read("mart", *steps.done.values())
    return retention.changed_cohorts(mart)


def approx_shared_action_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated users of either and of both of two actions, per quarter.

    One summary of users per month and action is stored; quarters are answered from these.
    """
    events = inputs.user_events(spark, root, "event_name").where(F.col("event_name").isin(list(ACCEPTED_EVENT_NAMES)))
    summaries = publish_table(approx.monthly_action_users(events), table_location(spark, root, "action_users"))
    return approx.shared_action_users(summaries, sorted(ACCEPTED_EVENT_NAMES))


def merge_duplicate_companies(spark: SparkSession, root: str) -> DataFrame:
    """Merge company records that are one company and move their deals and contacts; report what each merged company has.

    Stored and readable by name are ``merged_companies``, ``merged_deals``, ``merged_contacts`` and ``merged_company_keys``,
    which has the new key for every old one.
    """
    companies = inputs.raw(spark, root, "companies")
    keys = stored(company_records.merged_company_keys(companies))
    tables = publish_names({
        "merged_company_keys": keys,
        "merged_companies": company_records.merge_companies(companies, keys),
        **{f"merged_{name}": company_records.move_to_merged(inputs.raw(spark, root, name), keys) for name in ("deals", "contacts")},
    }, table_location(spark, root, "merged"))
    return company_records.merged_company_report(
        tables["merged_companies"], tables["merged_deals"], tables["merged_contacts"])
