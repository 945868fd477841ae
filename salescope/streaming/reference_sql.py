"""Reference SQL for the streaming jobs whose settled result plain SQL can state.

Each statement reads the raw event table as the view ``backend_events`` and
is written for DuckDB, independently of the streaming plans, so tests can
compare the table a stream leaves behind with the batch answer.
"""

from __future__ import annotations

from salescope.plans.reference_sql import ACCEPTED, COHORTS, FIRST_DELIVERY_ORDER, UE, sql_time

STREAM_USER_COHORTS_SQL = f"WITH {UE}, {COHORTS} SELECT user_id, cohort_month FROM uc"


STREAM_MONTHLY_ACTIVE_BY_ORG_SQL = f"""WITH {UE}
SELECT organization_id, CAST(date_trunc('month', event_at) AS DATE) AS month, count(DISTINCT user_id) AS active_users
FROM ue2 WHERE organization_id IS NOT NULL GROUP BY 1, 2"""


STREAM_INGEST_EVENTS_SQL = f"""WITH v AS (
  SELECT *, {sql_time('event_timestamp')} AS ev_at FROM backend_events
  WHERE {sql_time('event_timestamp')} IS NOT NULL AND user_id IS NOT NULL AND event_name IN ({ACCEPTED}))
SELECT event_id, first(event_name {FIRST_DELIVERY_ORDER}) AS event_name, first(ev_at {FIRST_DELIVERY_ORDER}) AS event_at,
  first(user_id {FIRST_DELIVERY_ORDER}) AS user_id, first(organization_id {FIRST_DELIVERY_ORDER}) AS organization_id,
  min(received_at) AS received_at
FROM v GROUP BY event_id"""


STREAM_HOURLY_EVENT_COUNTS_SQL = f"""WITH r AS (
  SELECT event_id, event_name, {sql_time('event_timestamp')} AS ev_at, received_at FROM backend_events),
ok AS (SELECT DISTINCT event_id, event_name, ev_at FROM r
       WHERE ev_at IS NOT NULL AND event_name IS NOT NULL AND received_at <= ev_at + INTERVAL 48 HOUR)
SELECT date_trunc('hour', ev_at) AS hour_start, event_name, count(*) AS events FROM ok GROUP BY 1, 2"""


STREAM_USER_SESSIONS_SQL = f"""WITH v AS (
  SELECT event_id, user_id, {sql_time('event_timestamp')} AS ev_at, received_at FROM backend_events
  WHERE user_id IS NOT NULL AND {sql_time('event_timestamp')} IS NOT NULL),
e AS (SELECT event_id, first(user_id ORDER BY received_at, ev_at, user_id) AS user_id,
        first(ev_at ORDER BY received_at, ev_at, user_id) AS ev_at FROM v GROUP BY event_id),
d AS (SELECT user_id, ev_at, lag(ev_at) OVER (PARTITION BY user_id ORDER BY ev_at) AS prev FROM e),
s AS (SELECT user_id, ev_at,
        sum(CASE WHEN prev IS NULL OR ev_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
          OVER (PARTITION BY user_id ORDER BY ev_at ROWS UNBOUNDED PRECEDING) AS n FROM d)
SELECT user_id, min(ev_at) AS session_start, max(ev_at) AS session_end, count(*) AS events
FROM s GROUP BY user_id, n"""


# Job name -> statement, for tests that compare every job with its SQL.
REFERENCE_SQL: dict[str, str] = {
    "stream_user_cohorts": STREAM_USER_COHORTS_SQL,
    "stream_monthly_active_by_org": STREAM_MONTHLY_ACTIVE_BY_ORG_SQL,
    "stream_ingest_events": STREAM_INGEST_EVENTS_SQL,
    "stream_hourly_event_counts": STREAM_HOURLY_EVENT_COUNTS_SQL,
    "stream_user_sessions": STREAM_USER_SESSIONS_SQL,
}
