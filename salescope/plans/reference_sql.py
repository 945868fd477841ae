"""Reference SQL for the jobs whose result plain SQL can state.

Each statement reads the raw tables as views named after them (``deals``,
``companies``, ``contacts``, ``backend_events``) and is written for DuckDB,
independently of the Spark plans, so tests can compare the two. Rounding is
done in integer arithmetic so both engines round the exact value.
"""

from __future__ import annotations

TIME_RE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def sql_time(col: str) -> str:
    """Lenient time parse: pattern-checked text, impossible dates NULL."""
    return (f"(CASE WHEN regexp_matches({col}, '{TIME_RE}') "
            f"THEN try_cast(replace({col}, 'T', ' ') AS TIMESTAMP) END)")


def _pct(n: str, d: str, places: int, even: bool = False) -> str:
    """``100 * n / d`` for whole n >= 0, d > 0, rounded half up (or half even)."""
    k = 10 ** places
    q = f"(CAST({n} AS HUGEINT) * {100 * k})"
    d = f"CAST({d} AS HUGEINT)"
    if not even:
        return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST((2 * {q} + {d}) // (2 * {d}) AS DOUBLE) / {k} END)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(({q} // {d}) + CASE "
            f"WHEN 2 * ({q} % {d}) > {d} THEN 1 "
            f"WHEN 2 * ({q} % {d}) = {d} THEN ({q} // {d}) % 2 ELSE 0 END AS DOUBLE) / {k} END)")


def _mean(s: str, n: str, places: int, even: bool = False) -> str:
    """``s / n`` for a whole-number sum ``s`` and count ``n``, rounded; NULL when n is 0."""
    k = 10 ** places
    q = f"(CAST({s} AS HUGEINT) * {k})"
    d = f"CAST({n} AS HUGEINT)"
    if not even:
        return (f"(CASE WHEN {d} = 0 OR {s} IS NULL THEN NULL ELSE CAST("
                f"(CASE WHEN {q} >= 0 THEN (2 * {q} + {d}) // (2 * {d}) "
                f"ELSE -((2 * -{q} + {d}) // (2 * {d})) END) AS DOUBLE) / {k} END)")
    return (f"(CASE WHEN {d} = 0 OR {s} IS NULL THEN NULL ELSE CAST(({q} // {d}) + CASE "
            f"WHEN 2 * ({q} % {d}) > {d} THEN 1 "
            f"WHEN 2 * ({q} % {d}) = {d} THEN ({q} // {d}) % 2 ELSE 0 END AS DOUBLE) / {k} END)")


STAGE_COLS = (
    ("Pre-pitch", "pre_pitch"), ("Pitching", "pitching"), ("Product Testing", "product_testing"),
    ("Price Offering", "price_offering"), ("Contract Negotiation", "contract_negotiation"),
)
ACCEPTED = ("'TokenGenerated', 'SearchCreated', 'SearchUpdated', 'SearchExecuted', 'SearchExported', "
            "'SearchResultAppraised', 'SearchResultFullTextAppraised', 'LabelCreated', 'LabelUpdated', "
            "'LabelDeleted', 'UserCreated', 'UserUpdated', 'OrganizationCreated', 'OrganizationUpdated'")

_LAST_STAGE = "CASE " + " ".join(
    f"WHEN e_{s} IS NOT NULL THEN '{label}'" for label, s in reversed(STAGE_COLS)) + " ELSE 'Unknown' END"

# Staged deals (distinct raw rows) and enriched deals.
SD = f"""sd AS (
  SELECT deal_id, hubspot_company_id AS company_id, deal_name, deal_type, currency, is_closed, is_closed_won,
    CAST(NULLIF(trim(amount), '') AS DECIMAL(38,9)) AS amount,
    {sql_time('close_date')} AS close_date, {sql_time('create_date')} AS created_at,
    {', '.join(f"{sql_time('date_entered_' + s)} AS e_{s}" for _, s in STAGE_COLS)},
    {sql_time('date_entered_closed_won')} AS e_closed_won, {sql_time('date_entered_closed_lost')} AS e_closed_lost
  FROM (SELECT DISTINCT * FROM deals)),
ed AS (
  SELECT *, CASE WHEN is_closed_won THEN 'won' WHEN is_closed AND NOT is_closed_won THEN 'lost' ELSE 'open' END AS outcome,
    {_LAST_STAGE} AS last_stage,
    date_diff('day', CAST(e_contract_negotiation AS DATE), CAST(close_date AS DATE)) AS days_neg,
    date_diff('day', CAST(created_at AS DATE), CAST(close_date AS DATE)) AS days_to_close,
    CASE WHEN close_date IS NOT NULL THEN CAST(year(close_date) AS VARCHAR) || CASE WHEN month(close_date) <= 6 THEN '-H1' ELSE '-H2' END END AS close_half_year,
    CAST(date_trunc('month', close_date) AS DATE) AS close_month
  FROM sd)"""

FIRST_DELIVERY_ORDER = "ORDER BY received_at, event_timestamp NULLS FIRST, event_name NULLS FIRST, user_id NULLS FIRST, organization_id NULLS FIRST"

# Timed user events (copies kept; every use is invariant to them) and distinct timed events.
UE = f"""ue AS (
  SELECT user_id, organization_id, event_name, {sql_time('event_timestamp')} AS event_at FROM backend_events),
ue2 AS (SELECT * FROM ue WHERE user_id IS NOT NULL AND event_at IS NOT NULL),
te AS (
  SELECT event_id, first(event_name ORDER BY received_at, event_timestamp NULLS FIRST, event_name NULLS FIRST, user_id NULLS FIRST, organization_id NULLS FIRST) AS event_name,
    first(user_id ORDER BY received_at, event_timestamp NULLS FIRST, event_name NULLS FIRST, user_id NULLS FIRST, organization_id NULLS FIRST) AS user_id,
    first(organization_id ORDER BY received_at, event_timestamp NULLS FIRST, event_name NULLS FIRST, user_id NULLS FIRST, organization_id NULLS FIRST) AS organization_id,
    {sql_time("first(event_timestamp " + FIRST_DELIVERY_ORDER + ")")} AS event_at
  FROM backend_events GROUP BY event_id),
tt AS (SELECT * FROM te WHERE event_at IS NOT NULL)"""

_OUTCOME_COLS = f"""count(*) FILTER (WHERE outcome = 'won') AS deals_won,
    count(*) FILTER (WHERE outcome = 'lost') AS deals_lost,
    count(*) FILTER (WHERE outcome = 'open') AS deals_open,
    {_pct("count(*) FILTER (WHERE outcome = 'won')", 'count(*)', 1)} AS win_rate_pct,
    {_mean("sum(days_neg) FILTER (WHERE outcome = 'won')", "count(days_neg) FILTER (WHERE outcome = 'won')", 1)} AS avg_days_neg_won,
    {_mean("sum(days_neg) FILTER (WHERE outcome = 'lost')", "count(days_neg) FILTER (WHERE outcome = 'lost')", 1)} AS avg_days_neg_lost,
    {_mean("sum(amount) FILTER (WHERE outcome = 'won')", "count(amount) FILTER (WHERE outcome = 'won')", 0)} AS avg_deal_size_won,
    {_mean("sum(amount) FILTER (WHERE outcome = 'lost')", "count(amount) FILTER (WHERE outcome = 'lost')", 0)} AS avg_deal_size_lost"""

_ENTRIES = " UNION ALL ".join(
    f"SELECT '{label}' AS stage_name, {i + 1} AS stage_order, count(e_{s}) AS deals_entered FROM sd"
    for i, (label, s) in enumerate(STAGE_COLS))

COHORTS = """uc AS (SELECT user_id, CAST(date_trunc('month', min(event_at)) AS DATE) AS cohort_month FROM ue2 GROUP BY user_id),
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_at) AS DATE) AS activity_month FROM ue2),
ca AS (SELECT um.user_id, uc.cohort_month, um.activity_month,
         CAST(date_diff('month', uc.cohort_month, um.activity_month) AS BIGINT) AS month_number
       FROM um JOIN uc USING (user_id))"""


TOTAL_CUSTOMERS_MART_SQL = f"""WITH {SD}
SELECT CAST(count(DISTINCT company_id) AS BIGINT) AS total_active_customers
FROM sd WHERE is_closed_won AND company_id IN (SELECT company_id FROM companies)"""


ACV_MART_SQL = f"""WITH {SD}
SELECT CAST(sum(amount) AS DOUBLE) AS total_revenue, count(*) AS total_contracts,
  {_mean('sum(amount)', 'count(*)', 2)} AS average_contract_value
FROM sd WHERE is_closed_won"""


FUNNEL_CONVERSION_MART_SQL = f"""WITH {SD},
en AS ({_ENTRIES}),
oc AS (SELECT 'Contract Negotiation' AS stage_name, {_OUTCOME_COLS}
       FROM ed WHERE last_stage = 'Contract Negotiation' HAVING count(*) > 0)
SELECT en.stage_name, CAST(en.stage_order AS BIGINT) AS stage_order, CAST(en.deals_entered AS BIGINT) AS deals_entered,
  {_pct('en.deals_entered', 'lag(en.deals_entered) OVER (ORDER BY en.stage_order)', 1)} AS pct_of_prev_stage,
  oc.deals_won, oc.deals_lost, oc.deals_open, oc.win_rate_pct, oc.avg_days_neg_won, oc.avg_days_neg_lost,
  oc.avg_deal_size_won, oc.avg_deal_size_lost
FROM en LEFT JOIN oc USING (stage_name)"""


STAGE_OUTCOMES_SQL = f"""WITH {SD}
SELECT 'Contract Negotiation' AS stage_name, {_OUTCOME_COLS}
FROM ed WHERE last_stage = 'Contract Negotiation' HAVING count(*) > 0"""


WIN_RATE_TREND_MART_SQL = f"""WITH {SD},
m AS (SELECT close_month, close_half_year, count(*) AS total_closed,
        count(*) FILTER (WHERE outcome = 'won') AS total_won, count(*) FILTER (WHERE outcome = 'lost') AS total_lost,
        sum(amount) FILTER (WHERE outcome = 'won') AS rev, count(amount) FILTER (WHERE outcome = 'won') AS nrev
      FROM ed WHERE is_closed AND close_date IS NOT NULL GROUP BY 1, 2)
SELECT close_month, close_half_year, total_closed, total_won, total_lost,
  {_pct('total_won', 'total_closed', 1)} AS win_rate_pct,
  {_mean('rev', '1', 0)} AS won_revenue, {_mean('rev', 'nrev', 0)} AS avg_won_deal_size,
  {_pct('sum(total_won) OVER (PARTITION BY close_half_year)', 'sum(total_closed) OVER (PARTITION BY close_half_year)', 1)} AS half_year_win_rate_pct
FROM m"""


COHORT_RETENTION_MART_SQL = f"""WITH {UE}, {COHORTS},
r AS (SELECT cohort_month, count(DISTINCT user_id) AS s,
        count(DISTINCT user_id) FILTER (WHERE month_number = 1) AS m1,
        count(DISTINCT user_id) FILTER (WHERE month_number = 2) AS m2,
        count(DISTINCT user_id) FILTER (WHERE month_number = 3) AS m3
      FROM ca GROUP BY 1)
SELECT cohort_month, s AS starting_users, m1 AS m1_returning, m2 AS m2_returning, m3 AS m3_returning,
  {_pct('m1', 's', 2)} AS retention_rate_m1, {_pct('m2', 's', 2)} AS retention_rate_m2, {_pct('m3', 's', 2)} AS retention_rate_m3
FROM r WHERE cohort_month < date_trunc('month', current_date)"""


DASHBOARD_KPIS_SQL = f"""WITH {SD},
w AS (SELECT * FROM sd WHERE is_closed_won),
l AS (SELECT *, {_LAST_STAGE} AS last_stage FROM sd WHERE is_closed AND NOT is_closed_won)
SELECT (SELECT count(*) FROM (SELECT DISTINCT company_id FROM w)) AS customers,
  (SELECT CAST(sum(amount) AS DOUBLE) FROM w) AS total_revenue,
  (SELECT {_mean('sum(amount)', 'count(amount)', 2, True)} FROM w) AS average_contract_value,
  (SELECT count(*) FROM w) AS won_contracts,
  (SELECT count(*) FROM l) AS lost_deals,
  (SELECT count(*) FROM l WHERE last_stage = 'Contract Negotiation') AS lost_at_negotiation,
  (SELECT {_pct("count(*) FILTER (WHERE last_stage = 'Contract Negotiation')", 'count(*)', 0, True)} FROM l) AS pct_lost_at_negotiation"""


MONTHLY_OUTCOME_MATRIX_SQL = f"""WITH {SD}
SELECT strftime(close_date, '%Y-%m') AS close_month,
  count(*) FILTER (WHERE is_closed_won) AS won, count(*) - count(*) FILTER (WHERE is_closed_won) AS lost,
  count(*) AS total, {_pct('count(*) FILTER (WHERE is_closed_won)', 'count(*)', 1, True)} AS win_rate
FROM sd WHERE is_closed AND close_date IS NOT NULL GROUP BY 1"""


STAGE_SHARE_OF_FIRST_SQL = f"""WITH {SD}, en AS ({_ENTRIES})
SELECT stage_name, CAST(stage_order AS BIGINT) AS stage_order, CAST(deals_entered AS BIGINT) AS deals_entered,
  {_pct('deals_entered', '(SELECT deals_entered FROM en WHERE stage_order = 1)', 1, True)} AS pct_of_first
FROM en"""


LOST_STAGE_SHARE_SQL = f"""WITH {SD}, l AS (SELECT *, {_LAST_STAGE} AS last_stage FROM sd WHERE is_closed AND NOT is_closed_won)
SELECT count(*) AS lost_deals, count(*) FILTER (WHERE last_stage = 'Contract Negotiation') AS lost_at_stage,
  {_pct("count(*) FILTER (WHERE last_stage = 'Contract Negotiation')", 'count(*)', 0, True)} AS pct_at_stage
FROM l"""


NEGOTIATION_OUTCOME_COUNTS_SQL = f"""WITH {SD},
o AS (SELECT CASE WHEN is_closed_won THEN 'won' WHEN is_closed THEN 'lost' ELSE 'open' END AS outcome
      FROM sd WHERE e_contract_negotiation IS NOT NULL)
SELECT outcome, count(*) AS deals, {_pct('count(*)', 'sum(count(*)) OVER ()', 1, True)} AS pct FROM o GROUP BY 1"""


NEGOTIATION_WIN_SUMMARY_SQL = f"""WITH {SD},
o AS (SELECT amount, CASE WHEN is_closed_won THEN 'won' WHEN is_closed THEN 'lost' ELSE 'open' END AS outcome
      FROM sd WHERE e_contract_negotiation IS NOT NULL)
SELECT {_pct("count(*) FILTER (WHERE outcome = 'won')", 'count(*)', 0, True)} AS win_rate_pct,
  {_mean("sum(amount) FILTER (WHERE outcome = 'won')", "count(amount) FILTER (WHERE outcome = 'won')", 0, True)} AS avg_won_amount,
  {_mean("sum(amount) FILTER (WHERE outcome = 'lost')", "count(amount) FILTER (WHERE outcome = 'lost')", 0, True)} AS avg_lost_amount
FROM o"""


WON_COMPANY_IDS_SQL = f"WITH {SD} SELECT DISTINCT company_id FROM sd WHERE is_closed_won"


CUSTOMER_COMPANIES_SQL = """SELECT company_id, company_name, domain, industry, country, number_of_employees, create_date AS created_at
FROM companies WHERE company_id IN (SELECT hubspot_company_id FROM deals WHERE is_closed_won)"""


CUSTOMERS_BY_COUNTRY_SQL = """SELECT country, count(*) AS customers FROM companies
WHERE company_id IN (SELECT hubspot_company_id FROM deals WHERE is_closed_won) AND country IS NOT NULL GROUP BY 1"""


CUSTOMERS_BY_INDUSTRY_SQL = """SELECT industry, count(*) AS customers FROM companies
WHERE company_id IN (SELECT hubspot_company_id FROM deals WHERE is_closed_won) AND industry IS NOT NULL GROUP BY 1"""


REVENUE_BY_DEAL_TYPE_SQL = f"""WITH {SD}
SELECT deal_type, CAST(sum(amount) AS DOUBLE) AS total, count(amount) AS deals,
  CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
FROM sd WHERE is_closed_won AND deal_type IS NOT NULL GROUP BY 1"""


USER_COHORTS_SQL = f"WITH {UE}, {COHORTS} SELECT user_id, cohort_month FROM uc"


USER_ACTIVE_MONTHS_SQL = f"WITH {UE}, {COHORTS} SELECT user_id, activity_month FROM um"


COHORT_ACTIVITY_SQL = f"""WITH {UE}, {COHORTS}
SELECT user_id AS unique_user_id, cohort_month, activity_month, month_number FROM ca"""


DUPLICATE_KEYS_SQL = """SELECT 'deals' AS table_name, CAST(deal_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM deals WHERE deal_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'companies', CAST(company_id AS VARCHAR), count(*) FROM companies WHERE company_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'contacts', contact_id, count(*) FROM contacts WHERE contact_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'backend_events', event_id, count(*) FROM backend_events WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""


WON_DEALS_MISSING_AMOUNT_SQL = f"""WITH {SD} SELECT deal_id, deal_name, company_id FROM sd WHERE is_closed_won AND amount IS NULL"""


UNKNOWN_EVENT_NAMES_SQL = f"""WITH {UE}
SELECT event_name, count(*) AS events FROM te WHERE event_name IS NOT NULL AND event_name NOT IN ({ACCEPTED}) GROUP BY 1"""


NON_EUR_DEALS_SQL = f"""WITH {SD} SELECT currency, count(*) AS deals FROM sd WHERE currency IS NOT NULL AND currency <> 'EUR' GROUP BY 1"""


RECONCILE_CUSTOMERS_SQL = """WITH c AS (SELECT DISTINCT hubspot_company_id AS k FROM contacts WHERE lifecycle_stage = 'customer' AND hubspot_company_id IS NOT NULL),
d AS (SELECT DISTINCT hubspot_company_id AS k FROM deals WHERE is_closed_won AND hubspot_company_id IS NOT NULL)
SELECT (SELECT count(*) FROM c WHERE k IN (SELECT k FROM d)) AS both,
  (SELECT count(*) FROM c WHERE k NOT IN (SELECT k FROM d)) AS contacts_only,
  (SELECT count(*) FROM d WHERE k NOT IN (SELECT k FROM c)) AS deals_only"""


CONTACT_LIFECYCLE_MIX_SQL = f"""WITH {SD},
ct AS (SELECT DISTINCT hubspot_company_id AS company_id,
         nullif(lower(regexp_replace(lifecycle_stage, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')), '') AS lifecycle_stage,
         lifecycle_stage AS raw_stage, contact_id FROM contacts),
won AS (SELECT DISTINCT company_id FROM sd WHERE is_closed_won AND company_id IS NOT NULL),
known AS (SELECT DISTINCT company_id FROM companies WHERE company_id IS NOT NULL)
SELECT ct.lifecycle_stage,
  CASE WHEN ct.company_id IN (SELECT company_id FROM known) AND ct.company_id IN (SELECT company_id FROM won) THEN 'customer'
       WHEN ct.company_id IN (SELECT company_id FROM known) THEN 'prospect' ELSE 'unknown' END AS company_group,
  count(DISTINCT contact_id) AS contacts, count(DISTINCT raw_stage) AS spellings
FROM ct GROUP BY 1, 2"""

CONTACT_DUPLICATE_EMAILS_SQL = """WITH p AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')) AS email, contact_id
  FROM contacts WHERE email IS NOT NULL AND contact_id IS NOT NULL)
SELECT email, count(*) AS contacts, list_sort(list(contact_id)) AS contact_ids
FROM p GROUP BY email HAVING count(*) >= 2"""

ORG_COMPANY_KEY_OVERLAP_SQL = """WITH l AS (SELECT DISTINCT organization_id AS k FROM backend_events WHERE organization_id IS NOT NULL)
SELECT count(*) AS left_keys, count(*) FILTER (WHERE k IN (SELECT CAST(company_id AS VARCHAR) FROM companies)) AS matched,
  count(*) - count(*) FILTER (WHERE k IN (SELECT CAST(company_id AS VARCHAR) FROM companies)) AS unmatched FROM l"""


SKIPPED_STAGES_SQL = f"""WITH {SD}
SELECT 'Pre-pitch' AS stage_name, CAST(1 AS BIGINT) AS stage_order,
  count(*) FILTER (WHERE e_pre_pitch IS NULL AND coalesce(e_pitching, e_product_testing, e_price_offering, e_contract_negotiation) IS NOT NULL) AS skipped FROM sd
UNION ALL SELECT 'Pitching', 2, count(*) FILTER (WHERE e_pitching IS NULL AND coalesce(e_product_testing, e_price_offering, e_contract_negotiation) IS NOT NULL) FROM sd
UNION ALL SELECT 'Product Testing', 3, count(*) FILTER (WHERE e_product_testing IS NULL AND coalesce(e_price_offering, e_contract_negotiation) IS NOT NULL) FROM sd
UNION ALL SELECT 'Price Offering', 4, count(*) FILTER (WHERE e_price_offering IS NULL AND e_contract_negotiation IS NOT NULL) FROM sd
UNION ALL SELECT 'Contract Negotiation', 5, 0"""


DEAL_COMPANY_ORPHANS_SQL = f"""WITH {SD} SELECT deal_id, company_id, is_closed_won FROM sd
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)"""


LOST_DEALS_WITH_WON_TIME_SQL = f"""WITH {SD} SELECT deal_id, e_closed_won AS entered_closed_won_at, e_closed_lost AS entered_closed_lost_at
FROM sd WHERE is_closed AND NOT is_closed_won AND e_closed_won IS NOT NULL"""


MONTHLY_ACTIVE_USERS_SQL = f"""WITH {UE}
SELECT CAST(date_trunc('month', event_at) AS DATE) AS month, count(DISTINCT user_id) AS active_users,
  count(DISTINCT organization_id) AS active_orgs, count(*) AS events FROM tt GROUP BY 1"""


DAILY_ACTIVE_USERS_SQL = f"""WITH {UE}
SELECT CAST(event_at AS DATE) AS day, count(DISTINCT user_id) AS active_users, count(*) AS events FROM tt GROUP BY 1"""


ORG_MONTHLY_ACTIVITY_SQL = f"""WITH {UE}
SELECT organization_id, CAST(date_trunc('month', event_at) AS DATE) AS month, count(*) AS events,
  count(DISTINCT user_id) AS active_users FROM tt WHERE organization_id IS NOT NULL GROUP BY 1, 2"""


EVENT_NAME_MONTHLY_MIX_SQL = f"""WITH {UE}, c AS (
  SELECT CAST(date_trunc('month', event_at) AS DATE) AS month, event_name, count(*) AS events
  FROM tt WHERE event_name IS NOT NULL GROUP BY 1, 2)
SELECT month, event_name, events, events * 100.0 / sum(events) OVER (PARTITION BY month) AS share_pct FROM c"""


USER_ACTIVITY_SUMMARY_SQL = f"""WITH {UE}
SELECT user_id, min(event_at) AS first_event_at, max(event_at) AS last_event_at, count(*) AS events,
  count(DISTINCT CAST(event_at AS DATE)) AS active_days, count(DISTINCT date_trunc('month', event_at)) AS active_months,
  CAST(date_trunc('month', min(event_at)) AS DATE) AS cohort_month, count(DISTINCT organization_id) AS organizations
FROM tt WHERE user_id IS NOT NULL GROUP BY 1"""


ROLLING_28D_ACTIVE_USERS_SQL = f"""WITH {UE},
p AS (SELECT DISTINCT user_id, CAST(event_at AS DATE) AS d FROM tt WHERE user_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM p)
SELECT cal.day, count(DISTINCT p.user_id) AS active_users_28d
FROM cal LEFT JOIN p ON p.d BETWEEN cal.day - 27 AND cal.day GROUP BY 1"""


STICKINESS_DAU_MAU_SQL = f"""WITH {UE},
d AS (SELECT CAST(event_at AS DATE) AS day, count(DISTINCT user_id) AS dau FROM tt WHERE user_id IS NOT NULL GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', event_at) AS DATE) AS month, count(DISTINCT user_id) AS mau FROM tt WHERE user_id IS NOT NULL GROUP BY 1)
SELECT m.month, m.mau, CAST(sum(d.dau) AS DOUBLE) / day(last_day(m.month)) AS avg_dau,
  CAST(sum(d.dau) AS DOUBLE) / day(last_day(m.month)) / m.mau AS stickiness
FROM m JOIN d ON date_trunc('month', d.day) = m.month GROUP BY m.month, m.mau"""


EVENT_REDELIVERIES_SQL = """WITH f AS (SELECT event_id, min(received_at) AS first FROM backend_events GROUP BY 1),
n AS (SELECT CAST(first AS DATE) AS day, count(*) AS new_events FROM f GROUP BY 1),
r AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS rows FROM backend_events GROUP BY 1)
SELECT r.day, r.rows, coalesce(n.new_events, 0) AS new_events, r.rows - coalesce(n.new_events, 0) AS repeats
FROM r LEFT JOIN n USING (day)"""


EVENT_DELIVERY_LATENCY_SQL = f"""WITH f AS (
  SELECT event_id, min({sql_time('event_timestamp')}) AS ev_at, min(received_at) AS rcv FROM backend_events GROUP BY 1),
g AS (SELECT ev_at, epoch_us(rcv) - epoch_us(ev_at) AS lag FROM f WHERE ev_at IS NOT NULL)
SELECT CAST(date_trunc('month', ev_at) AS DATE) AS month, count(*) AS events,
  count(*) FILTER (WHERE lag <= 3600000000) AS on_time,
  count(*) FILTER (WHERE lag > 3600000000 AND lag <= 86400000000) AS late_day,
  count(*) FILTER (WHERE lag > 86400000000) AS late_more FROM g GROUP BY 1"""


CUSTOMER_COUNT_DEFINITIONS_SQL = f"""WITH {SD}, w AS (SELECT * FROM sd WHERE is_closed_won)
SELECT (SELECT count(DISTINCT company_id) FROM w WHERE company_id IN (SELECT company_id FROM companies)) AS mart_customers,
  (SELECT count(*) FROM (SELECT DISTINCT company_id FROM w)) AS dashboard_customers,
  (SELECT count(DISTINCT company_id) FROM w WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)) AS orphan_keys,
  (SELECT count(DISTINCT deal_id) FROM w WHERE company_id IS NULL) AS null_key_won_deals"""


WIN_RATE_BY_SEGMENT_SQL = f"""WITH {SD}
SELECT c.industry, c.number_of_employees, count(*) AS closed_deals, count(*) FILTER (WHERE sd.is_closed_won) AS won_deals,
  {_pct('count(*) FILTER (WHERE sd.is_closed_won)', 'count(*)', 1)} AS win_rate_pct
FROM sd JOIN companies c USING (company_id) WHERE sd.is_closed GROUP BY 1, 2"""


ACV_BY_COUNTRY_SQL = f"""WITH {SD}
SELECT c.country, count(*) AS won_deals, CAST(sum(sd.amount) AS DOUBLE) AS total_revenue,
  {_mean('sum(sd.amount)', 'count(*)', 2)} AS average_contract_value
FROM sd JOIN companies c USING (company_id) WHERE sd.is_closed_won GROUP BY 1"""


NEW_CUSTOMERS_BY_MONTH_SQL = f"""WITH {SD},
f AS (SELECT company_id, CAST(date_trunc('month', min(close_date)) AS DATE) AS month FROM sd
      WHERE is_closed_won AND close_date IS NOT NULL AND company_id IN (SELECT company_id FROM companies) GROUP BY 1),
m AS (SELECT month, count(*) AS new_customers FROM f GROUP BY 1)
SELECT month, new_customers, CAST(sum(new_customers) OVER (ORDER BY month) AS BIGINT) AS cumulative_customers FROM m"""


CONTACT_COVERAGE_BY_CUSTOMER_SQL = """WITH cu AS (SELECT company_id FROM companies WHERE company_id IN (SELECT hubspot_company_id FROM deals WHERE is_closed_won))
SELECT cu.company_id, count(ct.contact_id) AS contacts,
  count(*) FILTER (WHERE ct.lifecycle_stage = 'customer') AS customer_contacts,
  count(ct.email) AS contacts_with_email
FROM cu LEFT JOIN contacts ct ON ct.hubspot_company_id = cu.company_id GROUP BY 1"""


CUSTOMER_REVENUE_BY_COMPANY_SQL = f"""WITH {SD}
SELECT sd.company_id, c.company_name, c.country, c.industry, count(DISTINCT sd.deal_id) AS won_deals,
  CAST(sum(sd.amount) AS DOUBLE) AS won_revenue, min(sd.close_date) AS first_won_close, max(sd.close_date) AS last_won_close
FROM sd LEFT JOIN companies c USING (company_id) WHERE sd.is_closed_won AND sd.company_id IS NOT NULL
GROUP BY 1, 2, 3, 4"""


TOP_JOB_TITLES_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, job_title) AS BIGINT) AS rank, job_title, count(*) AS contacts
FROM contacts WHERE job_title IS NOT NULL GROUP BY job_title ORDER BY rank LIMIT 3"""


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {SD},
r AS (SELECT company_id, sum(amount) AS revenue FROM sd WHERE is_closed_won AND amount IS NOT NULL
      AND company_id IN (SELECT company_id FROM companies) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, r.company_id) AS BIGINT) AS rank, r.company_id, c.company_name,
  CAST(r.revenue AS DOUBLE) AS revenue
FROM r JOIN companies c USING (company_id) ORDER BY rank LIMIT 20"""


OPEN_DEALS_BY_STAGE_SQL = f"""WITH {SD}
SELECT last_stage AS last_stage_reached, count(*) AS deals, CAST(sum(amount) AS DOUBLE) AS pipeline_amount,
  CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
FROM ed WHERE outcome = 'open' GROUP BY 1"""


MONTHLY_DEAL_FLOW_SQL = f"""WITH {SD},
c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS created, CAST(sum(amount) AS DOUBLE) AS created_amount
      FROM ed WHERE created_at IS NOT NULL GROUP BY 1),
k AS (SELECT close_month AS month, count(*) FILTER (WHERE outcome = 'won') AS closed_won,
        count(*) FILTER (WHERE outcome = 'lost') AS closed_lost FROM ed WHERE close_month IS NOT NULL GROUP BY 1)
SELECT coalesce(c.month, k.month) AS month, coalesce(c.created, 0) AS created, c.created_amount,
  coalesce(k.closed_won, 0) AS closed_won, coalesce(k.closed_lost, 0) AS closed_lost
FROM c FULL JOIN k ON c.month = k.month"""


SALES_CYCLE_PERCENTILES_SQL = f"""WITH {SD},
w AS (SELECT deal_type, close_half_year, days_to_close,
        row_number() OVER (PARTITION BY deal_type, close_half_year ORDER BY days_to_close) AS pos,
        count(*) OVER (PARTITION BY deal_type, close_half_year) AS n
      FROM ed WHERE outcome = 'won' AND days_to_close IS NOT NULL)
SELECT deal_type, close_half_year, max(n) AS deals,
  max(days_to_close) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS median_days,
  max(days_to_close) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_days,
  avg(days_to_close) AS mean_days
FROM w GROUP BY 1, 2"""


EVENTS_WITH_COHORT_SQL = f"""WITH {UE}, {COHORTS}
SELECT tt.event_id, tt.user_id, tt.event_at, uc.cohort_month,
  CAST(date_diff('month', uc.cohort_month, CAST(date_trunc('month', tt.event_at) AS DATE)) AS BIGINT) AS month_number
FROM tt LEFT JOIN uc ON tt.user_id = uc.user_id"""


RETENTION_MATRIX_SQL = f"""WITH {UE}, {COHORTS},
r AS (SELECT cohort_month,
        count(DISTINCT user_id) FILTER (WHERE month_number = 0) AS m0, count(DISTINCT user_id) FILTER (WHERE month_number = 1) AS m1,
        count(DISTINCT user_id) FILTER (WHERE month_number = 2) AS m2, count(DISTINCT user_id) FILTER (WHERE month_number = 3) AS m3
      FROM ca GROUP BY 1)
SELECT cohort_month, m0, m1, m2, m3, {_pct('m1', 'm0', 1, True)} AS m1_pct, {_pct('m2', 'm0', 1, True)} AS m2_pct,
  {_pct('m3', 'm0', 1, True)} AS m3_pct
FROM r WHERE cohort_month < (SELECT max(cohort_month) FROM r)"""


ORG_COHORT_RETENTION_SQL = f"""WITH {UE},
o AS (SELECT organization_id, CAST(date_trunc('month', event_at) AS DATE) AS m FROM tt WHERE organization_id IS NOT NULL),
oc AS (SELECT organization_id, min(m) AS cohort_month FROM o GROUP BY 1),
r AS (SELECT oc.cohort_month, count(DISTINCT oc.organization_id) AS s,
        count(DISTINCT o.organization_id) FILTER (WHERE date_diff('month', oc.cohort_month, o.m) = 1) AS m1,
        count(DISTINCT o.organization_id) FILTER (WHERE date_diff('month', oc.cohort_month, o.m) = 2) AS m2,
        count(DISTINCT o.organization_id) FILTER (WHERE date_diff('month', oc.cohort_month, o.m) = 3) AS m3
      FROM oc JOIN o USING (organization_id) GROUP BY 1)
SELECT cohort_month, s AS starting_orgs, m1 AS m1_returning, m2 AS m2_returning, m3 AS m3_returning,
  {_pct('m1', 's', 2)} AS retention_rate_m1, {_pct('m2', 's', 2)} AS retention_rate_m2, {_pct('m3', 's', 2)} AS retention_rate_m3
FROM r WHERE cohort_month < date_trunc('month', current_date)"""


SEARCH_FUNNEL_BY_COHORT_SQL = f"""WITH {UE}, {COHORTS},
c AS (SELECT user_id, min(event_at) AS c FROM ue2 WHERE event_name = 'SearchCreated' GROUP BY 1),
e AS (SELECT ue2.user_id, min(ue2.event_at) AS e FROM ue2 JOIN c USING (user_id)
      WHERE ue2.event_name = 'SearchExecuted' AND ue2.event_at >= c.c GROUP BY 1),
x AS (SELECT DISTINCT e.user_id FROM ue2 JOIN e USING (user_id) WHERE ue2.event_name = 'SearchExported' AND ue2.event_at >= e.e)
SELECT uc.cohort_month, count(*) AS cohort_users, count(c.user_id) AS created, count(e.user_id) AS executed,
  count(x.user_id) AS exported
FROM uc LEFT JOIN c USING (user_id) LEFT JOIN e USING (user_id) LEFT JOIN x USING (user_id) GROUP BY 1"""


FUNNEL_BY_CREATED_MONTH_SQL = f"""WITH {SD}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS created_month, count(*) AS deals_created,
  count(e_pre_pitch) AS entered_pre_pitch, count(e_pitching) AS entered_pitching,
  count(e_product_testing) AS entered_product_testing, count(e_price_offering) AS entered_price_offering,
  count(e_contract_negotiation) AS entered_contract_negotiation,
  count(*) FILTER (WHERE outcome = 'won') AS won, count(*) FILTER (WHERE outcome = 'lost') AS lost,
  count(*) FILTER (WHERE outcome = 'open') AS open,
  {_pct("count(*) FILTER (WHERE outcome = 'won')", "count(*) FILTER (WHERE outcome <> 'open')", 1)} AS win_rate_pct
FROM ed WHERE created_at IS NOT NULL GROUP BY 1"""


SEARCH_RESULT_QUALITY_SQL = f"""WITH e AS (
  SELECT event_id, {sql_time("first(event_timestamp ORDER BY received_at, event_timestamp NULLS FIRST, properties NULLS FIRST)")} AS ev_at,
    first(properties ORDER BY received_at, event_timestamp NULLS FIRST, properties NULLS FIRST) AS properties
  FROM backend_events GROUP BY event_id),
r AS (SELECT CAST(date_trunc('month', ev_at) AS DATE) AS month, TRY_CAST(json_extract_string(properties, '$.results') AS BIGINT) AS results
      FROM e WHERE ev_at IS NOT NULL)
SELECT month, count(*) AS searches, CAST(sum(results) AS DOUBLE) / count(*) AS avg_results,
  count(*) FILTER (WHERE results = 0) AS zero_result_searches,
  {_pct('count(*) FILTER (WHERE results = 0)', 'count(*)', 2)} AS zero_result_pct
FROM r WHERE results IS NOT NULL GROUP BY 1"""


# Job name -> statement, for tests that compare every job with its SQL.
REFERENCE_SQL: dict[str, str] = {
    "total_customers_mart": TOTAL_CUSTOMERS_MART_SQL,
    "acv_mart": ACV_MART_SQL,
    "funnel_conversion_mart": FUNNEL_CONVERSION_MART_SQL,
    "stage_outcomes": STAGE_OUTCOMES_SQL,
    "win_rate_trend_mart": WIN_RATE_TREND_MART_SQL,
    "cohort_retention_mart": COHORT_RETENTION_MART_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "monthly_outcome_matrix": MONTHLY_OUTCOME_MATRIX_SQL,
    "stage_share_of_first": STAGE_SHARE_OF_FIRST_SQL,
    "lost_stage_share": LOST_STAGE_SHARE_SQL,
    "negotiation_outcome_counts": NEGOTIATION_OUTCOME_COUNTS_SQL,
    "negotiation_win_summary": NEGOTIATION_WIN_SUMMARY_SQL,
    "won_company_ids": WON_COMPANY_IDS_SQL,
    "customer_companies": CUSTOMER_COMPANIES_SQL,
    "customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
    "customers_by_industry": CUSTOMERS_BY_INDUSTRY_SQL,
    "revenue_by_deal_type": REVENUE_BY_DEAL_TYPE_SQL,
    "user_cohorts": USER_COHORTS_SQL,
    "user_active_months": USER_ACTIVE_MONTHS_SQL,
    "cohort_activity": COHORT_ACTIVITY_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "won_deals_missing_amount": WON_DEALS_MISSING_AMOUNT_SQL,
    "unknown_event_names": UNKNOWN_EVENT_NAMES_SQL,
    "non_eur_deals": NON_EUR_DEALS_SQL,
    "reconcile_customers": RECONCILE_CUSTOMERS_SQL,
    "contact_lifecycle_mix": CONTACT_LIFECYCLE_MIX_SQL,
    "contact_duplicate_emails": CONTACT_DUPLICATE_EMAILS_SQL,
    "org_company_key_overlap": ORG_COMPANY_KEY_OVERLAP_SQL,
    "skipped_stages": SKIPPED_STAGES_SQL,
    "deal_company_orphans": DEAL_COMPANY_ORPHANS_SQL,
    "lost_deals_with_won_time": LOST_DEALS_WITH_WON_TIME_SQL,
    "monthly_active_users": MONTHLY_ACTIVE_USERS_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "org_monthly_activity": ORG_MONTHLY_ACTIVITY_SQL,
    "event_name_monthly_mix": EVENT_NAME_MONTHLY_MIX_SQL,
    "user_activity_summary": USER_ACTIVITY_SUMMARY_SQL,
    "rolling_28d_active_users": ROLLING_28D_ACTIVE_USERS_SQL,
    "stickiness_dau_mau": STICKINESS_DAU_MAU_SQL,
    "event_redeliveries": EVENT_REDELIVERIES_SQL,
    "event_delivery_latency": EVENT_DELIVERY_LATENCY_SQL,
    "customer_count_definitions": CUSTOMER_COUNT_DEFINITIONS_SQL,
    "win_rate_by_segment": WIN_RATE_BY_SEGMENT_SQL,
    "acv_by_country": ACV_BY_COUNTRY_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "contact_coverage_by_customer": CONTACT_COVERAGE_BY_CUSTOMER_SQL,
    "customer_revenue_by_company": CUSTOMER_REVENUE_BY_COMPANY_SQL,
    "top_job_titles": TOP_JOB_TITLES_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "open_deals_by_stage": OPEN_DEALS_BY_STAGE_SQL,
    "monthly_deal_flow": MONTHLY_DEAL_FLOW_SQL,
    "sales_cycle_percentiles": SALES_CYCLE_PERCENTILES_SQL,
    "events_with_cohort": EVENTS_WITH_COHORT_SQL,
    "retention_matrix": RETENTION_MATRIX_SQL,
    "org_cohort_retention": ORG_COHORT_RETENTION_SQL,
    "search_funnel_by_cohort": SEARCH_FUNNEL_BY_COHORT_SQL,
    "funnel_by_created_month": FUNNEL_BY_CREATED_MONTH_SQL,
    "search_result_quality": SEARCH_RESULT_QUALITY_SQL,
}
