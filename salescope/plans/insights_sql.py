"""Reference SQL (DuckDB) for the jobs of ``insights``, written out the long way over the raw tables."""

from __future__ import annotations

from salescope.plans.reference_sql import ACCEPTED, SD, STAGE_COLS, _pct, sql_time

_STAGE_BY_MONTH = "CASE " + " ".join(
    f"WHEN date_trunc('month', e_{s}) <= month THEN '{label}'" for label, s in reversed(STAGE_COLS)
) + " ELSE 'Unknown' END"

PIPELINE_AT_MONTH_END_SQL = f"""WITH {SD},
k AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS made FROM ed
      WHERE created_at IS NOT NULL AND (outcome = 'open' OR close_date IS NOT NULL)),
m AS (SELECT CAST(unnest(generate_series((SELECT min(made) FROM k), (SELECT max(greatest(made, close_month)) FROM k),
        INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, {_STAGE_BY_MONTH} AS stage, count(*) AS open_deals, CAST(sum(amount) AS DOUBLE) AS pipeline_amount
FROM m JOIN k ON made <= month AND (outcome = 'open' OR close_month > month) GROUP BY 1, 2"""

NEGOTIATION_CLOSE_CURVE_SQL = f"""WITH {SD},
a AS (SELECT CAST(max(close_date) AS DATE) AS as_of FROM ed),
d AS (SELECT outcome <> 'open' AS done, outcome,
        date_diff('day', CAST(e_contract_negotiation AS DATE),
          CASE WHEN outcome <> 'open' THEN CAST(close_date AS DATE) ELSE as_of END) AS days
      FROM ed, a WHERE CAST(e_contract_negotiation AS DATE) <= as_of AND (outcome = 'open' OR close_date IS NOT NULL)),
r AS (SELECT days, (SELECT count(*) FROM d x WHERE x.days >= d.days) AS at_risk,
        count(*) FILTER (WHERE outcome = 'won') AS won, count(*) FILTER (WHERE outcome = 'lost') AS lost
      FROM d WHERE days >= 0 AND done GROUP BY days),
s AS (SELECT *, product(1 - (won + lost) / at_risk) OVER (ORDER BY days) AS s FROM r),
p AS (SELECT *, coalesce(lag(s) OVER (ORDER BY days), 1) AS p FROM s)
SELECT days, at_risk, won, lost, 100 * s AS still_open_pct, 100 * sum(p * won / at_risk) OVER (ORDER BY days) AS won_pct,
  100 * sum(p * lost / at_risk) OVER (ORDER BY days) AS lost_pct FROM p"""

WIN_RATE_CHANGE_BREAKDOWN_SQL = f"""WITH {SD},
c AS (SELECT close_half_year AS h, coalesce(industry, '-') AS i, count(*) AS n, count(*) FILTER (WHERE is_closed_won) AS w
      FROM ed LEFT JOIN companies USING (company_id) WHERE is_closed AND close_date IS NOT NULL GROUP BY 1, 2),
h AS (SELECT h, sum(n) AS total, lag(h) OVER (ORDER BY h) AS ph, lag(sum(n)) OVER (ORDER BY h) AS ptotal FROM c GROUP BY h),
g AS (SELECT DISTINCT h.h, ph, total, ptotal, c.i FROM h JOIN c ON c.h IN (h.h, ph) WHERE ph IS NOT NULL),
b AS (SELECT g.h, g.i, coalesce(x.n, 0) AS n, coalesce(x.w, 0) AS w, coalesce(x.n, 0) / total AS s1,
        coalesce(y.n, 0) / ptotal AS s0, coalesce(x.w / x.n, y.w / y.n) AS r1, coalesce(y.w / y.n, x.w / x.n) AS r0
      FROM g LEFT JOIN c x ON x.h = g.h AND x.i = g.i LEFT JOIN c y ON y.h = ph AND y.i = g.i)
SELECT h AS close_half_year, nullif(i, '-') AS industry, n AS closed_deals, w AS won_deals,
  100 * (s1 - s0) * (r1 + r0) / 2 AS mix_effect, 100 * (r1 - r0) * (s1 + s0) / 2 AS rate_effect FROM b"""

CUSTOMER_REVENUE_COHORTS_SQL = f"""WITH {SD},
w AS (SELECT company_id, year(close_date) * 2 + CAST(month(close_date) > 6 AS INT) AS h, amount FROM sd
      WHERE is_closed_won AND close_date IS NOT NULL AND company_id IN (SELECT company_id FROM companies)),
f AS (SELECT company_id, min(h) AS c FROM w GROUP BY 1),
g AS (SELECT c, count(*) AS customers, unnest(generate_series(c, (SELECT max(h) FROM w))) AS h FROM f GROUP BY c),
r AS (SELECT g.c, g.h, any_value(customers) AS customers, count(DISTINCT q.company_id) AS buying,
        coalesce(sum(amount), 0) AS revenue
      FROM g LEFT JOIN (SELECT * FROM w JOIN f USING (company_id)) q ON q.c = g.c AND q.h = g.h GROUP BY 1, 2),
b AS (SELECT *, first_value(revenue) OVER (PARTITION BY c ORDER BY h) AS base FROM r)
SELECT CAST(c // 2 AS VARCHAR) || '-H' || CAST(c % 2 + 1 AS VARCHAR) AS cohort_half_year, h - c AS half_years_later,
  customers, buying AS buying_customers, CAST(revenue AS DOUBLE) AS won_revenue,
  {_pct('revenue', 'base', 1)} AS revenue_pct FROM b"""

CRM_LINK_REPAIR_SQL = r"""WITH
d AS (SELECT DISTINCT deal_id, lower(trim(regexp_extract(deal_name, '(?s)^(.*) - ', 1))) AS k FROM deals
      WHERE hubspot_company_id IS NULL OR hubspot_company_id NOT IN (SELECT company_id FROM companies)),
c AS (SELECT contact_id, lower(trim(regexp_extract(email, '(?s)@([^@]*)$', 1))) AS k FROM contacts
      WHERE hubspot_company_id IS NULL OR hubspot_company_id NOT IN (SELECT company_id FROM companies)),
n AS (SELECT company_id, lower(trim(company_name)) AS k FROM companies),
w AS (SELECT company_id, regexp_replace(lower(trim(domain)), '^www\.', '') AS k FROM companies)
SELECT 'deal' AS record_type, CAST(deal_id AS VARCHAR) AS record_id, count(company_id) AS candidates,
  CASE WHEN count(company_id) = 1 THEN min(company_id) END AS company_id
FROM d LEFT JOIN n ON d.k = n.k AND d.k <> '' GROUP BY deal_id
UNION ALL
SELECT 'contact', contact_id, count(company_id), CASE WHEN count(company_id) = 1 THEN min(company_id) END
FROM c LEFT JOIN w ON c.k = w.k AND c.k <> '' GROUP BY contact_id"""

_USER_TIMES = f"""t AS (SELECT * FROM (SELECT user_id, event_name, {sql_time('event_timestamp')} AS t_at FROM backend_events)
  WHERE user_id IS NOT NULL AND t_at IS NOT NULL)"""

USER_GROWTH_ACCOUNTING_SQL = f"""WITH {_USER_TIMES},
u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', t_at) AS DATE) AS month FROM t
      WHERE t_at < date_trunc('month', current_date)),
a AS (SELECT *, lag(month) OVER (PARTITION BY user_id ORDER BY month) AS prev,
        lead(month) OVER (PARTITION BY user_id ORDER BY month) AS next FROM u),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM u), (SELECT max(month) FROM u), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT m.month, count(user_id) AS active_users, count(*) FILTER (WHERE user_id IS NOT NULL AND prev IS NULL) AS new_users,
  count(*) FILTER (WHERE prev = m.month - INTERVAL 1 MONTH) AS retained_users,
  count(*) FILTER (WHERE prev < m.month - INTERVAL 1 MONTH) AS returned_users,
  (SELECT count(*) FROM a x WHERE x.month = m.month - INTERVAL 1 MONTH AND x.next IS DISTINCT FROM m.month) AS lost_users
FROM m LEFT JOIN a ON a.month = m.month GROUP BY m.month"""

EARLY_ACTION_RETENTION_SQL = f"""WITH {_USER_TIMES},
f AS (SELECT user_id, min(t_at) AS start FROM t GROUP BY 1 HAVING min(t_at) < date_trunc('month', current_date)),
r AS (SELECT user_id, start, bool_or(date_trunc('month', t_at) = date_trunc('month', start) + INTERVAL 1 MONTH) AS back
      FROM f JOIN t USING (user_id) GROUP BY 1, 2),
n AS (SELECT unnest([{ACCEPTED}]) AS event_name),
e AS (SELECT DISTINCT user_id, event_name FROM t JOIN f USING (user_id) WHERE t_at < start + INTERVAL 168 HOUR),
c AS (SELECT n.event_name, count(e.user_id) AS eu, count(*) FILTER (WHERE e.user_id IS NOT NULL AND back) AS er,
        count(*) FILTER (WHERE e.user_id IS NULL) AS ou, count(*) FILTER (WHERE e.user_id IS NULL AND back) AS o
      FROM n CROSS JOIN r LEFT JOIN e ON e.user_id = r.user_id AND e.event_name = n.event_name GROUP BY 1)
SELECT event_name, eu AS early_users, er AS early_returned, {_pct('er', 'eu', 2)} AS early_rate,
  ou AS other_users, o AS other_returned, {_pct('o', 'ou', 2)} AS other_rate FROM c"""

SEARCH_TERM_GAPS_SQL = rf"""WITH
p AS (SELECT event_id, user_id, CASE WHEN json_valid(properties) THEN CAST(properties AS JSON) END AS p
      FROM backend_events WHERE event_name = 'SearchExecuted'),
s AS (SELECT event_id, user_id, CAST(json_extract(p, '$.results') AS DOUBLE) = 0 AS empty,
        unnest(list_distinct(string_split_regex(lower(json_extract_string(p, '$.query')), '\s+'))) AS term
      FROM p WHERE json_type(p, '$.query') = 'VARCHAR' AND json_type(p, '$.results') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
c AS (SELECT term, count(DISTINCT event_id) AS searches, count(DISTINCT user_id) AS users,
        count(DISTINCT event_id) FILTER (WHERE empty) AS empty_searches FROM s WHERE term <> '' GROUP BY 1)
SELECT *, {_pct('empty_searches', 'searches', 1)} AS empty_pct FROM c"""

STAGE_FORECAST_BACKTEST_SQL = f"""WITH {SD},
k AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS made FROM ed
      WHERE created_at IS NOT NULL AND (outcome = 'open' OR close_date IS NOT NULL)),
m AS (SELECT CAST(unnest(generate_series((SELECT min(made) FROM k), (SELECT max(greatest(made, close_month)) FROM k),
        INTERVAL 1 MONTH)) AS DATE) AS month),
p AS (SELECT month, {_STAGE_BY_MONTH} AS stage, count(*) AS open_deals, CAST(sum(amount) AS DOUBLE) AS pipeline_amount,
        CAST(coalesce(sum(amount) FILTER (WHERE outcome = 'won'), 0) AS DOUBLE) AS won_revenue,
        CAST(coalesce(sum(amount) FILTER (WHERE outcome = 'open'), 0) AS DOUBLE) AS still_open_amount
      FROM m JOIN k ON made <= month AND (outcome = 'open' OR close_month > month) GROUP BY 1, 2),
e AS (SELECT outcome, close_month, 'Unknown' AS stage, close_month AS entered FROM k
      {" ".join(f"UNION ALL SELECT outcome, close_month, '{label}', date_trunc('month', e_{s}) FROM k" for label, s in STAGE_COLS)}),
r AS (SELECT p.month, p.stage, count(*) FILTER (WHERE outcome = 'won') / count(*) AS win_rate
      FROM p JOIN e ON e.stage = p.stage AND e.outcome <> 'open' AND e.close_month <= p.month AND e.entered <= p.month GROUP BY 1, 2)
SELECT month, stage, open_deals, pipeline_amount, win_rate, pipeline_amount * win_rate AS expected_revenue, won_revenue,
  still_open_amount FROM p LEFT JOIN r USING (month, stage)"""

WIN_RATE_BREAKS_SQL = f"""WITH {SD},
d AS (SELECT close_month, industry, CAST(outcome = 'won' AS INT) AS won FROM ed LEFT JOIN companies USING (company_id)
      WHERE is_closed AND close_date IS NOT NULL),
g AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS industry, close_month, won FROM d
      UNION ALL SELECT 'industry', industry, close_month, won FROM d),
b AS (SELECT DISTINCT scope, industry, close_month AS b FROM g),
c AS (SELECT b.scope, b.industry, b, count(*) FILTER (WHERE close_month < b) AS n0, coalesce(sum(won) FILTER (WHERE close_month < b), 0) AS w0,
        count(*) FILTER (WHERE close_month >= b) AS n1, coalesce(sum(won) FILTER (WHERE close_month >= b), 0) AS w1
      FROM b JOIN g ON g.scope = b.scope AND g.industry IS NOT DISTINCT FROM b.industry GROUP BY ALL),
e AS (SELECT *, {" + ".join(f"CASE WHEN {k} > 0 THEN {sign} * {k} * ln({k} / {n}) ELSE 0 END" for k, n, sign in (
    ("w0", "n0", 1), ("(n0 - w0)", "n0", 1), ("w1", "n1", 1), ("(n1 - w1)", "n1", 1),
    ("(w0 + w1)", "(n0 + n1)", -1), ("(n0 + n1 - w0 - w1)", "(n0 + n1)", -1)))} AS evidence FROM c WHERE n0 > 0),
t AS (SELECT *, max(evidence) OVER (PARTITION BY scope, industry) AS best FROM e)
SELECT scope, industry, b AS break_month, n0 AS deals_before, CAST(w0 AS BIGINT) AS won_before, n1 AS deals_after,
  CAST(w1 AS BIGINT) AS won_after, round(evidence, 6) AS evidence
FROM t WHERE evidence >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY scope, industry ORDER BY b) = 1"""

CONTACTS_JOINING_BY_STAGE_SQL = f"""WITH {SD},
d AS (SELECT * FROM ed WHERE outcome <> 'open' AND company_id IS NOT NULL AND created_at IS NOT NULL AND close_date IS NOT NULL),
j AS (SELECT DISTINCT deal_id, {"CASE " + " ".join(f"WHEN e_{s} <= joined THEN {i}" for i, (_, s) in reversed(list(enumerate(STAGE_COLS, 1)))) + " END"} AS stage_order
      FROM d JOIN (SELECT hubspot_company_id AS company_id, {sql_time("create_date")} AS joined FROM contacts) USING (company_id)
      WHERE joined BETWEEN created_at AND close_date),
s AS ({" UNION ALL ".join(f"SELECT '{label}' AS stage_name, {i} AS stage_order, deal_id, outcome FROM d WHERE e_{s} IS NOT NULL" for i, (label, s) in enumerate(STAGE_COLS, 1))}),
n AS (SELECT * FROM (VALUES {", ".join(f"('{label}', {i})" for i, (label, _) in enumerate(STAGE_COLS, 1))}) v(stage_name, stage_order)),
c AS (SELECT s.stage_order, count(j.deal_id) AS jd, count(j.deal_id) FILTER (WHERE outcome = 'won') AS jw,
        count(*) - count(j.deal_id) AS od, count(*) FILTER (WHERE outcome = 'won' AND j.deal_id IS NULL) AS ow
      FROM s LEFT JOIN j USING (deal_id, stage_order) GROUP BY 1),
f AS (SELECT stage_name, stage_order, coalesce(jd, 0) AS jd, coalesce(jw, 0) AS jw, coalesce(od, 0) AS od, coalesce(ow, 0) AS ow
      FROM n LEFT JOIN c USING (stage_order))
SELECT stage_name, stage_order, jd AS joined_deals, jw AS joined_won, {_pct("jw", "jd", 1)} AS joined_rate,
  od AS other_deals, ow AS other_won, {_pct("ow", "od", 1)} AS other_rate FROM f"""


def _without_one(name: str, mark: str) -> str:
    """List of a name with each of its characters replaced by ``mark``."""
    return f"[substr({name}, 1, i) || '{mark}' || substr({name}, i + 2) FOR i IN range(length({name}))]"


MISSPELT_COMPANY_NAMES_SQL = rf"""WITH
n AS (SELECT lower(regexp_replace(company_name, '^\s+|\s+$', '', 'g')) AS name, count(*) AS companies FROM companies GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, a.companies AS companies_a, b.companies AS companies_b
FROM n a JOIN n b ON a.name < b.name AND a.name <> '' AND abs(length(a.name) - length(b.name)) <= 1
WHERE list_has_any({_without_one("a.name", "|?|")}, {_without_one("b.name", "|?|")})
  OR list_contains({_without_one("a.name", "")}, b.name) OR list_contains({_without_one("b.name", "")}, a.name)
  OR list_contains([substr(a.name, 1, i) || substr(a.name, i + 2, 1) || substr(a.name, i + 1, 1) || substr(a.name, i + 3)
                    FOR i IN range(length(a.name) - 1)], b.name)"""

RETENTION_MART_UPDATES_SQL = f"""WITH
e AS (SELECT user_id, CAST(date_trunc('month', {sql_time("event_timestamp")}) AS DATE) AS m,
        CAST(date_trunc('month', received_at) AS DATE) AS r FROM backend_events),
d AS (SELECT DISTINCT r AS d FROM e),
u AS (SELECT DISTINCT d, user_id, m FROM d JOIN e ON r <= d WHERE user_id IS NOT NULL AND m IS NOT NULL),
f AS (SELECT *, min(m) OVER (PARTITION BY d, user_id) AS c FROM u),
k AS (SELECT d, c, count(DISTINCT user_id) AS s,
        {", ".join(f"count(DISTINCT user_id) FILTER (WHERE m = c + INTERVAL {n} MONTH) AS m{n}" for n in (1, 2, 3))} FROM f GROUP BY 1, 2),
v AS (SELECT d, c, {", ".join(f"coalesce({c}, 0) AS {c}" for c in ("s", "m1", "m2", "m3"))}
      FROM (SELECT * FROM d, (SELECT DISTINCT c FROM k)) LEFT JOIN k USING (d, c)),
w AS (SELECT *, lag((s, m1, m2, m3), 1, (0, 0, 0, 0)) OVER (PARTITION BY c ORDER BY d) AS before FROM v)
SELECT d AS delivery_month, c AS cohort_month, s AS starting_users, m1 AS m1_returning, m2 AS m2_returning, m3 AS m3_returning
FROM w WHERE (s, m1, m2, m3) <> before"""

REFERENCE_SQL: dict[str, str] = {
    "retention_mart_updates": RETENTION_MART_UPDATES_SQL,
}
