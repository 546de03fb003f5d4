"""Reference SQL (DuckDB dialect) for the report jobs, with their default parameters.

Each statement states its result directly from the input tables, joined
and grouped the plain way, as an independent check of the Spark jobs.
Views ``profiles``, ``accounts`` and ``notices`` name the input tables.
"""

# Local accounts with their latest activity, and the default cutoff
# (2026-10-01 minus 3 months, day clamped to the month's end).
LOCAL_ACTIVITY = """
WITH local_ids AS (
  SELECT id FROM profiles WHERE id IN (SELECT id FROM accounts)
), latest AS (
  SELECT profile_id, max(created) AS latest_activity FROM notices GROUP BY profile_id
), base AS (
  SELECT l.id, la.latest_activity
  FROM local_ids l LEFT JOIN latest la ON la.profile_id = l.id
), params AS (
  SELECT CAST(DATE '2026-10-01' - INTERVAL 3 MONTH AS TIMESTAMP) AS cutoff
), inactive AS (
  SELECT b.* FROM base b, params
  WHERE b.latest_activity IS NULL OR b.latest_activity < params.cutoff
)
"""

LATEST_ACTIVITY_SQL = """
SELECT profile_id, max(created) AS latest_activity FROM notices GROUP BY profile_id
"""

LOCAL_PROFILE_ACTIVITY_SQL = LOCAL_ACTIVITY + """
SELECT b.id, p.nickname, p.display_name, b.latest_activity
FROM base b JOIN profiles p ON p.id = b.id
"""

LAPSED_ACCOUNTS_SQL = LOCAL_ACTIVITY + """
SELECT id, latest_activity FROM inactive WHERE latest_activity IS NOT NULL
"""

NEVER_ACTIVE_ACCOUNTS_SQL = LOCAL_ACTIVITY + """
SELECT b.id, p.nickname FROM base b JOIN profiles p ON p.id = b.id
WHERE b.latest_activity IS NULL
"""

REACHABLE_INACTIVE_ACCOUNTS_SQL = LOCAL_ACTIVITY + """
SELECT i.id, a.email, a.language, i.latest_activity
FROM inactive i JOIN accounts a ON a.id = i.id
WHERE a.email IS NOT NULL AND a.email NOT IN ('', '0')
"""

UNREACHABLE_INACTIVE_ACCOUNTS_SQL = LOCAL_ACTIVITY + """
SELECT i.id, a.email, i.latest_activity
FROM inactive i JOIN accounts a ON a.id = i.id
WHERE a.email IS NULL OR a.email IN ('', '0')
"""

INACTIVITY_REPORT_SQL = LOCAL_ACTIVITY + """
SELECT row_number() OVER (ORDER BY i.latest_activity ASC NULLS FIRST, i.id) AS position,
       i.id, p.nickname, p.display_name, i.latest_activity, a.email, a.language,
       coalesce(strftime(i.latest_activity, '%Y-%m-%d %H:%M:%S'), 'NEVER') AS activity_label,
       CASE WHEN a.email IS NOT NULL AND a.email NOT IN ('', '0') THEN 'remind' ELSE 'no_email' END
         AS contact_action,
       false AS can_delete
FROM inactive i JOIN profiles p ON p.id = i.id JOIN accounts a ON a.id = i.id
"""

INACTIVITY_REPORT_PAGE_SQL = """
SELECT position, id, nickname, display_name, email, latest_activity, activity_label
FROM (""" + INACTIVITY_REPORT_SQL + """) WHERE position BETWEEN 1 AND 20
"""

REPORT_PAGE_INFO_SQL = LOCAL_ACTIVITY + """
SELECT 1 AS page, 20 AS size,
       greatest(0, least(20, count(*))) AS n_rows,
       false AS has_prev, count(*) > 20 AS has_next,
       greatest(0, least(20, count(*))) = 0 AS is_empty
FROM inactive
"""

REPORT_PAGE_INDEX_SQL = LOCAL_ACTIVITY + """
SELECT id, position, CAST((position - 1) // 20 + 1 AS INTEGER) AS page
FROM (SELECT id, row_number() OVER (ORDER BY latest_activity ASC NULLS FIRST, id) AS position
      FROM inactive)
"""

INACTIVE_COUNTS_BY_LANGUAGE_SQL = LOCAL_ACTIVITY + """
SELECT a.language, count(*) AS inactive,
       count(*) FILTER (WHERE a.email IS NOT NULL AND a.email NOT IN ('', '0')) AS reachable,
       count(*) FILTER (WHERE i.latest_activity IS NULL) AS never_active
FROM inactive i JOIN accounts a ON a.id = i.id
GROUP BY a.language
"""

INACTIVE_EMAIL_DOMAINS_SQL = LOCAL_ACTIVITY + """
SELECT CASE WHEN contains(a.email, '@')
            THEN lower(regexp_replace(split_part(a.email, '@', -1), '^\\s+|\\s+$', '', 'g')) END
         AS domain,
       count(*) AS accounts
FROM inactive i JOIN accounts a ON a.id = i.id
WHERE a.email IS NOT NULL AND a.email NOT IN ('', '0')
GROUP BY 1
"""

LATEST_ACTIVITY_HISTOGRAM_SQL = LOCAL_ACTIVITY + """
SELECT CAST(date_trunc('month', latest_activity) AS DATE) AS month, count(*) AS accounts
FROM base GROUP BY 1
"""

NEVER_ACTIVE_BY_SIGNUP_YEAR_SQL = LOCAL_ACTIVITY + """
SELECT CAST(year(a.created) AS INTEGER) AS signup_year,
       count(*) FILTER (WHERE b.latest_activity IS NULL) AS accounts,
       count(*) AS local_accounts
FROM base b JOIN accounts a ON a.id = b.id
GROUP BY 1 HAVING count(*) FILTER (WHERE b.latest_activity IS NULL) > 0
"""

INACTIVITY_PERIOD_SWEEP_SQL = LOCAL_ACTIVITY + """
SELECT CAST(m AS INTEGER) AS months,
       CAST(DATE '2026-10-01' - to_months(CAST(m AS INTEGER)) AS TIMESTAMP) AS cutoff,
       count(*) FILTER (WHERE b.latest_activity IS NULL
                        OR b.latest_activity < CAST(DATE '2026-10-01' - to_months(CAST(m AS INTEGER)) AS TIMESTAMP))
         AS inactive,
       count(*) FILTER (WHERE b.latest_activity < CAST(DATE '2026-10-01' - to_months(CAST(m AS INTEGER)) AS TIMESTAMP))
         AS lapsed,
       count(*) FILTER (WHERE b.latest_activity IS NULL) AS never_active
FROM range(0, 25) r(m), base b
GROUP BY m
"""

PERIOD_FOR_ROW_BUDGET_SQL = LOCAL_ACTIVITY + """
, counts AS (
  SELECT m, count(*) FILTER (WHERE b.latest_activity IS NULL
              OR b.latest_activity < CAST(DATE '2026-10-01' - to_months(CAST(m AS INTEGER)) AS TIMESTAMP)) AS n
  FROM range(0, 241) r(m), base b GROUP BY m
), budget AS (SELECT count(*) // 10 AS b FROM base)
SELECT CAST(min(m) AS INTEGER) AS months, CAST(arg_min(n, m) AS BIGINT) AS inactive
FROM counts, budget WHERE n <= budget.b
"""

DORMANCY_TRANSITIONS_SQL = """
WITH local_ids AS (
  SELECT id FROM profiles WHERE id IN (SELECT id FROM accounts)
), known AS (
  SELECT l.id,
         max(n.created) FILTER (WHERE n.created < TIMESTAMP '2026-04-01') AS at_before,
         max(n.created) FILTER (WHERE n.created < TIMESTAMP '2026-10-01') AS at_after
  FROM local_ids l LEFT JOIN notices n ON n.profile_id = l.id
  GROUP BY l.id
), states AS (
  SELECT id, at_after,
         coalesce(at_before < TIMESTAMP '2026-01-01', true) AS was_inactive,
         coalesce(at_after < TIMESTAMP '2026-07-01', true) AS now_inactive
  FROM known
)
SELECT id, CASE WHEN now_inactive THEN 'lapsed' ELSE 'reactivated' END AS change,
       at_after AS latest_after
FROM states WHERE was_inactive <> now_inactive
"""

MONTHLY_INACTIVE_TREND_SQL = """
WITH local_ids AS (
  SELECT a.id, a.created FROM accounts a WHERE a.id IN (SELECT id FROM profiles)
), months AS (
  SELECT CAST(t AS DATE) AS month, CAST(t AS TIMESTAMP) AS ts
  FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(t)
), known AS (
  SELECT m.month, m.ts, l.id,
         (SELECT max(n.created) FROM notices n
          WHERE n.profile_id = l.id AND n.created < m.ts) AS latest
  FROM months m JOIN local_ids l ON l.created < m.ts
)
SELECT m.month, count(k.id) AS accounts,
       count(k.id) FILTER (WHERE k.latest IS NULL OR k.latest < m.ts - INTERVAL 3 MONTH) AS inactive
FROM months m LEFT JOIN known k ON k.month = m.month
GROUP BY m.month
"""

SQL = {
    "latest_activity": LATEST_ACTIVITY_SQL,
    "local_profile_activity": LOCAL_PROFILE_ACTIVITY_SQL,
    "lapsed_accounts": LAPSED_ACCOUNTS_SQL,
    "never_active_accounts": NEVER_ACTIVE_ACCOUNTS_SQL,
    "reachable_inactive_accounts": REACHABLE_INACTIVE_ACCOUNTS_SQL,
    "unreachable_inactive_accounts": UNREACHABLE_INACTIVE_ACCOUNTS_SQL,
    "inactivity_report": INACTIVITY_REPORT_SQL,
    "inactivity_report_page": INACTIVITY_REPORT_PAGE_SQL,
    "report_page_info": REPORT_PAGE_INFO_SQL,
    "report_page_index": REPORT_PAGE_INDEX_SQL,
    "inactive_counts_by_language": INACTIVE_COUNTS_BY_LANGUAGE_SQL,
    "inactive_email_domains": INACTIVE_EMAIL_DOMAINS_SQL,
    "latest_activity_histogram": LATEST_ACTIVITY_HISTOGRAM_SQL,
    "never_active_by_signup_year": NEVER_ACTIVE_BY_SIGNUP_YEAR_SQL,
    "inactivity_period_sweep": INACTIVITY_PERIOD_SWEEP_SQL,
    "period_for_row_budget": PERIOD_FOR_ROW_BUDGET_SQL,
    "dormancy_transitions": DORMANCY_TRANSITIONS_SQL,
    "monthly_inactive_trend": MONTHLY_INACTIVE_TREND_SQL,
}
