"""Reference SQL (DuckDB dialect) for the jobs about accounts over the years, the send plan and alerts."""

from lullwatch.plans.report_sql import LOCAL_ACTIVITY

ACCOUNT_SURVIVAL_SQL = """
WITH local AS (
  SELECT a.id, a.created, (SELECT max(n.created) FROM notices n WHERE n.profile_id = a.id) AS latest
  FROM accounts a WHERE a.id IN (SELECT id FROM profiles) AND a.created < TIMESTAMP '2026-07-01'
), followed AS (
  SELECT year(created) AS signup_year, latest IS NULL OR latest < TIMESTAMP '2026-07-01' AS gone,
         CASE WHEN latest >= TIMESTAMP '2026-07-01' THEN TIMESTAMP '2026-07-01'
              ELSE greatest(created, coalesce(latest, created)) END AS until, created
  FROM local
), lives AS (
  SELECT signup_year, gone, CAST(floor((epoch_us(until) - epoch_us(created)) / 86400000000) AS BIGINT) AS days FROM followed
), ends AS (
  SELECT signup_year, days, (SELECT count(*) FROM lives o WHERE o.signup_year = l.signup_year AND o.days >= l.days) AS at_risk,
         count(*) AS ended
  FROM lives l WHERE gone GROUP BY signup_year, days
)
SELECT CAST(signup_year AS INTEGER) AS signup_year, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY signup_year ORDER BY days) AS survival
FROM ends
"""

INACTIVE_ACCOUNT_BACKUPS_SQL = LOCAL_ACTIVITY + """
SELECT i.id, (SELECT p FROM profiles p WHERE p.id = i.id) AS profile, (SELECT a FROM accounts a WHERE a.id = i.id) AS account,
       coalesce((SELECT list(n ORDER BY n.notice_id) FROM (SELECT DISTINCT * FROM notices) n WHERE n.profile_id = i.id), []) AS notices
FROM inactive i
"""

REMINDER_SEND_PLAN_SQL = LOCAL_ACTIVITY + r"""
, mails AS (
  SELECT i.id, a.email, i.latest_activity,
         CASE WHEN contains(a.email, '@') THEN lower(regexp_replace(regexp_extract(a.email, '@([^@]*)$', 1), '^\s+|\s+$', '', 'g')) END AS domain
  FROM inactive i JOIN accounts a ON a.id = i.id WHERE a.email IS NOT NULL AND a.email NOT IN ('', '0')
)
SELECT id AS recipient_id, email, domain,
       DATE '2026-10-01' + CAST((row_number() OVER (PARTITION BY domain ORDER BY latest_activity NULLS FIRST, id) - 1) // 100 AS INTEGER) AS send_on
FROM mails
"""

INACTIVITY_ALERT_STREAM_SQL = """
WITH days AS (
  SELECT CAST(t AS DATE) AS day FROM generate_series(DATE '2009-01-01', DATE '2026-10-01', INTERVAL 1 DAY) g(t)
), stored AS (
  SELECT profile_id AS id, CAST(modified AS DATE) + 1 AS day, max(created) AS created
  FROM notices WHERE created IS NOT NULL GROUP BY ALL
), known AS (
  SELECT a.id, d.day, max(s.created) OVER (PARTITION BY a.id ORDER BY d.day) AS latest
  FROM accounts a CROSS JOIN days d LEFT JOIN stored s ON s.id = a.id AND s.day = d.day WHERE a.id IN (SELECT id FROM profiles)
), states AS (
  SELECT *, latest IS NULL OR latest < CAST(day - INTERVAL 3 MONTH AS TIMESTAMP) AS inactive FROM known
)
SELECT id, day AS alert_on, latest AS latest_activity FROM states
QUALIFY inactive AND NOT lag(inactive, 1, true) OVER (PARTITION BY id ORDER BY day)
"""

SQL = {
    "account_survival": ACCOUNT_SURVIVAL_SQL,
    "inactive_account_backups": INACTIVE_ACCOUNT_BACKUPS_SQL,
    "inactivity_alert_stream": INACTIVITY_ALERT_STREAM_SQL,
}
