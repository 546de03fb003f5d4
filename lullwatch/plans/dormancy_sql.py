"""Reference SQL (DuckDB dialect) for the dormancy jobs, stored pages and the stored campaign."""

from lullwatch.plans.reminders_sql import INACTIVE_REMINDER_CAMPAIGN_SQL
from lullwatch.plans.report_sql import INACTIVITY_REPORT_SQL, LOCAL_ACTIVITY

DORMANCY_SPELLS_SQL = """
WITH times AS (
  SELECT DISTINCT n.profile_id AS id, n.created AS a FROM notices n
  WHERE n.created IS NOT NULL AND n.profile_id IN (SELECT id FROM profiles)
    AND n.profile_id IN (SELECT id FROM accounts)
), pairs AS (
  SELECT id, a, lead(a) OVER (PARTITION BY id ORDER BY a) AS b FROM times
), silences AS (
  SELECT *, coalesce(b, TIMESTAMP '2026-10-01') AS until FROM pairs
  WHERE a < CAST(CAST(coalesce(b, TIMESTAMP '2026-10-01') AS DATE) - INTERVAL 3 MONTH AS TIMESTAMP)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY a) AS spell, a AS quiet_since, b AS returned_at,
       CAST(floor((epoch_us(until) - epoch_us(a)) / 86400000000) AS BIGINT) AS silent_days
FROM silences
"""

SILENT_ACCOUNTS_SQL = """
WITH spells AS (
  SELECT date_trunc('second', quiet_since) AS a, date_trunc('second', returned_at) AS b
  FROM (""" + DORMANCY_SPELLS_SQL + """)
), moments AS (
  SELECT a AS since FROM spells UNION SELECT b FROM spells WHERE b IS NOT NULL
), counted AS (
  SELECT since, (SELECT count(*) FROM spells WHERE a <= since AND (b IS NULL OR b > since)) AS silent_accounts
  FROM moments
), compared AS (
  SELECT since, silent_accounts - lag(silent_accounts, 1, 0) OVER (ORDER BY since) AS change, silent_accounts
  FROM counted
)
SELECT * FROM compared WHERE change <> 0
"""

REMINDER_EFFECT_SQL = """
WITH weeks AS (
  SELECT CAST(t AS TIMESTAMP) AS t
  FROM generate_series(TIMESTAMP '2025-01-06', TIMESTAMP '2026-11-23', INTERVAL 7 DAY) g(t)
), silent AS (
  SELECT w.t, a.id, a.nickname FROM weeks w, accounts a
  WHERE a.id IN (SELECT id FROM profiles) AND a.created < w.t
    AND a.email IS NOT NULL AND a.email NOT IN ('', '0')
    AND NOT EXISTS (SELECT 1 FROM notices n WHERE n.profile_id = a.id
                    AND n.created >= w.t - INTERVAL 3 MONTH AND n.created < w.t)
), marked AS (
  SELECT s.*,
    EXISTS (SELECT 1 FROM reminder_requests r JOIN accounts x ON x.id = r.sender_id
            WHERE r.target_nickname = s.nickname AND r.sender_id <> s.id
              AND r.requested_at >= s.t AND r.requested_at < s.t + INTERVAL 7 DAY) AS reminded,
    EXISTS (SELECT 1 FROM notices n WHERE n.profile_id = s.id
            AND n.created >= s.t + INTERVAL 7 DAY AND n.created < s.t + INTERVAL 37 DAY) AS back
  FROM silent s
)
SELECT CAST(t AS DATE) AS week, reminded, count(*) AS accounts, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE back) / count(*) AS return_rate
FROM marked GROUP BY t, reminded
"""

PURGE_UNRESPONSIVE_ACCOUNTS_SQL = LOCAL_ACTIVITY + """
SELECT i.id, a.nickname, i.latest_activity, max(r.requested_at) AS reminded_at,
       (SELECT count(DISTINCT n.notice_id) FROM notices n WHERE n.profile_id = i.id) AS notices_deleted
FROM inactive i JOIN accounts a ON a.id = i.id
JOIN reminder_requests r ON r.target_nickname = a.nickname AND r.sender_id <> a.id
WHERE r.sender_id IN (SELECT id FROM accounts) AND a.email IS NOT NULL AND a.email NOT IN ('', '0')
  AND r.requested_at <= TIMESTAMP '2026-10-01' - INTERVAL 30 DAY
  AND (i.latest_activity IS NULL OR r.requested_at > i.latest_activity)
GROUP BY i.id, a.nickname, i.latest_activity
"""

REPORT_PAGES_WRITTEN_SQL = """
SELECT CAST((position - 1) // 20 + 1 AS INTEGER) AS page, position, id, nickname, display_name, email,
       latest_activity, activity_label
FROM (""" + INACTIVITY_REPORT_SQL + """)
"""

INACTIVE_REMINDER_CAMPAIGN_OUTBOX_SQL = """
SELECT DATE '2026-10-01' AS run_date, CAST(1 AS BIGINT) AS sender_id, m.*,
       MAP {'type': 'nudge', 'target': (SELECT nickname FROM accounts WHERE id = m.recipient_id),
            'source': (SELECT nickname FROM accounts WHERE id = 1), 'domain': 'social.example'} AS headers
FROM (""" + INACTIVE_REMINDER_CAMPAIGN_SQL + """) m
"""

SQL = {
    "report_pages_written": REPORT_PAGES_WRITTEN_SQL,
    "inactive_reminder_campaign_outbox": INACTIVE_REMINDER_CAMPAIGN_OUTBOX_SQL,
}
