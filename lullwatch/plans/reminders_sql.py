"""Reference SQL (DuckDB dialect) for the reminder jobs, with their default parameters.

Views ``profiles``, ``accounts``, ``notices``, ``reminder_requests`` and
``mail_templates`` name the input tables. Templates are filled with
``replace``: ``%%`` is set aside first so that it stays a literal ``%``.
"""

# One row per request with its recipient and status, guards in order.
STATUSED = """
WITH req AS (
  SELECT DISTINCT request_id, sender_id, target_nickname, requested_at FROM reminder_requests
), statused AS (
  SELECT r.*, s.nickname AS sender_nickname, t.id AS recipient_id, t.email AS recipient_email,
         t.language AS recipient_language, t.nickname AS recipient_nickname,
         CASE WHEN s.id IS NULL THEN 'unknown_sender'
              WHEN t.id IS NULL THEN 'unknown_recipient'
              WHEN t.email IS NULL OR t.email IN ('', '0') THEN 'no_email'
              WHEN r.sender_id = t.id THEN 'self'
              ELSE 'queued' END AS status
  FROM req r
  LEFT JOIN accounts s ON s.id = r.sender_id
  LEFT JOIN accounts t ON t.nickname = r.target_nickname
), queued AS (
  SELECT * FROM statused WHERE status = 'queued'
)
"""


def fill(template: str, *args: str) -> str:
    """SQL text that fills %1$s.. placeholders of ``template`` with ``args``."""
    out = f"replace({template}, '%%', chr(0))"
    for i, a in enumerate(args, 1):
        out = f"replace({out}, '%{i}$s', coalesce({a}, ''))"
    return f"replace({out}, chr(0), '%')"


COMPOSED = STATUSED + """
, localized AS (
  SELECT q.*, coalesce(m.language, 'en') AS template_language
  FROM queued q LEFT JOIN mail_templates m ON m.language = q.recipient_language
), composed AS (
  SELECT l.*, m.subject_template, m.body_template, m.footer,
         coalesce(nullif(p.display_name, ''), l.sender_nickname) AS sender_name,
         'https://social.example/' || l.recipient_nickname || '/all' AS link
  FROM localized l
  JOIN mail_templates m ON m.language = l.template_language
  LEFT JOIN profiles p ON p.id = l.sender_id
)
"""

REMINDER_OUTBOX_SQL = COMPOSED + f"""
SELECT request_id, sender_id, recipient_id, recipient_email AS email, template_language AS language,
       {fill('subject_template', 'sender_nickname')} AS subject,
       {fill('body_template', 'sender_name', 'sender_nickname', 'link')} || coalesce(footer, '') AS body,
       MAP {{'type': 'nudge', 'target': recipient_nickname, 'source': sender_nickname,
            'domain': 'social.example'}} AS headers
FROM composed
"""

REMINDER_REQUEST_STATUS_SQL = STATUSED + """
SELECT request_id, sender_id, target_nickname, recipient_id, status FROM statused
"""

REMINDER_STATUS_COUNTS_SQL = STATUSED + """
SELECT status, count(*) AS requests FROM statused GROUP BY status
"""

REMINDER_DAILY_VOLUME_SQL = STATUSED + """
SELECT CAST(requested_at AS DATE) AS day, status, count(*) AS requests FROM statused GROUP BY 1, 2
"""

TOP_REMINDER_SENDERS_SQL = STATUSED + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sender_id) AS INTEGER) AS rank,
       sender_id, any_value(sender_nickname) AS sender_nickname, count(*) AS queued
FROM queued GROUP BY sender_id
ORDER BY queued DESC, sender_id LIMIT 10
"""

OUTBOX_LANGUAGE_COUNTS_SQL = STATUSED + """
SELECT coalesce(m.language, 'en') AS language, count(*) AS messages,
       count(*) FILTER (WHERE q.recipient_language IS NULL
                        OR q.recipient_language <> coalesce(m.language, 'en')) AS fallback
FROM queued q LEFT JOIN mail_templates m ON m.language = q.recipient_language
GROUP BY 1
"""

SELF_REMINDER_REQUESTS_SQL = """
SELECT DISTINCT r.request_id, r.sender_id, r.target_nickname
FROM reminder_requests r JOIN accounts a ON a.nickname = r.target_nickname AND a.id = r.sender_id
"""

REPEATED_REMINDER_PAIRS_SQL = """
SELECT sender_id, target_nickname, count(DISTINCT request_id) AS requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM reminder_requests
WHERE sender_id IS NOT NULL AND target_nickname IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT request_id) >= 2
"""

REMINDERS_TO_ACTIVE_ACCOUNTS_SQL = STATUSED + """
, latest AS (
  SELECT profile_id, max(created) AS latest_activity FROM notices GROUP BY profile_id
), inactive_local AS (
  SELECT p.id FROM profiles p LEFT JOIN latest l ON l.profile_id = p.id
  WHERE p.id IN (SELECT id FROM accounts)
    AND (l.latest_activity IS NULL
         OR l.latest_activity < CAST(DATE '2026-10-01' - INTERVAL 3 MONTH AS TIMESTAMP))
)
SELECT q.request_id, q.recipient_id, l.latest_activity
FROM queued q LEFT JOIN latest l ON l.profile_id = q.recipient_id
WHERE q.recipient_id NOT IN (SELECT id FROM inactive_local)
"""

REMINDER_REACTIVATION_SQL = STATUSED + """
SELECT q.request_id, q.recipient_id, q.requested_at,
       min(n.created) AS first_post_after, min(n.created) IS NOT NULL AS reactivated
FROM queued q LEFT JOIN notices n
  ON n.profile_id = q.recipient_id AND n.created > q.requested_at
 AND n.created <= q.requested_at + INTERVAL 30 DAY
GROUP BY 1, 2, 3
"""

INACTIVE_REMINDER_CAMPAIGN_SQL = """
WITH latest AS (
  SELECT profile_id, max(created) AS latest_activity FROM notices GROUP BY profile_id
), recipients AS (
  SELECT a.id AS recipient_id, a.nickname, a.email, a.language AS recipient_language
  FROM profiles p JOIN accounts a ON a.id = p.id LEFT JOIN latest l ON l.profile_id = p.id
  WHERE (l.latest_activity IS NULL
         OR l.latest_activity < CAST(DATE '2026-10-01' - INTERVAL 3 MONTH AS TIMESTAMP))
    AND a.email IS NOT NULL AND a.email NOT IN ('', '0') AND a.id <> 1
), composed AS (
  SELECT r.*, coalesce(m0.language, 'en') AS language,
         (SELECT a.nickname FROM accounts a WHERE a.id = 1) AS sender_nickname,
         (SELECT coalesce(nullif(p.display_name, ''), a.nickname)
          FROM accounts a LEFT JOIN profiles p ON p.id = a.id WHERE a.id = 1) AS sender_name
  FROM recipients r
  LEFT JOIN mail_templates m0 ON m0.language = r.recipient_language
)
SELECT c.recipient_id, c.email, c.language,
       """ + fill("m.subject_template", "c.sender_nickname") + """ AS subject,
       """ + fill("m.body_template", "c.sender_name", "c.sender_nickname",
                  "'https://social.example/' || c.nickname || '/all'") + """ || coalesce(m.footer, '') AS body
FROM composed c JOIN mail_templates m ON m.language = c.language
"""

SQL = {
    "reminder_outbox": REMINDER_OUTBOX_SQL,
    "reminder_request_status": REMINDER_REQUEST_STATUS_SQL,
    "reminder_status_counts": REMINDER_STATUS_COUNTS_SQL,
    "reminder_daily_volume": REMINDER_DAILY_VOLUME_SQL,
    "top_reminder_senders": TOP_REMINDER_SENDERS_SQL,
    "outbox_language_counts": OUTBOX_LANGUAGE_COUNTS_SQL,
    "self_reminder_requests": SELF_REMINDER_REQUESTS_SQL,
    "repeated_reminder_pairs": REPEATED_REMINDER_PAIRS_SQL,
    "reminders_to_active_accounts": REMINDERS_TO_ACTIVE_ACCOUNTS_SQL,
    "reminder_reactivation": REMINDER_REACTIVATION_SQL,
    "inactive_reminder_campaign": INACTIVE_REMINDER_CAMPAIGN_SQL,
}
