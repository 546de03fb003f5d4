"""Reference SQL (DuckDB dialect) for the data-quality jobs, with their default parameters."""

PROFILES_WITHOUT_ACCOUNT_SQL = """
SELECT id, nickname, display_name FROM profiles WHERE id NOT IN (SELECT id FROM accounts)
"""

ACCOUNTS_WITHOUT_PROFILE_SQL = """
SELECT id, nickname, email FROM accounts WHERE id NOT IN (SELECT id FROM profiles)
"""

DUPLICATE_NOTICES_SQL = """
SELECT notice_id, count(*) AS copies FROM notices GROUP BY notice_id HAVING count(*) >= 2
"""

ORPHAN_NOTICES_SQL = """
SELECT profile_id, count(DISTINCT notice_id) AS notices, max(created) AS latest_created
FROM notices WHERE profile_id NOT IN (SELECT id FROM profiles) GROUP BY profile_id
"""

# Whole days and seconds are floors of the exact difference in microseconds.
FUTURE_DATED_NOTICES_SQL = """
SELECT DISTINCT notice_id, profile_id, created,
       (epoch_us(created) - epoch_us(TIMESTAMP '2027-01-01 00:00:00')) // 86400000000 AS ahead_days
FROM notices WHERE created > TIMESTAMP '2027-01-01 00:00:00'
"""

LATE_ARRIVING_NOTICES_SQL = """
SELECT DISTINCT notice_id, profile_id, created, modified,
       (epoch_us(modified) - epoch_us(created)) // 1000000 AS lag_seconds
FROM notices WHERE created IS NOT NULL AND modified > created + INTERVAL 86400 SECOND
"""

PROFILE_ACTIVITY_SUMMARY_SQL = """
SELECT profile_id, count(DISTINCT notice_id) AS notices, min(created) AS first_activity,
       max(created) AS latest_activity, count(DISTINCT CAST(created AS DATE)) AS active_days
FROM notices GROUP BY profile_id
"""

INGEST_NOTICES_SQL = """
SELECT DISTINCT notice_id, profile_id, created, modified, content, source FROM notices
"""

SQL = {
    "profiles_without_account": PROFILES_WITHOUT_ACCOUNT_SQL,
    "accounts_without_profile": ACCOUNTS_WITHOUT_PROFILE_SQL,
    "duplicate_notices": DUPLICATE_NOTICES_SQL,
    "orphan_notices": ORPHAN_NOTICES_SQL,
    "future_dated_notices": FUTURE_DATED_NOTICES_SQL,
    "late_arriving_notices": LATE_ARRIVING_NOTICES_SQL,
    "profile_activity_summary": PROFILE_ACTIVITY_SUMMARY_SQL,
    "ingest_notices": INGEST_NOTICES_SQL,
}
