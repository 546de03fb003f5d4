"""Reference SQL (DuckDB dialect) for the incremental, streaming and nightly jobs.

Done right, each incremental or streaming job ends where a recomputation
from all rows at once ends, so these state that recomputation.
"""

from lullwatch.plans.report_sql import LATEST_ACTIVITY_SQL, LOCAL_ACTIVITY
from lullwatch.plans.reminders_sql import STATUSED

INACTIVE_SET_SQL = LOCAL_ACTIVITY + """
SELECT id, latest_activity FROM inactive
"""

REQUEST_STATUS_SET_SQL = STATUSED + """
SELECT request_id, recipient_id, status FROM statused
"""

NIGHTLY_COUNTS_SQL = LOCAL_ACTIVITY + """
SELECT 'report' AS output, count(*) AS row_count FROM inactive
UNION ALL
SELECT 'outbox', count(*) FROM (""" + STATUSED + """ SELECT request_id FROM queued)
"""

SQL = {
    "latest_activity_upsert": LATEST_ACTIVITY_SQL,
    "latest_activity_stream": LATEST_ACTIVITY_SQL,
    "inactivity_report_upsert": INACTIVE_SET_SQL,
    "inactivity_report_stream": INACTIVE_SET_SQL,
    "request_status_stream": REQUEST_STATUS_SET_SQL,
    "nightly_dormancy_run": NIGHTLY_COUNTS_SQL,
}
