"""Site settings the scheduled jobs use when no argument overrides them."""

import datetime as dt

# Run date of the reports: the cutoff is this date minus the inactivity period.
AS_OF = dt.date(2026, 10, 1)
# Inactivity period in calendar months.
MONTHS = 3
# Rows per report page.
PAGE_SIZE = 20
# Public address of the site, used in reminder links, and its mail domain.
BASE_URL = "https://social.example"
DOMAIN = "social.example"
# Template language used when a recipient's language has no template.
DEFAULT_LANGUAGE = "en"
# Extract time of the notice export: later timestamps come from skewed clocks.
EXTRACT_TIME = dt.datetime(2027, 1, 1)
# A notice stored more than this long after it was written arrived late.
LATE_AFTER_SECONDS = 86_400
# Days after a reminder in which a new notice counts as a response.
RESPONSE_DAYS = 30
# Account that sends campaign reminders (the site's moderator).
CAMPAIGN_SENDER = 1
# Mails that one mail domain gets on a day at most.
DAILY_LIMIT = 100
