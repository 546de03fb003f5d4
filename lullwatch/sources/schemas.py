"""Declared schemas of the five input tables.

Readers bind files to these schemas, so a file whose columns are missing or
typed differently is rejected instead of being read as NULLs.
"""

from pyspark.sql import types as T

PROFILES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("nickname", T.StringType(), False),
    T.StructField("display_name", T.StringType(), True),
    T.StructField("bio", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("homepage", T.StringType(), True),
    T.StructField("created", T.TimestampNTZType(), False),
    T.StructField("modified", T.TimestampNTZType(), False),
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("nickname", T.StringType(), False),
    T.StructField("email", T.StringType(), True),
    T.StructField("language", T.StringType(), True),
    T.StructField("timezone", T.StringType(), True),
    T.StructField("created", T.TimestampNTZType(), False),
])

NOTICES = T.StructType([
    T.StructField("notice_id", T.LongType(), False),
    T.StructField("profile_id", T.LongType(), False),
    T.StructField("created", T.TimestampNTZType(), True),
    T.StructField("modified", T.TimestampNTZType(), False),
    T.StructField("content", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
])

REMINDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("sender_id", T.LongType(), True),
    T.StructField("target_nickname", T.StringType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), False),
])

MAIL_TEMPLATES = T.StructType([
    T.StructField("language", T.StringType(), False),
    T.StructField("subject_template", T.StringType(), False),
    T.StructField("body_template", T.StringType(), False),
    T.StructField("footer", T.StringType(), True),
])

BY_NAME = {
    "profiles": PROFILES,
    "accounts": ACCOUNTS,
    "notices": NOTICES,
    "reminder_requests": REMINDER_REQUESTS,
    "mail_templates": MAIL_TEMPLATES,
}
