"""Learned scoring jobs: dormancy risk of active accounts and response to reminders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch import settings
from lullwatch.functions.columns import inactivity_months
from lullwatch.operators import activity, models, reactivation, reminders
from lullwatch.plans.reminders import statused_requests, templates_for_join
from lullwatch.sources.sinks import checkpoint
from lullwatch.sources.tables import load

# Requests before this instant train the response model; later ones up to
# RESPONSE_UNTIL (whose horizon the notices still cover) measure it.
RESPONSE_SPLIT = dt.datetime(2026, 7, 1)
RESPONSE_UNTIL = dt.datetime(2026, 12, 1)


def dormancy_risk_scores(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                         months=settings.MONTHS) -> DataFrame:
    """Currently active local accounts with their learned risk of going inactive.

    Columns: ``id``, ``risk`` (probability of writing nothing in the next
    period), ``days_since_post``, ``posts90``.
    """
    profiles = load(spark, tables_dir, "profiles", ["id"])
    accounts = load(spark, tables_dir, "accounts", ["id", "created"])
    local = activity.local_profiles(profiles, accounts).join(accounts, "id")
    notices = load(spark, tables_dir, "notices", ["profile_id", "notice_id", "created"])
    scores, _ = models.dormancy_risk(local, notices, as_of, inactivity_months(months))
    return scores


def reminder_examples(spark: SparkSession, tables_dir: str,
                      horizon_days: int = settings.RESPONSE_DAYS) -> DataFrame:
    """Accepted requests with point-in-time features and whether the recipient posted again."""
    queued = checkpoint(reminders.accepted(statused_requests(spark, tables_dir)))
    localized = reminders.template_language(queued, templates_for_join(spark, tables_dir))
    notices = load(spark, tables_dir, "notices", ["profile_id", "notice_id", "created"])
    accounts = load(spark, tables_dir, "accounts", ["id", "created"])
    features = models.response_features(localized, notices, accounts)
    answered = reactivation.first_post_after(
        queued.select("request_id", "recipient_id", "requested_at"),
        notices.select("profile_id", "created"), horizon_days)
    return features.join(answered, "request_id").withColumn(
        "label", F.col("first_post_after").isNotNull().cast("double"))


def reminder_response_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted request: the learned probability that the recipient posts again.

    Columns: ``request_id``, ``recipient_id``, ``requested_at``,
    ``response_probability``, ``reactivated`` and ``held_out`` (scored by a
    model that did not see it).
    """
    scores, _ = models.reminder_response(reminder_examples(spark, tables_dir),
                                         RESPONSE_SPLIT, RESPONSE_UNTIL)
    return scores
