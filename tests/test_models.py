"""Learned scores beat chance on rows the models did not see, and stay probabilities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lullwatch.operators import activity, models
from lullwatch.plans import models as jobs
from lullwatch.sources.tables import load


def test_dormancy_risk_is_better_than_chance(spark, sf001):
    accounts = load(spark, sf001, "accounts", ["id", "created"])
    local = activity.local_profiles(load(spark, sf001, "profiles", ["id"]), accounts).join(accounts, "id")
    notices = load(spark, sf001, "notices", ["profile_id", "notice_id", "created"])
    scores, held_out = models.dormancy_risk(local, notices, dt.date(2026, 10, 1), 3)
    assert models.area_under_roc(held_out) > 0.65
    stats = scores.agg(F.min("risk"), F.max("risk"), F.count("*"), F.count_distinct("id")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == stats[3] > 0


def test_scored_accounts_are_the_active_ones(spark, sf001):
    from lullwatch.plans import report
    active = {r["id"] for r in report.local_activity(spark, sf001).collect()} - \
        {r["id"] for r in report.inactive_local_accounts(spark, sf001).collect()}
    scored = {r["id"] for r in jobs.dormancy_risk_scores(spark, sf001).collect()}
    assert scored == active


def test_reminder_response_is_better_than_chance(spark, sf001):
    examples = jobs.reminder_examples(spark, sf001)
    scores, held_out = models.reminder_response(examples, jobs.RESPONSE_SPLIT, jobs.RESPONSE_UNTIL)
    assert models.area_under_roc(held_out) > 0.7
    assert scores.count() == examples.count() == scores.select("request_id").distinct().count()
