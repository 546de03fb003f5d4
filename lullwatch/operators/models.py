"""Learned scores: who is about to go quiet, and who answers a reminder.

Features are built with Spark aggregations and trained with Spark ML
(``pyspark.ml``), so both the feature pass and the fitting run on the
executors. Every feature is computed "as known at" a reference instant,
from notices created strictly before it, so training never sees the
future it is asked to predict.

Point-in-time features for requests use weekly buckets: a request looks up
its recipient's notice counts for a fixed number of past weeks by an
equi-join, so each request fans out to a constant number of rows however
much its recipient posts.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.settings import RESPONSE_DAYS
from lullwatch.functions.columns import ntz
from lullwatch.sources.sinks import checkpoint

DAY = 86_400


def _days(n: int) -> Column:
    return F.make_dt_interval(days=F.lit(n))


def activity_features(notices: DataFrame, instants: dict[str, dt.datetime]) -> DataFrame:
    """Per author and named instant ``t``: recency and volume of posting before ``t``.

    Columns ``<name>_last``, ``<name>_posts30``, ``<name>_posts90``,
    ``<name>_posts365``, ``<name>_days90`` (distinct posting days in the
    last 90 days) and ``<name>_posts`` (all notices before ``t``), plus
    ``latest_activity`` over all notices, future-dated ones included. Repeated
    deliveries are counted once: notices are first reduced to one row per
    (author, notice_id), a shuffle spread evenly by the notice id.
    """
    one = (notices.where(F.col("created").isNotNull())
                  .groupBy("profile_id", "notice_id").agg(F.max("created").alias("created")))
    aggs = []
    for name, t in instants.items():
        at = ntz(t)
        before = F.col("created") < at

        def within(days: int) -> Column:
            return before & (F.col("created") >= at - _days(days))

        aggs += [
            F.max(F.when(before, F.col("created"))).alias(f"{name}_last"),
            F.count_if(within(30)).alias(f"{name}_posts30"),
            F.count_if(within(90)).alias(f"{name}_posts90"),
            F.count_if(within(365)).alias(f"{name}_posts365"),
            F.count_if(before).alias(f"{name}_posts"),
            F.count_distinct(F.when(within(90), F.to_date("created"))).alias(f"{name}_days90"),
        ]
    return one.groupBy("profile_id").agg(F.max("created").alias("latest_activity"), *aggs)


def feature_columns(features: DataFrame, name: str, t: dt.datetime, signup: Column) -> list[Column]:
    """Numeric model inputs for instant ``name`` (see ``activity_features``)."""
    at = ntz(t)
    recency = F.timestamp_diff("SECOND", F.col(f"{name}_last"), at) / DAY
    return [
        F.coalesce(recency, F.lit(3650.0)).alias("days_since_post"),
        F.log1p(F.coalesce(F.col(f"{name}_posts30"), F.lit(0))).alias("log_posts30"),
        F.log1p(F.coalesce(F.col(f"{name}_posts90"), F.lit(0))).alias("log_posts90"),
        F.log1p(F.coalesce(F.col(f"{name}_posts365"), F.lit(0))).alias("log_posts365"),
        F.log1p(F.coalesce(F.col(f"{name}_posts"), F.lit(0))).alias("log_posts"),
        F.coalesce(F.col(f"{name}_days90"), F.lit(0)).cast("double").alias("days90"),
        (F.timestamp_diff("SECOND", signup, at) / DAY).alias("account_age_days"),
    ]


RISK_FEATURES = ["days_since_post", "log_posts30", "log_posts90", "log_posts365", "log_posts",
                 "days90", "account_age_days"]


def logistic_pipeline(features: list[str], label: str = "label") -> Pipeline:
    """Assemble, standardize and fit a regularized logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=50),
    ])


def probability_of_one() -> Column:
    """The model's probability of label 1."""
    return vector_to_array("probability")[1]


def area_under_roc(predictions: DataFrame, label: str = "label") -> float:
    """Held-out area under the ROC curve (0.5 is chance)."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(predictions)


def dormancy_risk(local_accounts: DataFrame, notices: DataFrame, as_of: dt.date,
                  months: int = 3) -> tuple[DataFrame, DataFrame]:
    """Risk that each currently active local account goes inactive within ``months``.

    Training rows: accounts active at ``t0 = as_of - months``, with features
    known at ``t0`` and label 1 when they wrote nothing in ``[t0, as_of)``.
    A hash of the id holds out a fifth of them to measure the model. Scored
    rows: accounts active at ``as_of`` as the inactivity report counts them
    (future-dated notices included), with features known at ``as_of``.
    ``local_accounts`` has ``id`` and the account's ``created``. Returns the
    scores and the predictions for the accounts held out.
    """
    now = dt.datetime.combine(as_of, dt.time())
    t0 = dt.datetime.combine(_months_before(as_of, months), dt.time())
    back = dt.datetime.combine(_months_before(t0.date(), months), dt.time())
    feats = activity_features(notices, {"then": t0, "now": now})
    # Fitting and scoring each pass over the features: store them once.
    base = checkpoint(local_accounts.join(feats.withColumnRenamed("profile_id", "id"), "id", "left"))

    train = base.where(F.col("then_last") >= ntz(back)).select(
        "id", *feature_columns(base, "then", t0, F.col("created")),
        (F.coalesce(F.col("now_last"), F.col("then_last")) < ntz(t0)).cast("double").alias("label"))
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = logistic_pipeline(RISK_FEATURES).fit(train.where(~held_out))

    current = base.where(F.col("latest_activity") >= ntz(t0)).select(
        "id", *feature_columns(base, "now", now, F.col("created")),
        F.coalesce("now_posts90", F.lit(0)).alias("posts90"))
    scored = model.transform(current).select(
        "id", probability_of_one().alias("risk"), "days_since_post", "posts90")
    return scored, model.transform(train.where(held_out))


def _months_before(day: dt.date, months: int) -> dt.date:
    """``day`` minus calendar months, day clamped to the month's end."""
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    last = calendar.monthrange(y, m + 1)[1]
    return dt.date(y, m + 1, min(day.day, last))


WEEK_LOOKBACK = 12
RESPONSE_FEATURES = ["posts_1w", "posts_4w", "posts_12w", "active_weeks", "weeks_since_post",
                     "reminders_12w", "account_age_days", "fallback_language"]


def _week(ts: Column) -> Column:
    """Whole weeks since 1970-01-01 (a Thursday), for TIMESTAMP_NTZ values."""
    return F.floor(F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))) / 7).cast("int")


def weekly_lookback(requests: DataFrame, weekly: DataFrame, value: str) -> DataFrame:
    """Per request, ``value`` of its recipient in each of the previous weeks.

    ``weekly`` has ``profile_id``, ``week`` and ``value``. Each request asks
    for exactly ``WEEK_LOOKBACK`` (recipient, week) keys, an equi-join with
    a fixed fan-out.
    """
    keys = requests.select(
        "request_id", F.col("recipient_id").alias("profile_id"),
        F.explode(F.sequence(F.lit(1), F.lit(WEEK_LOOKBACK))).alias("k"),
        _week(F.col("requested_at")).alias("w"))
    keys = keys.select("request_id", "profile_id", "k", (F.col("w") - F.col("k")).alias("week"))
    return keys.join(weekly, ["profile_id", "week"], "left").select(
        "request_id", "k", F.coalesce(F.col(value), F.lit(0)).alias(value))


def response_features(queued: DataFrame, notices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Features of each accepted request, known when it was made.

    ``queued`` has ``request_id``, ``recipient_id``, ``requested_at``,
    ``recipient_language`` and the template ``language``.
    """
    posts = (notices.where(F.col("created").isNotNull())
                    .groupBy("profile_id", "notice_id").agg(F.max("created").alias("created"))
                    .groupBy("profile_id", _week(F.col("created")).alias("week"))
                    .agg(F.count(F.lit(1)).alias("posts")))
    reminded = (queued.groupBy(F.col("recipient_id").alias("profile_id"),
                               _week(F.col("requested_at")).alias("week"))
                      .agg(F.count(F.lit(1)).alias("reminders")))
    p = weekly_lookback(queued, posts, "posts").groupBy("request_id").agg(
        F.sum(F.when(F.col("k") == 1, F.col("posts"))).alias("posts_1w"),
        F.sum(F.when(F.col("k") <= 4, F.col("posts"))).alias("posts_4w"),
        F.sum("posts").alias("posts_12w"),
        F.count_if(F.col("posts") > 0).alias("active_weeks"),
        F.coalesce(F.min(F.when(F.col("posts") > 0, F.col("k"))), F.lit(WEEK_LOOKBACK + 1)).alias("weeks_since_post"))
    r = weekly_lookback(queued, reminded, "reminders").groupBy("request_id").agg(
        F.sum("reminders").alias("reminders_12w"))
    signup = accounts.select(F.col("id").alias("recipient_id"), F.col("created").alias("signed_up"))
    return (queued.join(p, "request_id").join(r, "request_id").join(signup, "recipient_id", "left")
            .select("request_id", "recipient_id", "requested_at",
                    *[F.col(c).cast("double").alias(c) for c in
                      ("posts_1w", "posts_4w", "posts_12w", "active_weeks", "weeks_since_post", "reminders_12w")],
                    (F.timestamp_diff("SECOND", F.col("signed_up"), F.col("requested_at")) / DAY)
                    .alias("account_age_days"),
                    (F.col("recipient_language").isNull()
                     | (F.col("recipient_language") != F.col("language"))).cast("double")
                    .alias("fallback_language")))


def reminder_response(examples: DataFrame, split: dt.datetime, until: dt.datetime,
                      horizon_days: int = RESPONSE_DAYS) -> tuple[DataFrame, DataFrame]:
    """Fit on requests answered or not by ``split``; score and measure on those in ``[split, until)``.

    Requests of the last ``horizon_days`` before ``split`` are left out of the
    fit, as their labels depend on posts after it.

    ``examples`` has the response features and ``label`` (1 when the
    recipient posted within the horizon). Returns per-request scores (with
    ``held_out`` marking the evaluation period) and the predictions for that
    period.
    """
    # Fitting and scoring each pass over the examples: store them once.
    examples = checkpoint(examples)
    train = examples.where(F.col("requested_at") < ntz(split - dt.timedelta(days=horizon_days)))
    test = examples.where((F.col("requested_at") >= ntz(split)) & (F.col("requested_at") < ntz(until)))
    model = logistic_pipeline(RESPONSE_FEATURES).fit(train)
    scored = model.transform(examples).select(
        "request_id", "recipient_id", "requested_at", probability_of_one().alias("response_probability"),
        (F.col("label") == 1).alias("reactivated"),
        ((F.col("requested_at") >= ntz(split)) & (F.col("requested_at") < ntz(until))).alias("held_out"))
    return scored, model.transform(test)
