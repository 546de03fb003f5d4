"""Data-quality checks and reminder-feature analytics.

Each function is one aggregation or join over the input tables; none
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.functions.columns import fold_nickname, ntz
from lullwatch.operators.activity import dedupe_notices
from lullwatch.operators.joins import skew_aware_lookup


def profiles_without_account(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profiles whose id has no account (remote identities, or a broken link)."""
    return profiles.join(accounts.select("id"), "id", "left_anti")


def accounts_without_profile(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accounts whose id has no profile row."""
    return accounts.join(profiles.select("id"), "id", "left_anti")


def duplicate_notices(notices: DataFrame) -> DataFrame:
    """``notice_id`` values stored in two or more rows, with their row count."""
    return (notices.groupBy("notice_id").agg(F.count(F.lit(1)).alias("copies"))
                   .where(F.col("copies") >= 2))


def orphan_notices(notices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per author id without a profile row: distinct notices and latest ``created``.

    Notices are summarized per author first (combined on each task), so the
    anti-join with the profiles sees one row per author, not a prolific
    author's every notice.
    """
    per_author = notices.groupBy("profile_id").agg(
        F.count_distinct("notice_id").alias("notices"),
        F.max("created").alias("latest_created"))
    return per_author.join(profiles.select(F.col("id").alias("profile_id")), "profile_id", "left_anti")


def future_dated_notices(notices: DataFrame, now) -> DataFrame:
    """Distinct notices created strictly after ``now``, with whole days ahead."""
    t = ntz(now)
    ahead = dedupe_notices(notices.select("notice_id", "profile_id", "created")
                                  .where(F.col("created") > t))
    return ahead.select("notice_id", "profile_id", "created",
                        F.timestamp_diff("DAY", t, F.col("created")).cast("bigint").alias("ahead_days"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ, no time zone involved)."""
    return F.timestamp_diff("SECOND", start, end).cast("bigint")


def late_arriving_notices(notices: DataFrame, lag_seconds: int) -> DataFrame:
    """Distinct notices stored more than ``lag_seconds`` after they were written."""
    lag = seconds_between(F.col("created"), F.col("modified"))
    late = (notices.select("notice_id", "profile_id", "created", "modified")
                   .where(F.col("created").isNotNull())
                   .where(F.col("modified") > F.col("created") + F.make_dt_interval(secs=F.lit(lag_seconds))))
    return dedupe_notices(late).select("notice_id", "profile_id", "created", "modified",
                                       lag.alias("lag_seconds"))


def self_reminder_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests whose sender is the account the target nickname names exactly."""
    targets = accounts.select(F.col("nickname").alias("target_nickname"), F.col("id").alias("sender_id"))
    return (requests.select("request_id", "sender_id", "target_nickname")
                    .join(targets, ["target_nickname", "sender_id"], "left_semi")
                    .dropDuplicates(["request_id"])
                    .select("request_id", "sender_id", "target_nickname"))


def repeated_reminder_pairs(requests: DataFrame) -> DataFrame:
    """(sender, exact target) pairs asked about through two or more requests."""
    pairs = (requests.where(F.col("sender_id").isNotNull() & F.col("target_nickname").isNotNull())
                     .select("request_id", "sender_id", "target_nickname", "requested_at"))
    return (pairs.groupBy("sender_id", "target_nickname").agg(
                F.count_distinct("request_id").alias("requests"),
                F.min("requested_at").alias("first_requested_at"),
                F.max("requested_at").alias("last_requested_at"))
            .where(F.col("requests") >= 2))


def status_counts(statused: DataFrame) -> DataFrame:
    """Requests per status (input already one row per request)."""
    return statused.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def daily_volume(statused: DataFrame) -> DataFrame:
    """Requests per calendar day of ``requested_at`` and status."""
    return (statused.groupBy(F.to_date("requested_at").alias("day"), "status")
                    .agg(F.count(F.lit(1)).alias("requests")))


def top_senders(queued: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with most accepted requests; ties go to the smaller id.

    Counting is a partial aggregation per sender; the ranking sees one row
    per sender and keeps ``k`` per task (a top-k, not a global window).
    """
    per = queued.groupBy("sender_id", "sender_nickname").agg(F.count(F.lit(1)).alias("queued"))
    top = per.orderBy(F.col("queued").desc(), F.col("sender_id").asc()).limit(k)
    order = Window.orderBy(F.col("queued").desc(), F.col("sender_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "sender_id", "sender_nickname", F.col("queued").cast("bigint").alias("queued"))


def outbox_language_counts(localized: DataFrame) -> DataFrame:
    """Accepted requests per template language, and how many fell back to it."""
    fallback = F.col("recipient_language").isNull() | (F.col("recipient_language") != F.col("language"))
    return localized.groupBy("language").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(fallback).alias("fallback"))


def with_folded(names: DataFrame, name: str) -> DataFrame:
    """Add ``folded``: the trimmed, NFKC-normalized, lower-cased column ``name``.

    Printable ASCII (the usual case) is folded inside the JVM: NFKC leaves
    it unchanged and only spaces can be trimmed. Only other text goes to an
    Arrow-batched pandas UDF, since Spark has no Unicode normalization.
    """
    text = F.col(name)
    plain = text.rlike(r"\A[ -~]*\z")
    return names.where(plain).withColumn("folded", F.lower(F.trim(text))) \
        .unionByName(names.where(~plain).withColumn("folded", fold_nickname(text)))


def near_miss_targets(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rejected targets that fold to exactly one account's folded nickname.

    Each different target is looked up once, however many requests name it.
    """
    unique = (with_folded(accounts.select("id", "nickname"), "nickname").groupBy("folded")
              .agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("id", "nickname"), F.col("id")).alias("only"))
              .where(F.col("n") == 1)
              .select("folded", F.col("only.id").alias("suggested_id"),
                      F.col("only.nickname").alias("suggested_nickname")))
    missed = (requests.where(F.col("target_nickname").isNotNull()).select("target_nickname").distinct()
              .join(accounts.select(F.col("nickname").alias("target_nickname")), "target_nickname", "left_anti"))
    suggested = with_folded(missed, "target_nickname").join(unique, "folded").drop("folded")
    asked = requests.select("request_id", "target_nickname").dropDuplicates(["request_id"])
    return skew_aware_lookup(asked, suggested, "target_nickname", "inner") \
        .select("request_id", "target_nickname", "suggested_id", "suggested_nickname")


def reminders_to_active(queued: DataFrame, local_activity: DataFrame,
                        latest: DataFrame, cutoff: Column) -> DataFrame:
    """Accepted requests whose recipient is not an inactive local account.

    ``local_activity`` has ``id`` and ``latest_activity`` for local accounts;
    ``latest`` has ``profile_id``, ``latest_activity`` for every author, so
    recipients without a profile row still report their latest notice. ``queued``
    is read several times, so it should be stored. Each recipient is looked up once.
    """
    inactive_ids = (local_activity.where(F.col("latest_activity").isNull()
                                         | (F.col("latest_activity") < cutoff))
                                  .select(F.col("id").alias("recipient_id")))
    latest = latest.withColumnRenamed("profile_id", "recipient_id")
    active = queued.select("recipient_id").distinct() \
        .join(inactive_ids, "recipient_id", "left_anti").join(latest, "recipient_id", "left")
    return skew_aware_lookup(queued, active, "recipient_id", "inner") \
        .select("request_id", "recipient_id", "latest_activity")
