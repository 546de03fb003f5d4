"""Latest activity per author and the local-account base of every report.

The notices table is the large fact table, so every operator here first
reduces it to one row per author with an aggregate that Spark computes
partially on each task before the shuffle (map-side combine). A feed bot
that writes a large share of all notices therefore costs one partial row
per task, not a hot shuffle partition. Repeated deliveries of a notice do
not change a maximum or minimum, so no de-duplication shuffle is needed for
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lullwatch.functions.columns import ntz


def dedupe_notices(notices: DataFrame) -> DataFrame:
    """One row per ``notice_id``.

    Repeated deliveries are identical rows, so keeping any one is exact.
    The shuffle is on ``notice_id``, which is spread evenly whatever the
    authors' skew.
    """
    return notices.dropDuplicates(["notice_id"])


def latest_activity(notices: DataFrame) -> DataFrame:
    """``profile_id``, ``latest_activity``: the largest non-NULL ``created`` per author.

    Every author in ``notices`` gets a row, NULL when all its ``created``
    are NULL. Future-dated notices count; nothing is filtered by time.
    """
    return notices.groupBy("profile_id").agg(F.max("created").alias("latest_activity"))


def local_profiles(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profiles that have a local account (matched by id only).

    A semi join: no account column is needed and an account never
    multiplies a profile.
    """
    return profiles.join(accounts.select("id"), "id", "left_semi")


def attach_activity(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Left-join ``latest`` (``profile_id``, ``latest_activity``) to ``base`` by ``id``.

    Rows of ``base`` without activity keep a NULL ``latest_activity``.
    """
    latest = latest.withColumnRenamed("profile_id", "id")
    return base.join(latest, "id", "left")


def local_profile_activity(profiles: DataFrame, accounts: DataFrame,
                           notices: DataFrame) -> DataFrame:
    """Every local profile with its ``latest_activity`` (NULL when it never posted).

    The notices are aggregated before the join, which Catalyst does not do
    on its own: the join then sees one row per author, not one per notice.
    """
    latest = latest_activity(notices.select("profile_id", "created"))
    return attach_activity(local_profiles(profiles, accounts), latest)


def latest_before(notices: DataFrame, instants: dict[str, dt.datetime]) -> DataFrame:
    """Per author, the latest ``created`` strictly before each named instant.

    One pass over the notices computes all of them as conditional maxima;
    column names are the keys of ``instants``.
    """
    aggs = [F.max(F.when(F.col("created") < ntz(t), F.col("created"))).alias(name)
            for name, t in instants.items()]
    return notices.groupBy("profile_id").agg(*aggs)


def authors_since(notices: DataFrame, since: Column) -> DataFrame:
    """Distinct authors with a notice created at or after ``since``.

    The filter on ``created`` reaches the Parquet scan, so row groups whose
    statistics lie wholly before ``since`` are skipped.
    """
    return notices.where(F.col("created") >= since).select("profile_id").distinct()


def profile_activity_summary(notices: DataFrame) -> DataFrame:
    """Per author: distinct notices, first and latest notice, distinct posting days.

    Counting distinct notice ids and days is planned as two aggregation
    levels, keyed by (author, notice_id) and (author, day), so a prolific
    author's rows are spread over many tasks before the final count.
    """
    base = notices.select("profile_id", "notice_id", "created")
    counts = base.groupBy("profile_id").agg(
        F.count_distinct("notice_id").alias("notices"),
        F.min("created").alias("first_activity"),
        F.max("created").alias("latest_activity"))
    days = (base.where(F.col("created").isNotNull())
                .select("profile_id", F.to_date("created").alias("day"))
                .distinct()
                .groupBy("profile_id").agg(F.count(F.lit(1)).alias("active_days")))
    return (counts.join(days, "profile_id", "left")
                  .select("profile_id", "notices", "first_activity", "latest_activity",
                          F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days")))
