"""Incremental jobs: keep stored results current from new batches of rows.

A batch of notices is the rows whose ``modified`` (storage time) lies in a
half-open window ``[since, until)``; windows that follow each other cover
every row once, however late a notice arrives relative to its ``created``.
Merges are idempotent: merging the same batch twice changes nothing,
because the stored value only ever becomes the larger of itself and the
batch's maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lullwatch import settings
from lullwatch.functions.columns import inactivity_cutoff, inactivity_months, ntz
from lullwatch.operators import activity, inactivity
from lullwatch.sources.keyed import KeyedTable
from lullwatch.sources.sinks import fresh_dir
from lullwatch.sources.tables import load

LATEST_SCHEMA = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("latest_activity", T.TimestampNTZType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latest_activity", T.TimestampNTZType()),
])

# Split point used when a job builds its stored table and then catches up.
DEFAULT_SPLIT = dt.datetime(2026, 7, 1)


def modified_window(notices: DataFrame, since=None, until=None) -> DataFrame:
    """Notices stored in ``[since, until)``; either bound may be open."""
    if since is not None:
        notices = notices.where(F.col("modified") >= ntz(since))
    if until is not None:
        notices = notices.where(F.col("modified") < ntz(until))
    return notices


def larger(old: Column, new: Column) -> Column:
    """The larger of two timestamps; NULL never replaces a value."""
    return F.greatest(old, new)


def merge_latest_activity(store: KeyedTable, batch: DataFrame) -> None:
    """Fold a batch of notices into a stored (profile_id, latest_activity) table."""
    maxima = activity.latest_activity(batch.select("profile_id", "created"))
    store.merge(maxima, lambda name: larger(F.col(f"old.{name}"), F.col(f"new.{name}")))


def latest_activity_upsert(spark: SparkSession, tables_dir: str, split=DEFAULT_SPLIT,
                           path: str | None = None) -> DataFrame:
    """Build the stored table from notices stored before ``split``, then merge the rest."""
    notices = load(spark, tables_dir, "notices", ["profile_id", "created", "modified"])
    store = KeyedTable(spark, path or fresh_dir(spark, "latest_activity"), "profile_id", LATEST_SCHEMA)
    if not store.exists():
        store.create(activity.latest_activity(modified_window(notices, until=split)))
    merge_latest_activity(store, modified_window(notices, since=split))
    return store.read()


def merge_inactivity_report(store: KeyedTable, batch: DataFrame, local_ids: DataFrame,
                            cutoff: Column) -> None:
    """Update a stored report of inactive local accounts from a batch of notices.

    Accounts in the report whose batch maximum is at or after the cutoff
    leave it; the others keep the larger latest activity. Authors outside
    the report are ignored: a batch can only remove rows or raise
    ``latest_activity``.
    """
    maxima = (activity.latest_activity(batch.select("profile_id", "created"))
              .withColumnRenamed("profile_id", "id")
              .join(local_ids, "id", "left_semi"))
    latest = larger(F.col("old.latest_activity"), F.col("new.latest_activity"))
    store.merge(maxima,
                lambda name: latest,
                delete=F.col("old.id").isNull() | ~inactivity.is_inactive(cutoff, latest))


def inactivity_report_upsert(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                             months=settings.MONTHS, split=DEFAULT_SPLIT,
                             path: str | None = None) -> DataFrame:
    """Stored report of inactive local accounts, built before ``split`` and refreshed after it."""
    cutoff = inactivity_cutoff(inactivity_months(months), as_of)
    profiles = load(spark, tables_dir, "profiles", ["id"])
    local = activity.local_profiles(profiles, load(spark, tables_dir, "accounts", ["id"]))
    notices = load(spark, tables_dir, "notices", ["profile_id", "created", "modified"])
    store = KeyedTable(spark, path or fresh_dir(spark, "inactivity_report"), "id", REPORT_SCHEMA)
    if not store.exists():
        before = activity.attach_activity(local, activity.latest_activity(
            modified_window(notices, until=split).select("profile_id", "created")))
        store.create(before.where(inactivity.is_inactive(cutoff)).select("id", "latest_activity"))
    merge_inactivity_report(store, modified_window(notices, since=split), local, cutoff)
    return store.read()
