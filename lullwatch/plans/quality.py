"""Data-quality jobs over the raw tables, and the clean-notices load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lullwatch import settings
from lullwatch.operators import activity, audit
from lullwatch.sources.sinks import fresh_dir
from lullwatch.sources.tables import load


def profiles_without_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles that have no local account."""
    return audit.profiles_without_account(
        load(spark, tables_dir, "profiles", ["id", "nickname", "display_name"]),
        load(spark, tables_dir, "accounts", ["id"]))


def accounts_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local accounts whose profile row is missing."""
    return audit.accounts_without_profile(
        load(spark, tables_dir, "accounts", ["id", "nickname", "email"]),
        load(spark, tables_dir, "profiles", ["id"]))


def duplicate_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices delivered more than once."""
    return audit.duplicate_notices(load(spark, tables_dir, "notices", ["notice_id"]))


def orphan_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices per author id that has no profile row."""
    return audit.orphan_notices(load(spark, tables_dir, "notices", ["notice_id", "profile_id", "created"]),
                                load(spark, tables_dir, "profiles", ["id"]))


def future_dated_notices(spark: SparkSession, tables_dir: str, now=settings.EXTRACT_TIME) -> DataFrame:
    """Notices stamped after the extract time."""
    return audit.future_dated_notices(load(spark, tables_dir, "notices"), now)


def late_arriving_notices(spark: SparkSession, tables_dir: str,
                          lag_seconds: int = settings.LATE_AFTER_SECONDS) -> DataFrame:
    """Notices stored long after they were written."""
    return audit.late_arriving_notices(load(spark, tables_dir, "notices"), lag_seconds)


def profile_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: notices, first and latest notice, posting days."""
    return activity.profile_activity_summary(
        load(spark, tables_dir, "notices", ["profile_id", "notice_id", "created"]))


def ingest_notices(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load the raw notices into a clean table with one row per notice_id.

    The raw files are read with the declared schema (a mismatching file is
    rejected). The clean table is written whole with overwrite, so a rerun
    over the same files yields the same table, never added rows.
    """
    clean = activity.dedupe_notices(load(spark, tables_dir, "notices"))
    out = out or fresh_dir(spark, "notices_clean")
    clean.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
