"""Dashboard jobs that tolerate a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lullwatch import settings
from lullwatch.functions.columns import inactivity_cutoff, inactivity_months
from lullwatch.operators import activity, estimates
from lullwatch.plans.report import local_activity
from lullwatch.sources.tables import load


def approx_inactive_count(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                          months=settings.MONTHS) -> DataFrame:
    """Inactive and never-active local accounts, from recent notices and the author column only."""
    local = activity.local_profiles(load(spark, tables_dir, "profiles", ["id"]),
                                    load(spark, tables_dir, "accounts", ["id"]))
    notices = load(spark, tables_dir, "notices", ["profile_id", "created"])
    return estimates.inactive_count(local, notices, inactivity_cutoff(inactivity_months(months), as_of))


def approx_monthly_active_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per calendar month, by HyperLogLog++ sketches."""
    return estimates.monthly_active_authors(load(spark, tables_dir, "notices", ["profile_id", "created"]))


def approx_latest_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles of local accounts' latest activity."""
    return estimates.activity_deciles(local_activity(spark, tables_dir))


def approx_top_posters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Authors of more than ``share`` of all notices."""
    return estimates.heavy_posters(load(spark, tables_dir, "notices", ["profile_id", "notice_id"]), share)
