"""Accounts with all that belongs to them, as one record each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lullwatch.operators.activity import dedupe_notices


class IncompleteBackup(RuntimeError):
    """Stored backups lack notices."""


def account_backups(ids: DataFrame, profiles: DataFrame, accounts: DataFrame, notices: DataFrame) -> DataFrame:
    """``(id, profile, account, notices)`` for each of ``ids``, with all columns of the three tables.

    Only notices of these accounts are shuffled, and repeated ones are dropped before they are put together.
    """
    row = lambda table, name: table.select("id", F.struct(*table.columns).alias(name))
    posts = dedupe_notices(notices.join(ids.select(F.col("id").alias("profile_id")), "profile_id", "left_semi").select(notices.columns))
    listed = posts.groupBy(F.col("profile_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct(*notices.columns))).alias("notices"))
    # The first column orders the list, so it must be the notice's id.
    return ids.select("id").join(row(profiles, "profile"), "id").join(row(accounts, "account"), "id").join(listed, "id", "left") \
        .withColumn("notices", F.coalesce("notices", F.array().cast(listed.schema["notices"].dataType)))


def check_backups(backups: DataFrame, ids: DataFrame, notices: DataFrame) -> None:
    """Fail if ``backups`` lack one of ``ids`` or any of their notices."""
    held = backups.select("id", F.explode_outer("notices.notice_id").alias("notice_id"))
    due = ids.select("id").join(notices.select(F.col("profile_id").alias("id"), "notice_id").distinct(), "id", "left")
    missing = due.join(held, (due.id == held.id) & due.notice_id.eqNullSafe(held.notice_id), "left_anti").first()
    if missing:
        raise IncompleteBackup(f"the backup of account {missing['id']} lacks notice {missing['notice_id']}")
