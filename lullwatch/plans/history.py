"""Jobs about how accounts develop over the years, and their backups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch import settings
from lullwatch.functions.columns import as_date, inactivity_cutoff, inactivity_months
from lullwatch.operators import activity, backups, forecast, inactivity, rates, survival
from lullwatch.plans.report import inactive_local_accounts, local_activity, monthly_inactive_trend
from lullwatch.sources.sinks import checkpoint, fresh_dir
from lullwatch.sources.tables import assert_keys, load
from lullwatch.sources.versions import publish


def account_survival(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF, months=settings.MONTHS) -> DataFrame:
    """Share of each sign-up year's accounts that were still posting after a number of days."""
    accounts = inactivity.attach_contact(local_activity(spark, tables_dir), load(spark, tables_dir, "accounts", ["id", "created"]), ("created",))
    return survival.account_survival(accounts, inactivity_cutoff(inactivity_months(months), as_of))


def posting_rate_drops(spark: SparkSession, tables_dir: str, last_month: dt.date = dt.date(2026, 9, 1)) -> DataFrame:
    """The months in which local accounts began to post less."""
    local = activity.local_profiles(load(spark, tables_dir, "profiles", ["id"]), load(spark, tables_dir, "accounts", ["id"]))
    return rates.posting_rate_drops(local, load(spark, tables_dir, "notices", ["profile_id", "notice_id", "created"]), last_month)


def inactive_forecast(spark: SparkSession, tables_dir: str, first_year: int = 2015, as_of=settings.AS_OF,
                      months=settings.MONTHS) -> DataFrame:
    """Forecasts of inactive accounts for twelve months, made on the day of ``as_of`` in every year since ``first_year``.

    ``as_of`` must be the first of a month. ``actual`` is what happened, where that is known.
    """
    last = as_date(as_of)
    series = checkpoint(monthly_inactive_trend(spark, tables_dir, dt.date(first_year - 6, 2, 1), last, months)
                        .select("month", F.col("inactive").alias("value")))
    made_on = spark.createDataFrame([(last.replace(year=year),) for year in range(first_year, last.year + 1)], "made_on date")
    return forecast.forecast_months(series, made_on)


def inactive_account_backups(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF, months=settings.MONTHS,
                             out: str | None = None) -> DataFrame:
    """Store every inactive account with its profile and notices, check the stored records, and return them.

    Nothing is deleted. Backups that lack a notice, or that a stopped run left behind, never become visible.
    """
    assert_keys(spark, tables_dir, {"profiles": ["id"], "accounts": ["id"]})
    ids = checkpoint(inactive_local_accounts(spark, tables_dir, as_of, months).select("id"))
    notices = load(spark, tables_dir, "notices")
    records = backups.account_backups(ids, load(spark, tables_dir, "profiles"), load(spark, tables_dir, "accounts"), notices)
    stored = lambda version: spark.read.schema(records.schema).parquet(f"{version}/backups")
    version = publish(spark, out or fresh_dir(spark, "backups"), {"backups": records},
                      check=lambda version: backups.check_backups(stored(version), ids, notices))
    return stored(version)
