"""Inactivity report jobs: the full report, its pages, and the account lists it is built from.

Every job takes the Spark session and the folder holding the input tables
(one Parquet file or folder per table), reads only the columns it needs
with the declared schemas, and returns a DataFrame. Only
``inactivity_report`` writes output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch import settings
from lullwatch.functions.columns import activity_label, inactivity_months
from lullwatch.operators import activity, inactivity, ranking
from lullwatch.operators.report import account_actions
from lullwatch.sources.sinks import fresh_dir
from lullwatch.sources.tables import assert_keys, load
from lullwatch.sources.versions import finished, publish


def local_activity(spark: SparkSession, tables_dir: str,
                   profile_columns: tuple[str, ...] = ("id",)) -> DataFrame:
    """Local accounts (profiles with an account) with ``latest_activity``."""
    profiles = load(spark, tables_dir, "profiles", list(dict.fromkeys(("id",) + profile_columns)))
    accounts = load(spark, tables_dir, "accounts", ["id"])
    notices = load(spark, tables_dir, "notices", ["profile_id", "created"])
    return activity.local_profile_activity(profiles, accounts, notices)


def inactive_local_accounts(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                            months=settings.MONTHS, profile_columns: tuple[str, ...] = ("id",),
                            account_columns: tuple[str, ...] = ()) -> DataFrame:
    """Inactive local accounts with ``latest_activity`` and the requested columns."""
    base = local_activity(spark, tables_dir, profile_columns)
    inactive = inactivity.inactive_accounts(base, inactivity_months(months), as_of)
    if account_columns:
        accounts = load(spark, tables_dir, "accounts", ["id", *account_columns])
        inactive = inactivity.attach_contact(inactive, accounts, account_columns)
    return inactive


def latest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest notice time of every author in the notice history."""
    notices = load(spark, tables_dir, "notices", ["profile_id", "created"])
    return activity.latest_activity(notices)


def local_profile_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every local account with nickname, display name and latest activity."""
    return local_activity(spark, tables_dir, ("id", "nickname", "display_name")) \
        .select("id", "nickname", "display_name", "latest_activity")


def lapsed_accounts(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                    months=settings.MONTHS) -> DataFrame:
    """Local accounts that posted, but not since the cutoff."""
    base = local_activity(spark, tables_dir)
    return inactivity.lapsed_accounts(base, inactivity_months(months), as_of) \
        .select("id", "latest_activity")


def never_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local accounts that never posted a notice with a time."""
    base = local_activity(spark, tables_dir, ("id", "nickname"))
    return inactivity.never_active_accounts(base).select("id", "nickname")


def reachable_inactive_accounts(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                                months=settings.MONTHS) -> DataFrame:
    """Inactive local accounts that have a usable email."""
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months,
                                       account_columns=("email", "language"))
    return inactivity.reachable_accounts(inactive).select("id", "email", "language", "latest_activity")


def unreachable_inactive_accounts(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                                  months=settings.MONTHS) -> DataFrame:
    """Inactive local accounts whose email is missing or unusable."""
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months, account_columns=("email",))
    return inactivity.unreachable_accounts(inactive).select("id", "email", "latest_activity")


REPORT_COLUMNS = ("position", "id", "nickname", "display_name", "latest_activity", "email",
                  "language", "activity_label", "contact_action", "can_delete")


def report_rows(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                months=settings.MONTHS, can_delete: bool = False) -> DataFrame:
    """The report's rows without positions: profile, activity, contact and action columns."""
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months,
                                       ("id", "nickname", "display_name"), ("email", "language"))
    labeled = inactive.withColumn("activity_label", activity_label(F.col("latest_activity")))
    return account_actions(labeled, can_delete).select(
        "id", "nickname", "display_name", "latest_activity", "email", "language",
        "activity_label", "contact_action", "can_delete")


def inactivity_report(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                      months=settings.MONTHS, can_delete: bool = False,
                      out: str | None = None) -> DataFrame:
    """Validate the inputs, build the positioned report and store it under (as_of, months).

    Keys are checked before anything is written. The stored report for
    the same run date and period is replaced, even by an empty one; others
    are kept. The returned DataFrame reads the stored report back.
    """
    assert_keys(spark, tables_dir, {"profiles": ["id"], "accounts": ["id", "nickname"]})
    months = inactivity_months(months)
    rows = report_rows(spark, tables_dir, as_of, months, can_delete)
    report = ranking.with_position(rows, ranking.inactivity_order())
    out = out or fresh_dir(spark, "inactivity_report")
    version = publish(spark, f"{out}/as_of={as_of}/months={months}", {"report": report.select(*REPORT_COLUMNS)})
    return spark.read.parquet(f"{version}/report")


def stored_reports(spark: SparkSession, out: str) -> DataFrame:
    """Every report stored in ``out``, each in its newest version, with its ``as_of`` and ``months``."""
    versions = finished(spark, f"{out}/as_of=*/months=*")
    return spark.read.option("basePath", out).parquet(*(f"{version}/report" for version in versions))


def inactivity_report_page(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                           months=settings.MONTHS, page=1, size=settings.PAGE_SIZE) -> DataFrame:
    """One page of the report, as the admin panel lists it."""
    rows = report_rows(spark, tables_dir, as_of, months)
    return ranking.page_rows(rows, ranking.inactivity_order(), page, size).select(
        "position", "id", "nickname", "display_name", "email", "latest_activity", "activity_label")


PAGE_COLUMNS = ("page", "position", "id", "nickname", "display_name", "email", "latest_activity",
                "activity_label")


def report_pages_written(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                         months=settings.MONTHS, size=settings.PAGE_SIZE, out: str | None = None) -> DataFrame:
    """Write all pages of the report in one pass, one folder per page, and read them back.

    A rerun replaces all pages at once; ``written_report_pages`` finds them.
    """
    assert_keys(spark, tables_dir, {"profiles": ["id"], "accounts": ["id", "nickname"]})
    rows = report_rows(spark, tables_dir, as_of, months)
    pages = ranking.page_index(rows, ranking.inactivity_order(), size).select(*PAGE_COLUMNS)
    out = out or fresh_dir(spark, "report_pages")
    publish(spark, out, {"pages": pages}, "page")
    return written_report_pages(spark, out)


def written_report_pages(spark: SparkSession, out: str) -> DataFrame:
    """The pages in ``out``; a filter on ``page`` reads the folder of that page alone."""
    schema = ("page int, position bigint, id bigint, nickname string, display_name string, email string, "
              "latest_activity timestamp_ntz, activity_label string")
    return spark.read.schema(schema).parquet(f"{finished(spark, out)[0]}/pages").select(*PAGE_COLUMNS)


def report_page_info(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                     months=settings.MONTHS, page=1, size=settings.PAGE_SIZE) -> DataFrame:
    """Row count and previous/next flags of one report page."""
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months)
    return ranking.page_info(inactive, page, size)


def report_page_index(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                      months=settings.MONTHS, size=settings.PAGE_SIZE) -> DataFrame:
    """Every report row with its position and page number."""
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months)
    return ranking.page_index(inactive.select("id", "latest_activity"),
                              ranking.inactivity_order(), size).select("id", "position", "page")


def inactive_counts_by_language(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                                months=settings.MONTHS) -> DataFrame:
    """Inactive, reachable and never-active counts per account language."""
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months,
                                       account_columns=("email", "language"))
    return inactivity.inactive_counts_by_language(inactive)


def inactive_email_domains(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                           months=settings.MONTHS) -> DataFrame:
    """Reachable inactive accounts per email domain."""
    inactive = inactive_local_accounts(spark, tables_dir, as_of, months, account_columns=("email",))
    return inactivity.inactive_email_domains(inactive)


def latest_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local accounts per month of their latest activity."""
    return inactivity.latest_activity_histogram(local_activity(spark, tables_dir))


def never_active_by_signup_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-active and all local accounts per sign-up year."""
    base = local_activity(spark, tables_dir)
    signed = load(spark, tables_dir, "accounts", ["id", "created"])
    return inactivity.never_active_by_signup_year(base.join(signed, "id")) \
        .select(F.col("signup_year").cast("int"), F.col("accounts").cast("bigint"),
                F.col("local_accounts").cast("bigint"))


def inactivity_period_sweep(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                            periods: range = range(0, 25)) -> DataFrame:
    """Inactive, lapsed and never-active counts for each period in ``periods``."""
    return inactivity.period_counts(local_activity(spark, tables_dir), as_of, periods)


def period_for_row_budget(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                          budget: int | None = None, periods: range = range(0, 241)) -> DataFrame:
    """Shortest period whose report has at most ``budget`` rows (default: a tenth of local accounts)."""
    base = local_activity(spark, tables_dir)
    counts = inactivity.period_counts(base, as_of, periods)
    limit = F.lit(int(budget)) if budget is not None else \
        F.floor(base.select((F.count(F.lit(1)) / 10).alias("b")).scalar())
    return inactivity.shortest_period_within(counts, limit)


def dormancy_transitions(spark: SparkSession, tables_dir: str, before=None, after=None,
                         months=settings.MONTHS) -> DataFrame:
    """Local accounts that lapsed or came back between two instants."""
    before = before or dt.datetime(2026, 4, 1)
    after = after or dt.datetime(2026, 10, 1)
    profiles = load(spark, tables_dir, "profiles", ["id"])
    accounts = load(spark, tables_dir, "accounts", ["id"])
    notices = load(spark, tables_dir, "notices", ["profile_id", "created"])
    known = activity.latest_before(notices, {"at_before": before, "at_after": after})
    local = activity.local_profiles(profiles, accounts)
    return inactivity.state_changes(local, known, before, after, inactivity_months(months))


def monthly_inactive_trend(spark: SparkSession, tables_dir: str, first=None, last=None,
                           months=settings.MONTHS) -> DataFrame:
    """Signed-up and inactive local accounts at each month start."""
    first = first or dt.date(2010, 1, 1)
    last = last or dt.date(2026, 12, 1)
    profiles = load(spark, tables_dir, "profiles", ["id"])
    accounts = load(spark, tables_dir, "accounts", ["id", "created"])
    notices = load(spark, tables_dir, "notices", ["profile_id", "created"])
    local = profiles.join(accounts, "id")
    return inactivity.monthly_inactive_trend(local, notices, first, last, inactivity_months(months))
