"""Inactivity: which local accounts went quiet, and how many, by several cuts.

An account is inactive at a cutoff when its latest activity lies strictly
before the cutoff or it never posted. The cutoff is a date minus calendar
months, day clamped to the month's end (``functions.columns.inactivity_cutoff``).

Operators that only count can skip the full history: an account is active
exactly when it has a notice created at or after the cutoff, so a filtered
scan of recent notices decides it. Operators that report ``latest_activity``
need the per-author maximum over all notices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lullwatch.functions.columns import as_date, email_domain, has_email, inactivity_cutoff, ntz


def is_inactive(cutoff: Column, latest: Column | str = "latest_activity") -> Column:
    """Latest activity strictly before ``cutoff``, or none at all."""
    latest = F.col(latest) if isinstance(latest, str) else latest
    return latest.isNull() | (latest < cutoff)


def inactive_accounts(base: DataFrame, months: int, as_of) -> DataFrame:
    """Rows of ``base`` (with ``latest_activity``) inactive at the cutoff."""
    return base.where(is_inactive(inactivity_cutoff(months, as_of)))


def lapsed_accounts(base: DataFrame, months: int, as_of) -> DataFrame:
    """Rows that posted, but last strictly before the cutoff."""
    return base.where(F.col("latest_activity") < inactivity_cutoff(months, as_of))


def never_active_accounts(base: DataFrame) -> DataFrame:
    """Rows without any notice that has a ``created`` time."""
    return base.where(F.col("latest_activity").isNull())


def reachable_accounts(df: DataFrame) -> DataFrame:
    """Rows whose ``email`` is usable (not NULL, ``''`` or ``'0'``)."""
    return df.where(has_email(F.col("email")))


def unreachable_accounts(df: DataFrame) -> DataFrame:
    """Rows whose ``email`` is NULL, ``''`` or ``'0'``; the complement of reachable."""
    return df.where(~has_email(F.col("email")))


def attach_contact(df: DataFrame, accounts: DataFrame,
                   columns: tuple[str, ...] = ("email", "language")) -> DataFrame:
    """Add account contact columns by id (one join instead of a lookup per row)."""
    return df.join(accounts.select("id", *columns), "id", "left")


def inactive_counts_by_language(inactive: DataFrame) -> DataFrame:
    """Per exact account language: inactive, reachable and never-active counts."""
    return inactive.groupBy("language").agg(
        F.count(F.lit(1)).alias("inactive"),
        F.count_if(has_email(F.col("email"))).alias("reachable"),
        F.count_if(F.col("latest_activity").isNull()).alias("never_active"))


def inactive_email_domains(inactive: DataFrame) -> DataFrame:
    """Reachable inactive accounts per email domain (NULL for emails without ``@``)."""
    return (reachable_accounts(inactive)
            .groupBy(email_domain(F.col("email")).alias("domain"))
            .agg(F.count(F.lit(1)).alias("accounts")))


def latest_activity_histogram(base: DataFrame) -> DataFrame:
    """Local accounts per calendar month of their latest activity; NULL month for never."""
    return (base.groupBy(F.trunc("latest_activity", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("accounts")))


def never_active_by_signup_year(base: DataFrame) -> DataFrame:
    """Per sign-up year: never-active local accounts and all local accounts.

    ``base`` carries ``created`` (the account's sign-up) and ``latest_activity``.
    """
    return (base.groupBy(F.year("created").alias("signup_year"))
                .agg(F.count_if(F.col("latest_activity").isNull()).alias("accounts"),
                     F.count(F.lit(1)).alias("local_accounts"))
                .where(F.col("accounts") > 0))


def months_inactive(as_of, latest: Column | str = "latest_activity") -> Column:
    """The largest period ``m`` (in months) for which ``latest`` is before the cutoff.

    ``latest < add_months(as_of, -m)`` holds for every ``m`` up to this
    value and for none above it, so one number per account answers every
    period at once. It is found from the calendar-month difference and one
    comparison, which handles the day clamping at month ends exactly. NULL
    for accounts that never posted (inactive for every period).
    """
    latest = F.col(latest) if isinstance(latest, str) else latest
    day = F.lit(as_date(as_of))
    guess = ((F.year(day) - F.year(latest)) * 12 + F.month(day) - F.month(latest)).cast("int")
    at_guess = F.add_months(day, -guess).cast("timestamp_ntz")
    return F.when(latest < at_guess, guess).otherwise(guess - 1)


def period_counts(base: DataFrame, as_of, periods: range) -> DataFrame:
    """For each period in ``periods``: cutoff, inactive, lapsed and never-active counts.

    Each account contributes one histogram entry: its ``months_inactive``
    clipped to the searched range (never-active accounts count for every
    period). The counts per period are then suffix sums over that histogram,
    so no account row is paired with any period row and the cost does not
    grow with the number of periods.
    """
    lo, hi = periods.start, periods.stop - 1
    m = months_inactive(as_of)
    never = F.col("latest_activity").isNull()
    hist = (base.select(F.when(never, F.lit(hi))
                         .otherwise(F.greatest(F.least(m, F.lit(hi)), F.lit(lo - 1)))
                         .alias("months"),
                        never.alias("never"))
                .groupBy("months")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("never").alias("n_never")))
    grid = base.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("months"))
    # The grid and the histogram both have at most len(periods) + 1 rows.
    suffix = Window.orderBy(F.col("months").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = grid.join(F.broadcast(hist), "months", "left").select(
        "months",
        F.sum(F.coalesce("n", F.lit(0))).over(suffix).alias("inactive"),
        F.sum(F.coalesce("n_never", F.lit(0))).over(suffix).alias("never_active"))
    return per.select(
        "months",
        inactivity_cutoff_col(as_of, F.col("months")).alias("cutoff"),
        F.col("inactive").cast("bigint").alias("inactive"),
        (F.col("inactive") - F.col("never_active")).cast("bigint").alias("lapsed"),
        F.col("never_active").cast("bigint").alias("never_active"))


def inactivity_cutoff_col(as_of, months: Column) -> Column:
    """Cutoff for a period given as a column."""
    return F.add_months(F.lit(as_date(as_of)), -months).cast("timestamp_ntz")


def shortest_period_within(counts: DataFrame, budget: Column) -> DataFrame:
    """The smallest ``months`` whose ``inactive`` is at most ``budget``; one row, NULLs if none."""
    best = (counts.where(F.col("inactive") <= budget)
                  .agg(F.min_by(F.struct("months", "inactive"), F.col("months")).alias("b")))
    return best.select(F.col("b.months").cast("int").alias("months"),
                       F.col("b.inactive").cast("bigint").alias("inactive"))


def state_changes(local: DataFrame, known: DataFrame, before: dt.datetime,
                  after: dt.datetime, months: int = 3) -> DataFrame:
    """Local accounts whose inactivity changed between two instants.

    ``known`` has per author the latest activity known strictly before each
    instant, in columns ``at_before`` and ``at_after``. ``change`` is
    ``lapsed`` (active, then inactive) or ``reactivated``.
    """
    def inactive_at(col: str, t: dt.datetime) -> Column:
        cutoff = ntz(t) - F.make_ym_interval(F.lit(0), F.lit(months))
        return is_inactive(cutoff, F.col(col))

    joined = local.select("id").join(known.withColumnRenamed("profile_id", "id"), "id", "left")
    was, now = inactive_at("at_before", before), inactive_at("at_after", after)
    return (joined.where(was != now)
                  .select("id",
                          F.when(now, F.lit("lapsed")).otherwise(F.lit("reactivated")).alias("change"),
                          F.col("at_after").alias("latest_after")))


def monthly_inactive_trend(local_accounts: DataFrame, notices: DataFrame,
                           first: dt.date, last: dt.date, months: int = 3) -> DataFrame:
    """Per month start ``t``: local accounts signed up before ``t``, and those inactive at ``t``.

    An account is active at ``t`` when it has a notice in ``[t - months, t)``.
    A notice created in calendar month ``c`` makes its author active exactly
    at the ``months`` month starts after ``c``, so each author-month expands
    to a fixed number of rows; no account is paired with every month.
    ``local_accounts`` has ``id`` and the account's ``created``.
    """
    grid = (notices.sparkSession.createDataFrame([(first, last)], "a date, b date")
            .select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month")))
    # An account counts from the first month start strictly after its sign-up;
    # sign-ups before the first month all count from the first month on.
    signups = (local_accounts
               .select(F.greatest(F.add_months(F.trunc("created", "month"), 1), F.lit(first))
                       .alias("from_month"))
               .groupBy("from_month").agg(F.count(F.lit(1)).alias("n")))
    cumulative = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    accounts_at = (grid.join(F.broadcast(signups), grid.month == signups.from_month, "left")
                       .select("month", F.sum(F.coalesce("n", F.lit(0))).over(cumulative).alias("accounts")))
    author_months = (notices.where(F.col("created").isNotNull())
                            .select("profile_id", F.trunc("created", "month").alias("m"))
                            .distinct())
    active = (author_months
              .select(F.col("profile_id").alias("id"),
                      F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"), "m")
              .select("id", F.add_months("m", F.col("k")).alias("month"))
              .where(F.col("month").between(F.lit(first), F.lit(last)))
              .distinct()
              .join(local_accounts.select("id", F.col("created").alias("signed_up")), "id")
              .where(F.col("signed_up") < F.col("month").cast("timestamp_ntz"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("active")))
    return (accounts_at.join(F.broadcast(active), "month", "left")
                       .select("month", F.col("accounts").cast("bigint").alias("accounts"),
                               (F.col("accounts") - F.coalesce("active", F.lit(0))).cast("bigint").alias("inactive")))
