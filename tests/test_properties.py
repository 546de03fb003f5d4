"""Properties that hold for any input: monotone periods, partitions, pages, one status each."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from lullwatch.functions.columns import fold_text, inactivity_months
from lullwatch.operators import inactivity
from lullwatch.plans import reminders, report

AS_OF = dt.date(2026, 10, 1)


def test_raising_the_period_never_adds_an_account(spark, sf001):
    previous = None
    for months in (0, 1, 3, 6, 12, 24):
        current = {r["id"] for r in report.inactive_local_accounts(spark, sf001, AS_OF, months).collect()}
        if previous is not None:
            assert current <= previous
        previous = current


def test_lapsed_and_never_active_partition_the_report(spark, sf001):
    inactive = {r["id"] for r in report.inactive_local_accounts(spark, sf001).collect()}
    lapsed = {r["id"] for r in report.lapsed_accounts(spark, sf001).collect()}
    never = {r["id"] for r in report.never_active_accounts(spark, sf001).collect()}
    assert lapsed | never == inactive and not lapsed & never
    reach = {r["id"] for r in report.reachable_inactive_accounts(spark, sf001).collect()}
    unreach = {r["id"] for r in report.unreachable_inactive_accounts(spark, sf001).collect()}
    assert reach | unreach == inactive and not reach & unreach


def test_pages_concatenate_to_the_report(spark, sf001, scratch):
    full = [r["id"] for r in report.inactivity_report(spark, sf001, out=scratch).orderBy("position").collect()]
    pages, page = [], 1
    while True:
        rows = [r["id"] for r in report.inactivity_report_page(spark, sf001, page=page, size=97)
                .orderBy("position").collect()]
        if not rows:
            break
        pages += rows
        page += 1
    assert pages == full


def test_every_request_gets_exactly_one_status(spark, sf001):
    statuses = reminders.reminder_request_status(spark, sf001)
    counts = {r["status"]: r["requests"] for r in reminders.reminder_status_counts(spark, sf001).collect()}
    assert statuses.count() == statuses.select("request_id").distinct().count() == sum(counts.values())
    assert set(counts) <= {"unknown_sender", "unknown_recipient", "no_email", "self", "queued"}


@hsettings(max_examples=60, deadline=None)
@given(latest=st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
       as_of=st.dates(min_value=dt.date(2005, 1, 1), max_value=dt.date(2030, 12, 31)))
def test_months_inactive_matches_a_search(spark, latest, as_of):
    got = spark.range(1).select(
        inactivity.months_inactive(as_of, F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz")).alias("m")
    ).first()["m"]

    def cutoff(m):
        return spark.range(1).select(
            F.add_months(F.lit(as_of), -m).cast("timestamp_ntz").alias("c")).first()["c"]

    assert latest < cutoff(got) and not latest < cutoff(got + 1)


def test_integer_period_parsing():
    assert [inactivity_months(v) for v in (3, "12", "-2", "0", None, "abc", "3.5", "012", True)] == \
        [3, 12, -2, 0, 3, 3, 3, 3, 3]


def test_folding():
    # Made-up nicknames as typed: padded, upper case, full-width.
    assert fold_text("  Bo\t") == "bo"
    assert fold_text("ＡＤＡ") == "ada"
    assert fold_text("　ivy　") == "ivy"
    assert fold_text(None) is None
