"""Hand-made edge cases: cutoff boundary, month ends, ties, falsy emails, pages, guard order."""

from __future__ import annotations

import datetime as dt

import pytest

from lullwatch.plans import quality, reminders, report
from lullwatch.sources.tables import DuplicateKey, MissingDefault, SchemaMismatch, load, read_table
from lullwatch.sources import schemas

AS_OF = dt.date(2024, 5, 31)


def ids(df, order_by="position"):
    return [r["id"] for r in df.orderBy(order_by).collect()]


@pytest.mark.parametrize("months, expected", [
    (3, [4, 5, 6, 7, 2]),
    (12, [4, 5]),
    (0, [4, 5, 6, 7, 2, 3, 1]),
    (-12, [4, 5, 6, 7, 2, 3, 1, 9]),
])
def test_report_order_and_membership(spark, edge_dir, scratch, months, expected):
    got = report.inactivity_report(spark, edge_dir, as_of=AS_OF, months=months, out=scratch)
    assert ids(got) == expected
    assert [r["position"] for r in got.orderBy("position").collect()] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("bad", [None, "abc", "3.5", "012"])
def test_invalid_period_means_three_months(spark, edge_dir, scratch, bad):
    got = report.inactivity_report(spark, edge_dir, as_of=AS_OF, months=bad, out=scratch)
    assert ids(got) == [4, 5, 6, 7, 2]


def test_report_columns(spark, edge_dir, scratch):
    rows = {r["id"]: r for r in report.inactivity_report(spark, edge_dir, as_of=AS_OF, out=scratch).collect()}
    assert rows[4]["activity_label"] == "NEVER" and rows[4]["contact_action"] == "no_email"
    assert rows[5]["contact_action"] == "no_email"      # empty email
    assert rows[6]["contact_action"] == "no_email"      # the falsy "0"
    assert rows[7]["contact_action"] == "remind"
    assert rows[2]["activity_label"] == "2024-02-28 23:59:59"
    assert rows[2]["display_name"] is None and rows[2]["language"] == "de"
    assert all(r["can_delete"] is False for r in rows.values())


def test_rerun_replaces_stored_partition(spark, edge_dir, scratch):
    report.inactivity_report(spark, edge_dir, as_of=AS_OF, months=3, out=scratch)
    report.inactivity_report(spark, edge_dir, as_of=AS_OF, months=3, out=scratch)
    report.inactivity_report(spark, edge_dir, as_of=AS_OF, months=12, out=scratch)
    stored = report.stored_reports(spark, scratch)
    assert stored.where("months = 3").count() == 5
    assert stored.where("months = 12").count() == 2


@pytest.mark.parametrize("page, size, expected, has_prev, has_next, is_empty", [
    (1, 2, [4, 5], False, True, False),
    (2, 2, [6, 7], True, True, False),
    (3, 2, [2], True, False, False),
    (4, 2, [], True, False, True),
    (1, 5, [4, 5, 6, 7, 2], False, False, False),
    (0, 2, [4, 5], False, True, False),
])
def test_pages(spark, edge_dir, page, size, expected, has_prev, has_next, is_empty):
    got = report.inactivity_report_page(spark, edge_dir, as_of=AS_OF, page=page, size=size)
    assert ids(got) == expected
    info = report.report_page_info(spark, edge_dir, as_of=AS_OF, page=page, size=size).first()
    assert (info["n_rows"], info["has_prev"], info["has_next"], info["is_empty"]) == \
        (len(expected), has_prev, has_next, is_empty)


def test_page_index(spark, edge_dir):
    got = report.report_page_index(spark, edge_dir, as_of=AS_OF, size=2).orderBy("position").collect()
    assert [(r["id"], r["page"]) for r in got] == [(4, 1), (5, 1), (6, 2), (7, 2), (2, 3)]


def test_lists(spark, edge_dir):
    assert sorted(ids(report.lapsed_accounts(spark, edge_dir, as_of=AS_OF), "id")) == [2, 6, 7]
    assert sorted(ids(report.never_active_accounts(spark, edge_dir), "id")) == [4, 5]
    assert sorted(ids(report.reachable_inactive_accounts(spark, edge_dir, as_of=AS_OF), "id")) == [2, 7]
    assert sorted(ids(report.unreachable_inactive_accounts(spark, edge_dir, as_of=AS_OF), "id")) == [4, 5, 6]
    assert ids(quality.profiles_without_account(spark, edge_dir), "id") == [8]
    assert ids(quality.accounts_without_profile(spark, edge_dir), "id") == [10]
    latest = {r["profile_id"]: r["latest_activity"] for r in report.latest_activity(spark, edge_dir).collect()}
    assert latest[99] == dt.datetime(2020, 1, 1) and latest[5] is None
    assert latest[9] == dt.datetime(2025, 1, 1)


def test_request_statuses(spark, edge_dir):
    got = {r["request_id"]: (r["status"], r["recipient_id"])
           for r in reminders.reminder_request_status(spark, edge_dir).collect()}
    assert got == {
        1: ("queued", 2), 2: ("queued", 2), 3: ("self", 1), 4: ("no_email", 5), 5: ("no_email", 6),
        6: ("no_email", 4), 7: ("unknown_recipient", None), 8: ("unknown_recipient", None),
        9: ("unknown_sender", None), 10: ("queued", 3), 11: ("queued", 7)}


def test_messages(spark, edge_dir, scratch):
    out = reminders.reminder_outbox(spark, edge_dir, base_url="https://example.org", out=f"{scratch}/outbox")
    got = {r["request_id"]: r for r in out.collect()}
    assert sorted(got) == [1, 2, 10, 11]
    assert got[1]["subject"] == "Nachricht von ada"
    assert got[1]["body"] == "Besuche https://example.org/bo/all, denn Ada A [ada] vermisst dich."
    assert got[2]["body"] == got[1]["body"]
    assert got[10]["subject"] == "A note from bo"
    assert got[10]["body"] == "bo [bo] misses your updates. Visit https://example.org/cy/all (automated message)"
    assert got[11]["body"] == "cy [cy] misses your updates. Visit https://example.org/gus/all (automated message)"
    assert got[11]["language"] == "en" and got[1]["language"] == "de"
    assert got[1]["headers"] == {"type": "nudge", "target": "bo", "source": "ada", "domain": "social.example"}
    # A rerun of the same batch returns the stored messages and writes nothing new.
    again = reminders.reminder_outbox(spark, edge_dir, base_url="https://example.org", out=f"{scratch}/outbox")
    assert again.count() == 4


def test_templates_must_have_default(spark, edge_dir):
    from lullwatch.sources.tables import check_templates
    templates = load(spark, edge_dir, "mail_templates")
    with pytest.raises(MissingDefault):
        check_templates(templates.where("language <> 'en'"), "en")


def test_template_check_counts_rows_and_rejects_repeated_languages(spark, edge_dir):
    from lullwatch.sources.tables import check_templates
    templates = load(spark, edge_dir, "mail_templates")
    assert check_templates(templates, "en") == templates.count()
    with pytest.raises(DuplicateKey, match="language"):
        check_templates(templates.unionByName(templates), "en")
    with pytest.raises(MissingDefault):
        check_templates(templates.limit(0), "en")


def test_duplicate_keys_fail_before_writing(spark, edge_dir, scratch):
    from lullwatch.sources.tables import assert_unique
    accounts = load(spark, edge_dir, "accounts")
    with pytest.raises(DuplicateKey):
        assert_unique(accounts.unionByName(accounts), "nickname", "accounts")


def test_key_checks_of_two_columns_name_the_repeating_one(spark):
    from lullwatch.sources.tables import assert_unique_columns
    # Made-up accounts: ids are unique, one nickname repeats.
    accounts = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, "ann"), (4, None)],
                                     "id bigint, nickname string")
    with pytest.raises(DuplicateKey, match="nickname"):
        assert_unique_columns(accounts, ["id", "nickname"], "accounts")
    assert_unique_columns(accounts.where("id <> 3"), ["id", "nickname"], "accounts")
    # Two NULL nicknames repeat too, as a plain grouping on the column would find.
    with pytest.raises(DuplicateKey, match="nickname"):
        assert_unique_columns(accounts.where("id <> 3").unionByName(
            spark.createDataFrame([(5, None)], "id bigint, nickname string")), ["id", "nickname"], "accounts")


def test_schema_mismatch_is_rejected(spark, scratch):
    # A made-up file whose created column is text instead of a timestamp.
    spark.createDataFrame([(1, 2, "yesterday")], "notice_id bigint, profile_id bigint, created string") \
        .write.parquet(f"{scratch}/notices.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch}/notices.parquet", schemas.NOTICES)


def test_self_requests_and_localize(spark, edge_dir):
    from lullwatch.operators import reminders as ops
    accounts = load(spark, edge_dir, "accounts")
    statused = ops.request_status(load(spark, edge_dir, "reminder_requests"), accounts,
                                  load(spark, edge_dir, "profiles"))
    kept = {r["request_id"] for r in ops.drop_self_requests(statused).collect()}
    assert 3 not in kept and 6 not in kept and 9 not in kept and {1, 2, 4, 5, 10, 11} <= kept
    localized = ops.localize(ops.accepted(statused), load(spark, edge_dir, "mail_templates"))
    langs = {r["request_id"]: (r["language"], r["footer"]) for r in localized.collect()}
    assert langs[1] == ("de", None) and langs[11] == ("en", " (automated message)")
