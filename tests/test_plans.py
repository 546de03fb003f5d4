"""Physical-plan checks: pushdown, pruning, aggregation placement, no Python in hot paths."""

from __future__ import annotations
from lullwatch.plans import estimates, reminders, report


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_aggregates_notices_before_joining(spark, sf001):
    text = report.local_profile_activity(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate over notices sits below the join with the profiles.
    assert text.index("Aggregate") > text.index("Join")


def test_report_reads_two_notice_columns_and_no_python(spark, sf001):
    text = plan(report.report_rows(spark, sf001))
    assert "ReadSchema: struct<profile_id:bigint,created:timestamp_ntz>" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_recent_activity_filter_reaches_the_scan(spark, sf001):
    text = plan(estimates.approx_inactive_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(created), GreaterThanOrEqual(created," in text


def test_shallow_page_is_a_top_k(spark, sf001):
    page = report.inactivity_report_page(spark, sf001, page=2, size=20)
    assert "TakeOrderedAndProject" in plan(page)


def test_templates_are_broadcast(spark, sf001):
    text = plan(reminders.compose_outbox(spark, sf001))
    assert "BroadcastHashJoin" in text
