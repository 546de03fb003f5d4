"""Stored results survive stopped jobs, empty results and tables made of several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lullwatch.functions.columns import activity_label
from lullwatch.operators import reactivation
from lullwatch.plans import nightly, reminders, report
from lullwatch.sources import schemas
from lullwatch.sources.tables import load
from lullwatch.sources.versions import finished, publish
from lullwatch.streaming import notices, requests


@pytest.fixture()
def folder_tables(spark, edge_dir, scratch):
    """The edge-case tables with several files per table."""
    for name in schemas.BY_NAME:
        spark.read.parquet(f"{edge_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_unfinished_versions_are_not_seen(spark, scratch):
    rows = spark.range(3)
    first = publish(spark, f"{scratch}/t", {"rows": rows})
    rows.write.parquet(f"{scratch}/t/version-00000002/rows")  # a job stopped before its marker
    assert [p.rpartition("/")[2] for p in finished(spark, f"{scratch}/t")] == [first.rpartition("/")[2]]
    last = publish(spark, f"{scratch}/t", {"rows": rows.where("false")})
    assert last.endswith("3") and spark.read.parquet(f"{finished(spark, f'{scratch}/t')[0]}/rows").count() == 0


def test_stopped_batch_loses_and_doubles_nothing(spark, edge_dir, scratch):
    batch = load(spark, edge_dir, "reminder_requests")
    # A made-up stop: files of the batch are in place, its marker is not.
    batch.select("request_id").write.parquet(f"{scratch}/batch=1/version-00000001/requests")
    for _ in range(2):
        reminders.process_request_batch(spark, edge_dir, batch, "1", scratch)
    assert reminders.batch_outbox(spark, scratch).count() == reminders.compose_outbox(spark, edge_dir).count() > 0


def test_nightly_rerun_without_messages(spark, folder_tables, tmp_path):
    counts = lambda: {r["output"]: r["row_count"] for r in nightly.nightly_dormancy_run(
        spark, folder_tables, out_dir=f"{tmp_path}/out").collect()}
    assert counts()["outbox"] > 0
    table = f"{folder_tables}/reminder_requests.parquet"
    spark.read.parquet(table).limit(0).write.mode("overwrite").parquet(table)
    assert counts()["outbox"] == 0


def test_streams_read_tables_of_several_files(spark, edge_dir, folder_tables):
    for job in (requests.request_status_stream, requests.reminder_outbox_stream,
                notices.latest_activity_stream, notices.inactivity_report_stream):
        found, expected = job(spark, folder_tables), job(spark, edge_dir)
        key = found.columns[:2]
        assert sorted(map(str, found.select(key).collect())) == sorted(map(str, expected.select(key).collect())) != []


def test_days_on_which_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        time = lambda text: F.lit(text).cast("timestamp_ntz")
        assert spark.range(1).select(activity_label(time("2026-03-29 02:30:00.5"))).first()[0] == "2026-03-29 02:30:00"
        asked = spark.range(1).select(F.lit(1).alias("request_id"), F.lit(5).alias("recipient_id"),
                                      time("2026-10-25 00:30:00").alias("requested_at"))
        posts = spark.range(1).select(F.lit(5).alias("profile_id"), time("2026-10-25 23:10:00").alias("created"))
        assert str(reactivation.first_post_after(asked, posts).first()["first_post_after"]) == "2026-10-25 23:10:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_pages_are_replaced_together(spark, edge_dir, scratch):
    pages = report.report_pages_written(spark, edge_dir, as_of="2024-05-31", size=2, out=scratch)
    sizes = [row["count"] for row in pages.groupBy("page").count().orderBy("page").collect()]
    assert len(sizes) > 1 and set(sizes[:-1]) == {2} and sizes[-1] in (1, 2)
    # No account is inactive long before the first sign-up but those that never posted.
    later = report.report_pages_written(spark, edge_dir, as_of="2000-01-01", size=50, out=scratch)
    assert [row["latest_activity"] for row in later.collect()] == [None, None]
    assert report.written_report_pages(spark, scratch).count() == 2


def test_no_inactive_account_gives_no_pages(spark, edge_dir, scratch):
    for name in ("profiles", "notices"):
        spark.read.parquet(f"{edge_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{edge_dir}/accounts.parquet").where("false").write.parquet(f"{scratch}/accounts.parquet")
    report.report_pages_written(spark, edge_dir, out=f"{scratch}/pages")
    assert report.report_pages_written(spark, scratch, out=f"{scratch}/pages").count() == 0


def test_campaign_needs_a_known_sender(spark, edge_dir, scratch):
    with pytest.raises(ValueError, match="no account"):
        reminders.inactive_reminder_campaign_outbox(spark, edge_dir, sender_id=12345, out=scratch)
    assert not finished(spark, f"{scratch}/run_date=*")
