"""Incremental and streaming jobs: idempotent merges, restarts, exactly-once outputs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from lullwatch.operators import activity
from lullwatch.plans import incremental, reminders
from lullwatch.sources import schemas
from lullwatch.sources.changes import ChangeLog
from lullwatch.sources.keyed import KeyedTable
from lullwatch.sources.tables import load
from lullwatch.streaming import notices as notice_streams
from lullwatch.streaming import requests as request_streams


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_merging_a_batch_twice_changes_nothing(spark, sf001, scratch):
    notices = load(spark, sf001, "notices", ["profile_id", "created", "modified"])
    store = KeyedTable(spark, f"{scratch}/latest", "profile_id", incremental.LATEST_SCHEMA)
    store.create(activity.latest_activity(incremental.modified_window(notices, until=incremental.DEFAULT_SPLIT)))
    batch = incremental.modified_window(notices, since=incremental.DEFAULT_SPLIT)
    incremental.merge_latest_activity(store, batch)
    once = rows(store.read(), "profile_id")
    incremental.merge_latest_activity(store, batch)
    assert rows(store.read(), "profile_id") == once
    assert once == rows(activity.latest_activity(notices.select("profile_id", "created")), "profile_id")


def test_report_merge_only_removes_or_raises(spark, sf001, scratch):
    whole = rows(incremental.inactivity_report_upsert(spark, sf001, split=dt.datetime(2030, 1, 1),
                                                      path=f"{scratch}/all"), "id")
    merged = rows(incremental.inactivity_report_upsert(spark, sf001, split=dt.datetime(2026, 7, 1),
                                                       path=f"{scratch}/early"), "id")
    assert merged == whole
    again = rows(incremental.inactivity_report_upsert(spark, sf001, split=dt.datetime(2026, 7, 1),
                                                      path=f"{scratch}/early"), "id")
    assert again == merged


def test_deleting_every_row(spark, scratch):
    # Made-up keyed rows, all of which are deleted.
    store = KeyedTable(spark, f"{scratch}/t", "id", incremental.REPORT_SCHEMA)
    store.create(spark.createDataFrame([(1, None), (2, None), (3, None)], incremental.REPORT_SCHEMA))
    doomed = spark.createDataFrame([(i, None) for i in (1, 2, 3)], incremental.REPORT_SCHEMA)
    store.merge(doomed, lambda n: F.col(f"old.{n}"), delete=F.lit(True))
    assert store.read().count() == 0


def split_files(src, name, folder, parts, keep=None):
    """Write table ``name`` as ``parts`` single Parquet files in row order, as if it arrived in pieces.

    Only the pieces numbered in ``keep`` are written (all by default).
    """
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        if keep is None or k in keep:
            pq.write_table(table.slice(k * step, step), f"{folder}/{name}-{k:03d}.parquet")


def test_latest_activity_stream_resumes_after_a_stop(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    store = ChangeLog(spark, f"{scratch}/work/table", "profile_id", incremental.LATEST_SCHEMA)
    checkpoint = f"{scratch}/work/checkpoint"
    # Two files arrive and the job catches up and stops; two more arrive and it restarts.
    split_files(sf001, "notices", landing, 4, keep={0, 1})
    stream = notice_streams.file_stream(spark, landing, schemas.NOTICES, "notices-*.parquet")
    notice_streams.start_latest_activity(stream, store, checkpoint).awaitTermination()
    partial = store.read().count()
    split_files(sf001, "notices", landing, 4, keep={2, 3})
    stream = notice_streams.file_stream(spark, landing, schemas.NOTICES, "notices-*.parquet")
    notice_streams.start_latest_activity(stream, store, checkpoint).awaitTermination()
    notices = load(spark, sf001, "notices", ["profile_id", "created"])
    assert 0 < partial <= store.read().count()
    assert rows(store.read(), "profile_id") == rows(activity.latest_activity(notices), "profile_id")


def test_outbox_stream_emits_each_request_once(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    split_files(sf001, "reminder_requests", landing, 3)
    for table in ("profiles", "accounts", "mail_templates"):
        pq.write_table(pq.read_table(os.path.join(sf001, f"{table}.parquet")), f"{landing}/{table}.parquet")
    work = f"{scratch}/work"
    first = request_streams.reminder_outbox_stream(spark, landing, work_dir=work,
                                                   pattern="reminder_requests-*.parquet").count()
    # A made-up late redelivery: the first file arrives again under another name.
    pq.write_table(pq.read_table(f"{landing}/reminder_requests-000.parquet"),
                   f"{landing}/reminder_requests-009.parquet")
    out = request_streams.reminder_outbox_stream(spark, landing, work_dir=work,
                                                 pattern="reminder_requests-*.parquet")
    expected = reminders.compose_outbox(spark, sf001).count()
    assert first == expected
    assert out.count() == out.select("request_id").distinct().count() == expected


def test_batch_outbox_resumes_without_second_messages(spark, sf001, scratch):
    requests = load(spark, sf001, "reminder_requests")
    first = requests.where(F.col("request_id") % 2 == 0)
    rest = requests.where(F.col("request_id") % 2 == 1).unionByName(first.limit(50))
    out = f"{scratch}/outbox"
    reminders.process_request_batch(spark, sf001, first, "1", out)
    reminders.process_request_batch(spark, sf001, first, "1", out)  # rerun after a stop
    reminders.process_request_batch(spark, sf001, rest, "2", out)
    got = reminders.batch_outbox(spark, out)
    expected = reminders.compose_outbox(spark, sf001)
    assert got.count() == got.select("request_id").distinct().count() == expected.count()
