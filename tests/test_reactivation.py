"""Who posted again: the forward lookup at its boundaries, and returns with and without a reminder."""

from __future__ import annotations

import datetime as dt
from lullwatch.operators.reactivation import first_post_after

T = dt.datetime(2026, 3, 10, 10, 30, 0)


def run(spark, posts):
    # Made-up requests and posts around one request time per case.
    requests = spark.createDataFrame([(i, i, T) for i in range(len(posts))],
                                     "request_id bigint, recipient_id bigint, requested_at timestamp_ntz")
    rows = [(i, p) for i, ps in enumerate(posts) for p in ps]
    notices = spark.createDataFrame(rows, "profile_id bigint, created timestamp_ntz")
    got = {r["request_id"]: r["first_post_after"] for r in first_post_after(requests, notices, 30).collect()}
    return [got[i] for i in range(len(posts))]


def test_boundaries(spark):
    m = dt.timedelta(minutes=1)
    cases = [
        [T + 15 * m, T + 40 * m],                      # same hour
        [T, T - m],                                    # equal time and earlier do not count
        [T, T + 150 * m],                              # later hour, same day
        [T + dt.timedelta(days=30)],                   # exactly at the horizon
        [T + dt.timedelta(days=30, seconds=1)],        # just past it
        [T + dt.timedelta(days=2), T + dt.timedelta(days=1, hours=23)],
        [],
        [None, T + dt.timedelta(hours=14)],            # NULL times are ignored; next day
    ]
    assert run(spark, cases) == [
        T + 15 * m, None, T + 150 * m, T + dt.timedelta(days=30), None,
        T + dt.timedelta(days=1, hours=23), None, T + dt.timedelta(hours=14)]
