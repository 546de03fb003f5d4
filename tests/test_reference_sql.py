"""Each job equals its reference SQL (run in DuckDB) over the sf0.01 and odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import Row

from lullwatch.plans import (dormancy_sql, estimates, history_sql, incremental_sql,
                             quality_sql, reminders_sql, report_sql)

SQL = {**report_sql.SQL, **reminders_sql.SQL, **quality_sql.SQL, **incremental_sql.SQL,
       **dormancy_sql.SQL, **history_sql.SQL}
TABLES = ("profiles", "accounts", "notices", "reminder_requests", "mail_templates")


def normalized(rows):
    def cell(v):
        if isinstance(v, (dict, Row)):
            return tuple(sorted((v if isinstance(v, dict) else v.asDict()).items()))
        if isinstance(v, list):
            return [cell(x) for x in v]
        if isinstance(v, float):
            return round(v, 6)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_approximate_jobs_are_within_their_bounds(spark, tables):
    folder, con = tables
    exact = con.execute(report_sql.LOCAL_ACTIVITY + """
        SELECT count(*) FILTER (WHERE true), count(*) FILTER (WHERE latest_activity IS NULL) FROM inactive
    """).fetchone()
    est = estimates.approx_inactive_count(spark, folder).first()
    assert abs(est["inactive_estimate"] - exact[0]) <= 0.02 * exact[0]
    assert abs(est["never_active_estimate"] - exact[1]) <= 0.02 * exact[1]

    monthly = dict(con.execute("""
        SELECT CAST(date_trunc('month', created) AS DATE), count(DISTINCT profile_id)
        FROM notices WHERE created IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["month"]: r["active_profiles"] for r in estimates.approx_monthly_active_profiles(spark, folder).collect()}
    assert set(got) == set(monthly)
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in monthly.items())

    values = sorted(v for (v,) in con.execute(report_sql.LOCAL_ACTIVITY +
                    "SELECT latest_activity FROM base WHERE latest_activity IS NOT NULL").fetchall())
    n = len(values)
    for row in estimates.approx_latest_activity_quantiles(spark, folder).collect():
        lo = sum(v < row["value"] for v in values) + 1
        hi = sum(v <= row["value"] for v in values)
        target = row["q"] * n
        assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1

    counts = dict(con.execute("SELECT profile_id, count(DISTINCT notice_id) FROM notices GROUP BY 1").fetchall())
    total = con.execute("SELECT count(DISTINCT notice_id) FROM notices").fetchone()[0]
    top = {r["profile_id"]: r["notices_estimate"] for r in estimates.approx_top_posters(spark, folder).collect()}
    assert {p for p, c in counts.items() if c > 0.01 * total} <= set(top)
    assert all(counts[p] >= 0.005 * total and abs(top[p] - counts[p]) <= 0.001 * total for p in top)
