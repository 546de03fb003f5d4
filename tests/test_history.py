"""Posting rates, forecasts and backups against plain versions."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from lullwatch.operators import backups, rates
from lullwatch.plans import history, report
from lullwatch.sources.tables import load
from lullwatch.sources.versions import finished


def all_cuttings(counts):
    """The best cutting of a short series, found among all."""
    months, found = len(counts), []
    for n in range(months):
        for cuts in combinations(range(1, months), n):
            stretches = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, months))]
            cost = sum(-sum(s) * log(sum(s) / len(s)) if sum(s) else 0 for s in stretches) + 2 * log(months) * n
            found.append((cost, [-len(s) for s in reversed(stretches)], list(cuts)))
    least = min(cost for cost, *_ in found)
    return min(lengths_and_cuts for cost, *lengths_and_cuts in found if cost <= least + 1e-6)[1]


def test_cuts_equal_the_best_of_all_cuttings():
    # Made-up series with jumps, with ties, and of different lengths.
    draw = np.random.default_rng(8)
    counts = np.concatenate([draw.poisson(np.repeat(draw.uniform(0, 15, (60, 3)), 4, axis=1)), np.repeat([[9, 0, 9]], 4, axis=1),
                             np.full((1, 12), 3), np.eye(12, dtype=int)[:1]]).astype(float)
    starts = np.r_[draw.integers(0, 8, 60), 0, 0, 0]
    for row, start in enumerate(starts):
        counts[row, :start] = 0
    found = rates.best_cuts(counts, starts)
    assert [[cut - start for cut in cuts] for cuts, start in zip(found, starts)] \
        == [all_cuttings(row[start:].tolist()) for row, start in zip(counts, starts)]


def test_planted_drop_is_found_and_steady_accounts_have_none(spark):
    rows, number = [], 0
    for month in range(48):
        for account, notices in ((1, 20 if month < 30 else 2), (2, 7), (3, 2 if month < 30 else 20), (4, 20 if month < 30 else 0)):
            for _ in range(notices):
                rows += [(account, number, dt.datetime(2020 + month // 12, month % 12 + 1, 9))] * (1 + number % 2)
                number += 1
    notices = spark.createDataFrame(rows + [(5, -1, None), (6, -2, dt.datetime(2030, 1, 1))],
                                    "profile_id long, notice_id long, created timestamp_ntz")
    found = rates.posting_rate_drops(spark.range(9), notices, dt.date(2023, 12, 1)).collect()
    assert sorted(map(tuple, found)) == [(1, dt.date(2022, 7, 1), 20, 2), (4, dt.date(2022, 7, 1), 20, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_year_before(spark, data_dir, scale):
    found = history.inactive_forecast(spark, f"{data_dir}/{scale}").collect()
    assert len(found) == 12 * 12 and all(row["forecast"] >= 0 for row in found)
    assert all((row["actual"] is None) == (row["month"] > dt.date(2026, 10, 1)) for row in found)
    known = {r["month"]: r["inactive"] for r in report.monthly_inactive_trend(spark, f"{data_dir}/{scale}").collect()}
    judged = [row for row in found if row["made_on"] <= dt.date(2024, 12, 31)]
    error = sum(abs(row["forecast"] - row["actual"]) for row in judged)
    assert error <= 0.5 * sum(abs(known[row["month"].replace(year=row["month"].year - 1)] - row["actual"]) for row in judged)


def test_forecasts_see_nothing_later(spark, edge_dir):
    series = [(dt.date(2010 + m // 12, m % 12 + 1, 1), 5 * m + (m % 12)) for m in range(100)]
    made_on = spark.createDataFrame([(dt.date(2014, 10, 1),)], "made_on date")
    run = lambda rows: [row["forecast"] for row in history.forecast.forecast_months(
        spark.createDataFrame(rows, "month date, value long"), made_on).orderBy("month").collect()]
    assert run(series) == run([(m, v if m <= dt.date(2014, 10, 1) else 0) for m, v in series])
    assert history.inactive_forecast(spark, edge_dir).count() == 144


def test_backups_give_the_tables_back_and_must_be_complete(spark, data_dir, scratch, monkeypatch):
    tables = f"{data_dir}/odd"
    found = history.inactive_account_backups(spark, tables, out=f"{scratch}/good")
    ids = report.inactive_local_accounts(spark, tables).select("id")
    for name, column, key in (("profiles", "profile", "id"), ("accounts", "account", "id"), ("notices", None, "profile_id")):
        rows = found.select(F.explode("notices").alias("n")).select("n.*") if column is None else found.select(f"{column}.*")
        expected = load(spark, tables, name).join(ids.withColumnRenamed("id", key), key, "left_semi").distinct().select(rows.columns)
        assert rows.count() == expected.count() and rows.exceptAll(expected).count() == 0
    lacking = backups.account_backups
    monkeypatch.setattr(backups, "account_backups", lambda ids, profiles, accounts, notices: lacking(
        ids, profiles, accounts, notices.where("notice_id % 50 != 0")))
    with pytest.raises(backups.IncompleteBackup):
        history.inactive_account_backups(spark, tables, out=f"{scratch}/bad")
    assert not finished(spark, f"{scratch}/bad")
