"""When an account began to post less: change points in its monthly number of notices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-6  # cuttings whose costs differ by no more are equally good
ACCOUNTS = 256  # accounts cut side by side


def _costs(notices: np.ndarray, months: np.ndarray) -> np.ndarray:
    """Cost of stretches: small where the months of a stretch are alike."""
    return -notices * np.log(np.maximum(notices, 1) / months)


def best_cuts(counts: np.ndarray, starts: np.ndarray) -> list[list[int]]:
    """Where to cut each row of ``counts``, whose series begins at ``starts``, into stretches of steady rates.

    The cheapest cutting of every beginning of a series follows from those of
    shorter ones. Each cut costs twice the logarithm of the series' length. Among
    equally good cuttings, the one with the longest last stretch is taken, then
    with the longest before it, and so on.
    """
    rows, months = counts.shape
    sums = np.hstack([np.zeros((rows, 1)), counts.cumsum(axis=1)])
    price = 2 * np.log(months - starts)
    least = np.full((rows, months + 1), np.inf)
    least[np.arange(rows), starts] = -price  # the first stretch needs no cut
    for end in range(1, months + 1):
        total = least[:, :end] + _costs(sums[:, end:end + 1] - sums[:, :end], end - np.arange(end)) + price[:, None]
        least[:, end] = np.minimum(least[:, end], total.min(axis=1))
    found = []
    for row in range(rows):
        end, allowed, cuts = months, least[row, months] + TIE, []
        while end > starts[row]:
            stretch = _costs(sums[row, end] - sums[row, :end], end - np.arange(end)) + price[row]
            begin = int(np.argmax(least[row, :end] + stretch <= allowed))
            allowed = max(allowed - stretch[begin], least[row, begin])
            end = begin
            cuts.append(begin)
        found.append(cuts[-2::-1])  # the last one is the start of the series
    return found


def posting_rate_drops(local: DataFrame, notices: DataFrame, last_month: dt.date) -> DataFrame:
    """``(id, month, rate_before, rate_after)`` for each cut after which an account in ``local`` posts less.

    A series runs from the month of the first notice through ``last_month``.
    An author is reduced to one number per month before its series is put together.
    """
    end = last_month.year * 12 + last_month.month  # months are counted from January of the year 0
    month = (F.year("created") * 12 + F.month("created") - 1).alias("month")
    series = notices.where(F.col("created").isNotNull()).groupBy(F.col("profile_id").alias("id"), month) \
        .agg(F.count_distinct("notice_id").alias("notices")).where(F.col("month") < end) \
        .join(local.select("id"), "id", "left_semi") \
        .groupBy("id").agg(F.collect_list(F.struct("month", "notices")).alias("months"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pa.Table.from_batches([whole]).to_batches(ACCOUNTS)):
            rows = [[(m["month"], m["notices"]) for m in months] for months in batch.column("months").to_pylist()]
            firsts = np.array([min(months)[0] for months in rows], np.int64)
            origin = int(firsts.min(initial=end))
            counts = np.zeros((len(rows), end - origin))
            for row, months in enumerate(rows):
                for at, number in months:
                    counts[row, at - origin] = number
            drops = []
            for i, series, first, cuts in zip(batch.column("id").to_pylist(), counts, firsts - origin, best_cuts(counts, firsts - origin)):
                edges = [int(first), *cuts, end - origin]
                means = [float(series[a:b].mean()) for a, b in zip(edges, edges[1:])]
                drops += [(i, dt.date((cut + origin) // 12, (cut + origin) % 12 + 1, 1), before, after)
                          for cut, before, after in zip(cuts, means, means[1:]) if after < before]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*drops) if drops else [[]] * 4, (pa.int64(), pa.date32(), pa.float64(), pa.float64()))],
                ["id", "month", "rate_before", "rate_after"])

    return series.mapInArrow(run, "id long, month date, rate_before double, rate_after double")
