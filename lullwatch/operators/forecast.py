"""Forecast of a monthly number by exponential smoothing with a trend and seasons."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 12  # months after which the seasons repeat
SEASONS_FROM = 36  # months of history from which seasons can be told from chance
# Weights of the newest month in the level, the trend and the season, and how much of the trend stays each month.
WEIGHTS = np.array(list(product((0.2, 0.4, 0.6, 0.8, 0.95), (0.02, 0.05, 0.1, 0.2, 0.4), (0.0, 0.1, 0.3), (0.9, 0.97, 1.0))))


def smooth(history: np.ndarray, horizon: int, weights: np.ndarray = WEIGHTS) -> np.ndarray:
    """The next ``horizon`` values after ``history``.

    All ``weights`` are tried side by side. In every month they forecast the
    ``horizon`` months that follow; those that were closest to what came are used.
    """
    if len(history) < SEASONS_FROM:
        weights = weights[weights[:, 2] == 0]
    for_level, for_trend, for_season, stays = weights.T
    level, trend = np.full(len(weights), history[0], float), np.zeros(len(weights))
    season = np.zeros((len(weights), SEASON))
    ahead = np.arange(1, horizon + 1)
    reach = np.cumsum(stays[:, None] ** ahead, axis=1)
    error = np.zeros(len(weights))
    for month, value in enumerate(history):
        now, before = month % SEASON, level
        if month:
            expected = level + stays * trend
            level = for_level * (value - season[:, now]) + (1 - for_level) * expected
            # The first steps set the trend, later ones correct it.
            weight = np.maximum(for_trend, 1 / (month + 1))
            trend = weight * (level - before) + (1 - weight) * stays * trend
            season[:, now] += for_season * (value - level - season[:, now])
        forecast = level[:, None] + reach * trend[:, None] + season[:, (month + ahead) % SEASON]
        came = history[month + 1:month + 1 + horizon]
        if month >= SEASON:
            error += np.abs(forecast[:, :len(came)] - came).sum(axis=1)
    return forecast[error.argmin()]


def forecast_months(series: DataFrame, made_on: DataFrame, horizon: int = SEASON) -> DataFrame:
    """``(made_on, month, forecast, actual)`` for the ``horizon`` months after each date in ``made_on``.

    ``series`` has one row per month start, ``(month, value)``. A forecast sees the
    months up to its own date only. ``actual`` is NULL where the series ends before.
    """
    def run(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("month")
        start = pd.Timestamp(history["made_on"].iloc[0])
        months = [(start + pd.DateOffset(months=n)).date() for n in range(1, horizon + 1)]
        return pd.DataFrame({"made_on": start.date(), "month": months,
                             "forecast": np.maximum(smooth(history["value"].to_numpy(float), horizon), 0.0)})

    known = series.join(F.broadcast(made_on), F.col("month") <= F.col("made_on"))  # both hold a row a month at most
    return known.groupBy("made_on").applyInPandas(run, "made_on date, month date, forecast double") \
        .join(series.withColumnRenamed("value", "actual"), "month", "left") \
        .select("made_on", "month", "forecast", "actual")
