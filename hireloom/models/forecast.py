"""Forecast daily applications as a per-source linear trend times a shared weekly seasonality."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import round_estimate
from hireloom.functions.text import fill_null
from hireloom.operators.tallies import sum_by
from hireloom.sources.scratch import materialize

HORIZON_DAYS = 14
# Age at which an observation gets half the weight of the most recent day.
HALF_LIFE_DAYS = 21
# A source's trend is fitted from its first application, over at least this many days.
MIN_TREND_DAYS = 28
# Pseudo-count of applications that shrinks each weekday's seasonal factor towards 1.
SEASONALITY_PRIOR = 20


def forecast_applications(
    counts: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the `forecast` and `actual` applications per source and day from `start_date` on.

    The model is fitted only on days before `start_date`, and only sources seen then are forecast.
    """
    offset = F.col("offset")
    applications = F.col("applications")
    daily = sum_by(
        counts, "source", F.datediff("day", F.lit(start_date)).alias("offset")
    )
    daily = materialize(daily.drop("board_applications"))
    history = daily.filter(offset < 0)
    seasonality = F.lit(_estimate_weekly_seasonality(history).tolist())

    trend = F.greatest(F.col("level") + F.col("slope") * offset, F.lit(0.0))
    return (
        _fit_trends(history, seasonality)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .join(daily, ["source", "offset"], "left")
        .select(
            "source",
            F.date_add(F.lit(start_date), offset).alias("day"),
            round_estimate(trend * F.get(seasonality, offset % 7)).alias("forecast"),
            fill_null(applications, 0).alias("actual"),
        )
    )


def _recency_weight(offset: Column | np.ndarray) -> Column | np.ndarray:
    """Weight a day with Gaussian decay, as distant days have the most leverage on a linear fit."""
    return 0.5 ** ((offset / HALF_LIFE_DAYS) ** 2)


def _fit_trends(history: DataFrame, seasonality: Column) -> DataFrame:
    """Fit a seasonally adjusted `level` and `slope` per source by weighted least squares.

    Days without applications contribute nothing to the application sums, so they count as zeros
    without needing rows of their own.
    """
    offset = F.col("offset")
    weighted = F.col("applications") * _recency_weight(offset)
    sums = history.groupBy("source").agg(
        F.sum(weighted).alias("y"),
        F.sum(weighted * offset).alias("yt"),
        F.sequence(F.least(F.min(offset), F.lit(-MIN_TREND_DAYS)), F.lit(-1)).alias(
            "days"
        ),
    )

    def moment(power: int) -> Column:
        def add_term(acc: Column, day: Column) -> Column:
            return (
                acc
                + F.get(seasonality, F.pmod(day, 7)) * _recency_weight(day) * day**power
            )

        return F.aggregate("days", F.lit(0.0), add_term)

    y, yt, w, wt, wtt = map(F.col, ("y", "yt", "w", "wt", "wtt"))
    slope = (w * yt - wt * y) / (w * wtt - wt * wt)
    return sums.withColumns({"w": moment(0), "wt": moment(1), "wtt": moment(2)}).select(
        "source", ((y - slope * wt) / w).alias("level"), slope.alias("slope")
    )


def _estimate_weekly_seasonality(history: DataFrame) -> np.ndarray:
    """Estimate a seasonal factor per offset modulo 7, relative to a centered 7-day moving average.

    Sources are aggregated first, so only one row per calendar day is collected to the driver.
    """
    totals_by_offset = dict(sum_by(history, "offset").collect())
    offsets = np.arange(min(totals_by_offset, default=0), 0)
    if len(offsets) < 7:
        return np.ones(7)
    totals = np.array(
        [totals_by_offset.get(offset, 0) for offset in offsets], dtype=float
    )
    moving_avg = np.convolve(totals, np.ones(7) / 7, "valid")
    weekday = offsets[3:-3] % 7
    weight = _recency_weight(offsets[3:-3])
    # Rescale to the effective sample size; otherwise weights below one would strengthen the prior.
    weight *= weight.sum() / (weight @ weight)
    observed = np.bincount(weekday, totals[3:-3] * weight, minlength=7)
    expected = np.bincount(weekday, moving_avg * weight, minlength=7)
    return (observed + SEASONALITY_PRIOR) / (expected + SEASONALITY_PRIOR)
