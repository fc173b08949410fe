"""Forecast daily row counts to detect incomplete extracts.

The expected count is a linear trend multiplied by a weekday seasonality factor. Recent days have higher weights, and
a second fit suppresses the outliers (outages and spikes) found by the first. Spark aggregates the history into seven
rows of weighted sums, from which the coefficients are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from layerload.session import materialize

LOW_VOLUME_RATIO = 0.5

_HALF_LIFE_DAYS = 120
_MIN_DAYS_FOR_TREND = 28
_SOLVER_ITERATIONS = 5


@dataclass(frozen=True)
class VolumeModel:
    """A linear trend (``level`` rows on ``last_day``, plus ``slope`` per day) times weekday factors, Monday first."""

    last_day: date
    level: float = 0.0
    slope: float = 0.0
    weekday_factors: Sequence[float] = (1.0,) * 7

    def expected(self, day: Column) -> Column:
        trend = self.level + self.slope * F.datediff(day, F.lit(self.last_day))
        return F.greatest(
            trend * F.lit(list(self.weekday_factors))[F.weekday(day)], F.lit(0.0)
        )


def _solve_trend_and_seasonality(
    last_day: date, weekday_sums: Mapping[int, Row]
) -> VolumeModel:
    """Alternately solve for the least-squares trend and the weekday factors, holding the other fixed."""
    factors, level, slope = [1.0] * 7, 0.0, 0.0
    fit_trend = sum(row.days for row in weekday_sums.values()) >= _MIN_DAYS_FOR_TREND
    for _ in range(_SOLVER_ITERATIONS):
        n, x, xx = (
            sum(factors[w] ** 2 * row[name] for w, row in weekday_sums.items())
            for name in ("n", "x", "xx")
        )
        y, xy = (
            sum(factors[w] * row[name] for w, row in weekday_sums.items())
            for name in ("y", "xy")
        )
        if n <= 0:
            break
        determinant = n * xx - x * x
        slope = (n * xy - x * y) / determinant if fit_trend and determinant > 0 else 0.0
        level = (y - slope * x) / n
        for weekday, row in weekday_sums.items():
            trend_sum = level * row.n + slope * row.x
            factors[weekday] = row.y / trend_sum if trend_sum > 0 else 1.0
    return VolumeModel(last_day, level, slope, tuple(factors))


def _fit_weighted(
    daily_df: DataFrame, last_day: date, y: Column, sample_weight: Column | float = 1.0
) -> VolumeModel:
    x = F.datediff("day", F.lit(last_day)).cast("double")
    weight = F.pow(2.0, x / _HALF_LIFE_DAYS) * sample_weight
    terms = {
        "n": weight,
        "x": weight * x,
        "xx": weight * x * x,
        "y": weight * y,
        "xy": weight * x * y,
    }
    sums_df = daily_df.groupBy(F.weekday("day").alias("weekday")).agg(
        F.count("*").alias("days"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )
    return _solve_trend_and_seasonality(
        last_day, {row.weekday: row for row in sums_df.collect()}
    )


def _fill_missing_days(calendar_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    return calendar_df.join(daily_df, "day", "left").fillna({"rows": 0})


def fit_volume_model(daily_df: DataFrame, last_day: date) -> VolumeModel:
    """Fit a model to all daily counts (``day``, ``rows``) through ``last_day``. Missing days count as 0."""
    history_df = daily_df.filter(F.col("day") <= last_day)
    filled_df = _fill_missing_days(
        history_df.agg(
            F.explode(F.sequence(F.min("day"), F.lit(last_day))).alias("day")
        ),
        history_df,
    )
    actual = F.col("rows")
    # Cap counts in the first fit; a single spike could otherwise skew it until normal days look like outliers.
    p90_rows = history_df.agg(F.percentile_approx(actual, 0.9)).collect()[0][0] or 0
    expected = _fit_weighted(
        filled_df, last_day, F.least(actual, F.lit(2 * p90_rows))
    ).expected(F.col("day"))
    # Small counts have high relative variance, so an outlier's deviation must also exceed Poisson noise.
    is_outlier = F.abs(actual - expected) > F.greatest(
        expected * LOW_VOLUME_RATIO, 4 * F.sqrt(expected + 1)
    )
    # Impute outliers with the expected count and keep a small weight, in case their weekday has no other samples.
    sample_weight = F.when(is_outlier, 0.001).otherwise(1.0)
    return _fit_weighted(
        filled_df,
        last_day,
        F.when(is_outlier, expected).otherwise(actual),
        sample_weight,
    )


def check_daily_volume(
    df: DataFrame, time_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Return ``actual_rows``, ``expected_rows`` and ``is_short`` per ``day``, forecast from data before the period."""
    daily_df = materialize(
        df.groupBy(F.col(time_col).cast("date").alias("day")).agg(
            F.count("*").alias("rows")
        )
    )
    model = fit_volume_model(daily_df, first_day - timedelta(days=1))
    period_days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    expected = model.expected(F.col("day"))
    return _fill_missing_days(
        df.sparkSession.range(1, numPartitions=1).select(period_days), daily_df
    ).select(
        "day",
        F.col("rows").alias("actual_rows"),
        expected.alias("expected_rows"),
        (F.col("rows") < expected * LOW_VOLUME_RATIO).alias("is_short"),
    )
