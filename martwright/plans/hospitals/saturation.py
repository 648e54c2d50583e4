"""Saturating growth forecast, an alternative to capping a linear trend.

A grid of logistic curves is fitted to each country's counts, and the forecast is the mean of the curves
weighted by goodness of fit. Averaging avoids overfitting a short series to one saturation level, and a
heavy-tailed error model makes the fit robust to outliers such as mistyped counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.plans.hospitals.panel import get_latest_counts

# Parameter grid: annual growth rate (negative for decline) and share of the saturation level at the last report.
# A long series tightly constrains the rate, so a coarser grid would bias the saturation level to compensate.
_GROWTH_RATE_GRID = (*np.linspace(-0.4, -0.1, 4), *np.linspace(0.1, 0.7, 31))
_SATURATION_SHARE_GRID = (*np.linspace(0.05, 0.95, 19), 0.98, 0.995)

# Error model: Student's t residuals, with variance from rounding plus noise proportional to the count.
_DEGREES_OF_FREEDOM = 4
_ROUNDING_VARIANCE = 0.15
_RELATIVE_NOISE = 0.04
_REWEIGHTING_ITERATIONS = 3


def forecast_with_saturation(
    reports: DataFrame,
    last_training_year: int = 2019,
    horizon: int = 3,
    min_training_years: int = 5,
) -> DataFrame:
    """Forecast the years after ``last_training_year`` for each country with enough training data.

    The output includes ``predicted``, the ``actual`` count where available, and ``last_known``, the
    naive last-value baseline. Each country's series has one entry per year.
    """
    year = F.col("report_year")
    observation = F.struct("report_year", "hospitals")
    country_series = (
        get_latest_counts(reports.where(year <= last_training_year + horizon))
        .where("hospitals >= 0")
        .groupBy("country")
        .agg(
            F.sort_array(
                F.collect_list(F.when(year <= last_training_year, observation))
            ).alias("training"),
            F.map_from_entries(
                F.collect_list(F.when(year > last_training_year, observation))
            ).alias("actuals"),
        )
        .where(F.size("training") >= min_training_years)
    )
    target_years = range(last_training_year + 1, last_training_year + horizon + 1)
    predictions = _extrapolate(
        F.col("training.report_year"), F.col("training.hospitals"), target_years
    )
    return (
        country_series.select("*", F.posexplode(predictions).alias("step", "predicted"))
        .withColumn("report_year", F.col("step") + target_years.start)
        .select(
            "country",
            "report_year",
            F.try_element_at("actuals", year).alias("actual"),
            F.element_at("training", -1)["hospitals"].alias("last_known"),
            "predicted",
        )
    )


def _extrapolate(years: Column, counts: Column, target_years: range) -> Column:
    """Return an array column with one prediction per target year for each series."""
    growth_rate, saturation_share = (
        axis.reshape(-1, 1)
        for axis in np.meshgrid(_GROWTH_RATE_GRID, _SATURATION_SHARE_GRID)
    )

    def evaluate_curves(offsets: np.ndarray) -> np.ndarray:
        """Evaluate the logistic curves at ``offsets``, one row per grid point, normalised to 1 at offset 0."""
        return 1 / (
            saturation_share
            + (1 - saturation_share) * np.exp(np.clip(-growth_rate * offsets, -50, 50))
        )

    def forecast_series(
        series_years: np.ndarray, series_counts: np.ndarray
    ) -> np.ndarray:
        last_year = float(series_years[-1])
        observed = series_counts.astype(float)
        curves = evaluate_curves(series_years - last_year)
        level = np.median((observed / curves)[:, -5:], axis=1, keepdims=True)
        for _ in range(_REWEIGHTING_ITERATIONS):
            variance = _ROUNDING_VARIANCE + (_RELATIVE_NOISE * level * curves) ** 2
            weights = curves / (
                _DEGREES_OF_FREEDOM * variance + (observed - level * curves) ** 2
            )
            level = (weights * observed).sum(axis=1, keepdims=True) / (
                weights * curves
            ).sum(axis=1, keepdims=True)
        variance = (
            _ROUNDING_VARIANCE
            + (_RELATIVE_NOISE * np.maximum(level * curves, observed)) ** 2
        )
        loss = np.log1p(
            (observed - level * curves) ** 2 / (_DEGREES_OF_FREEDOM * variance)
        ).sum(axis=1)
        likelihood = np.exp((_DEGREES_OF_FREEDOM + 1) / 2 * (loss.min() - loss))
        # Forecast error is relative to the outcome, so curves with higher predictions get lower weights.
        predictions = level * evaluate_curves(np.array(target_years) - last_year)
        return np.average(
            predictions, axis=0, weights=likelihood[:, None] / (predictions + 1)
        )

    @F.pandas_udf("array<double>")
    def forecast_udf(years_batch: pd.Series, counts_batch: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(forecast_series, years_batch, counts_batch)), dtype=object
        )

    return forecast_udf(years, counts)
