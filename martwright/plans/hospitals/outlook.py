"""Planning metrics, backtesting and uncertainty estimates for the hospital forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numeric import snap_to_zero
from martwright.operators.series import (
    explode_periods,
    linear_fit_aggregates,
    line_value,
)
from martwright.plans.hospitals.forecast import (
    FORECAST_YEARS,
    HORIZON_YEARS,
    compute_capped_counts,
    build_forecast,
    project_trends,
    with_centres_needed,
)
from martwright.plans.hospitals.panel import get_non_null_counts

BACKTEST_ORIGINS = range(2015, 2022)

# A square root magnifies floating-point noise, so standard errors need a wider tolerance than other values.
_ERROR_TOLERANCE = 0.001


def compute_regional_shortfall(
    panel: DataFrame, years: range = FORECAST_YEARS
) -> DataFrame:
    """Sum the capped forecast by region and year. One country's surplus never offsets another's shortfall."""
    regions = panel.groupBy("country").agg(F.max("ropu").alias("ropu"))
    expected_hospitals = F.greatest("hospitals", F.lit(0))
    shortfall = F.greatest(F.col("centres_needed") - expected_hospitals, F.lit(0))
    return (
        compute_capped_counts(build_forecast(panel, years), years.start)
        .filter(F.col("year") < years.stop)
        .dropna(subset=["hospitals", "centres_needed"])
        .join(regions, "country")
        .groupBy("ropu", F.col("year").alias("report_year"))
        .agg(
            F.count("*").alias("countries"),
            F.sum(expected_hospitals).alias("hospitals"),
            F.sum("centres_needed").alias("centres_needed"),
            F.sum(shortfall).alias("shortfall"),
            F.count_if(shortfall > 0).alias("countries_short"),
        )
    )


def find_first_year_need_met(
    panel: DataFrame, years: range = FORECAST_YEARS
) -> DataFrame:
    """Return the first year the uncapped trend reaches ``centres_needed``, for each country with a single profile."""
    final_year_column = f"hospitals_{years[-1]}"
    year = F.col("report_year")
    centres_needed = F.col("centres_needed")
    countries = (
        with_centres_needed(
            project_trends(panel.filter(F.col("country").isNotNull()), years)
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("row_count"),
            F.max(centres_needed).alias("centres_needed"),
            F.max(F.when(year == years[-1], F.col("hospitals"))).alias(
                final_year_column
            ),
            F.min(F.when(F.col("hospitals") >= centres_needed, year)).alias(
                "first_year"
            ),
        )
    )
    outlook = (
        F.when(centres_needed.isNull() | F.col(final_year_column).isNull(), "unknown")
        .when(F.col("first_year").isNull(), "short")
        .when(F.col(final_year_column) < centres_needed, "falls_back")
        .otherwise("met")
    )
    return (
        countries.filter(F.col("row_count") == len(years))
        .drop("row_count")
        .withColumn("outlook", outlook)
    )


def backtest_trends(
    panel: DataFrame, origins: range = BACKTEST_ORIGINS, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Compute backtest errors by origin year and horizon for the linear trend and a naive last-value baseline."""
    counts = get_non_null_counts(panel)
    fits = (
        counts.withColumn("origin_year", explode_periods(origins))
        .filter("report_year <= origin_year")
        .groupBy("country", "origin_year")
        .agg(
            *linear_fit_aggregates("hospitals", "report_year"),
            F.max_by("hospitals", "report_year").alias("last_known"),
        )
        .filter("observations >= 2")
    )
    actual = F.col("hospitals").cast("double")
    error = line_value(F.col("report_year")) - actual
    return (
        fits.join(counts, "country")
        .withColumn("horizon", F.col("report_year") - F.col("origin_year"))
        .filter(F.col("horizon").between(1, horizon))
        .groupBy("origin_year", "horizon")
        .agg(
            F.count("*").alias("forecasts"),
            snap_to_zero(F.avg(F.abs(error))).alias("mae"),
            snap_to_zero(F.sqrt(F.avg(error * error))).alias("rmse"),
            snap_to_zero(F.avg(F.abs(F.col("last_known") - actual))).alias("naive_mae"),
        )
    )


def estimate_uncertainty(panel: DataFrame, years: range = FORECAST_YEARS) -> DataFrame:
    """Return the unrounded prediction per country and forecast year, with the standard error of a new observation."""
    counts = get_non_null_counts(panel)
    fits = (
        counts.groupBy("country")
        .agg(*linear_fit_aggregates("hospitals", "report_year"))
        .filter("observations >= 3")
    )
    year = F.col("report_year")
    n = F.col("observations")
    # Sum residuals in a second pass: the one-pass formula suffers catastrophic cancellation on a near-perfect fit.
    fit_stats = (
        counts.join(fits, "country")
        .groupBy("country", "observations", "slope", "intercept")
        .agg(
            F.sum((F.col("hospitals") - line_value(year)) ** 2).alias(
                "squared_residuals"
            ),
            F.avg(year).alias("mean_year"),
            F.regr_sxx("hospitals", year).alias("year_spread"),
        )
    )
    leverage = 1 / n + (year - F.col("mean_year")) ** 2 / F.col("year_spread")
    standard_error = F.sqrt(F.col("squared_residuals") / (n - 2) * (1 + leverage))
    return fit_stats.withColumn("report_year", explode_periods(years)).select(
        "country",
        "report_year",
        "observations",
        snap_to_zero(line_value(year), _ERROR_TOLERANCE).alias("prediction"),
        snap_to_zero(standard_error, _ERROR_TOLERANCE).alias("standard_error"),
    )


def compute_current_trends(
    clean_panel: DataFrame, target_year: int = FORECAST_YEARS[-1]
) -> DataFrame:
    """Return each country's slope and unrounded ``target_year`` projection. Expects one row per country and year."""
    return (
        clean_panel.groupBy("country")
        .agg(*linear_fit_aggregates("hospitals", "report_year"))
        .select(
            "country",
            "observations",
            snap_to_zero(F.col("slope")).alias("slope"),
            snap_to_zero(line_value(target_year)).alias(f"projected_{target_year}"),
        )
    )
