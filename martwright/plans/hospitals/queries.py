"""Hospital jobs that run on a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import timestamp_ntz_literal
from martwright.plans.hospitals import forecast, outlook, panel, saturation
from martwright.sources.landing import Landing, register_landing
from martwright.sources.scratch import create_scratch_namespace
from martwright.sources.tables import replace_table


def hospital_forecast_table(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write each country's history and 2023-2030 projection, with the number of stroke centres needed."""
    landing_namespace = create_scratch_namespace(spark, "landing")
    register_landing(spark, data_dir, landing_namespace, "hospital_years")
    return forecast.write_forecast(
        spark,
        landing_namespace,
        namespace or create_scratch_namespace(spark, "staging"),
    )


def hospital_forecast_capped(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    as_of: date = date(2023, 7, 1),
) -> DataFrame:
    """Write the forecast, then cap it year by year at the number of centres needed."""
    namespace = namespace or create_scratch_namespace(spark, "staging")
    hospital_forecast_table(spark, data_dir, namespace)
    return forecast.cap_stored_forecast(spark, namespace, as_of)


def hospital_corrections_update(
    spark: SparkSession, data_dir: str, corrections_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Write the reports loaded before ``corrections_from``, then update their counts from the remaining reports."""
    reports = _read_reports(spark, data_dir)
    is_correction = F.col("loaded_at") >= timestamp_ntz_literal(corrections_from)
    table_name = f"{create_scratch_namespace(spark, 'staging')}.hospital_counts"
    replace_table(reports.filter(~is_correction), table_name)
    return panel.apply_corrections(reports.filter(is_correction), table_name)


def hospital_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each country and income group."""
    return forecast.fit_trend_lines(_read_reports(spark, data_dir))


def stroke_centre_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's annual stroke cases and the number of centres needed to treat them."""
    return forecast.with_centres_needed(
        forecast.get_country_profiles(_read_reports(spark, data_dir))
    )


def hospital_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's projection for the forecast years only, without writing a table."""
    return forecast.project_trends(_read_reports(spark, data_dir))


def hospital_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts revised after their first report, to show how stable newly reported figures are."""
    return panel.find_restatements(_read_reports(spark, data_dir))


def hospital_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's change in hospital count since its previous report, and its peak count."""
    return panel.compute_year_over_year(_read_reports(spark, data_dir))


def hospital_panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's annual time series with missing years interpolated."""
    return panel.fill_gaps(_read_reports(spark, data_dir))


def hospital_panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each country's raw rows are valid forecast input, and report any issues."""
    return panel.validate_panel(_read_reports(spark, data_dir))


def regional_centre_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected hospitals, centres needed and the shortfall per operating region and forecast year."""
    return outlook.compute_regional_shortfall(_read_reports(spark, data_dir))


def year_need_is_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first forecast year in which each country's trend reaches the number of centres needed."""
    return outlook.find_first_year_need_met(_read_reports(spark, data_dir))


def hospital_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast and return error metrics by origin year and horizon."""
    return outlook.backtest_trends(_read_reports(spark, data_dir))


def hospital_forecast_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's linear forecast with its standard error."""
    return outlook.estimate_uncertainty(_read_reports(spark, data_dir))


def hospital_saturation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a logistic growth forecast for 2020-2022, trained on earlier years, alongside the actuals."""
    return saturation.forecast_with_saturation(_read_reports(spark, data_dir))


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing.in_folder(spark, data_dir).table("hospital_years")
