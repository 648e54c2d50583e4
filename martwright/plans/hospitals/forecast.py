"""Hospital capacity forecast: a linear trend per country, capped at the number of stroke centres needed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numeric import round_to_bigint, snap_to_zero
from martwright.operators.changes import update_from
from martwright.operators.joins import join_dimension
from martwright.operators.series import (
    cap_carry_forward,
    explode_periods,
    linear_fit_aggregates,
    line_value,
)
from martwright.sources.landing import Landing
from martwright.sources.tables import create_namespace, read_table, replace_table

FORECAST_TABLE = "hospital_forecast"
AMBIGUOUS_COUNTRIES_TABLE = "hospital_forecast_ambiguous"
FIRST_FORECAST_YEAR = 2023
HORIZON_YEARS = 8
FORECAST_YEARS = range(FIRST_FORECAST_YEAR, FIRST_FORECAST_YEAR + HORIZON_YEARS)

# Country attributes reported alongside the hospital count. Incidence is in strokes per 100,000 people per year.
PROFILE_COLUMNS = ("lmic", "population", "incidence", "throughput")
INCIDENCE_BASE = 100_000


def with_centres_needed(panel: DataFrame) -> DataFrame:
    """Add the annual stroke ``cases`` and the ``centres_needed`` to treat them (minimum 1)."""
    cases = F.col("incidence") / INCIDENCE_BASE * F.col("population")
    centres = F.try_divide(cases, "throughput")
    clamped_centres = F.when(centres < 1, 1.0).otherwise(centres)
    return panel.withColumns(
        {
            "cases": round_to_bigint(cases),
            "centres_needed": round_to_bigint(clamped_centres),
        }
    )


def get_country_profiles(panel: DataFrame) -> DataFrame:
    """Return the distinct attribute sets per country. A country with consistent rows has exactly one."""
    return panel.select("country", *PROFILE_COLUMNS).distinct()


def fit_trend_lines(panel: DataFrame) -> DataFrame:
    """Fit a least-squares regression of hospitals on year per country and income group, using all raw rows."""
    return _fit_by_country(panel).select(
        "country",
        "lmic",
        "observations",
        F.col("first_period").alias("first_year"),
        F.col("last_period").alias("last_year"),
        snap_to_zero(F.col("slope")).alias("slope"),
        snap_to_zero(F.col("intercept")).alias("intercept"),
    )


def project_trends(panel: DataFrame, years: range = FORECAST_YEARS) -> DataFrame:
    """Return the rounded projection for each country profile and forecast year. Values may be negative.

    A country with multiple profiles or income groups gets every combination of them, so ambiguous input
    stays visible in the output instead of being resolved arbitrarily.
    """
    return (
        join_dimension(
            get_country_profiles(panel),
            _fit_by_country(panel).select("country", "slope", "intercept"),
            "country",
        )
        .withColumn("report_year", explode_periods(years))
        .withColumn("hospitals", round_to_bigint(line_value(F.col("report_year"))))
        .drop("slope", "intercept")
    )


def build_forecast(panel: DataFrame, years: range = FORECAST_YEARS) -> DataFrame:
    """Union the reported and projected rows, add cases and centres needed, and cast the year to a string."""
    projected = project_trends(panel, years)
    return with_centres_needed(
        panel.select(*projected.columns).union(projected)
    ).select(
        "country",
        *PROFILE_COLUMNS,
        "cases",
        "centres_needed",
        F.col("report_year").cast("string"),
        "hospitals",
    )


def write_forecast(
    spark: SparkSession,
    landing_namespace: str,
    staging_namespace: str,
    first_year: int = FIRST_FORECAST_YEAR,
    horizon: int = HORIZON_YEARS,
) -> DataFrame:
    """Overwrite the forecast table, sorted by country and year, and return its rows."""
    panel = Landing.in_namespace(spark, landing_namespace).table("hospital_years")
    forecast = build_forecast(panel, range(first_year, first_year + horizon))
    # The last sort key lets range partitioning split a skewed (country, year) key across partitions.
    sort_keys = [
        F.asc_nulls_last("country"),
        F.asc_nulls_last("report_year"),
        F.spark_partition_id(),
    ]
    create_namespace(spark, staging_namespace)
    return replace_table(
        forecast.orderBy(*sort_keys), f"{staging_namespace}.{FORECAST_TABLE}"
    )


def find_ambiguous_countries(forecast: DataFrame, start_year: int) -> DataFrame:
    """Return countries that cannot be capped because a year used for capping has multiple rows."""
    return (
        _prepare_capping_input(forecast, start_year)
        .filter("row_count > 1")
        .select("country")
        .distinct()
    )


def compute_capped_counts(forecast: DataFrame, start_year: int) -> DataFrame:
    """Return capped ``hospitals`` and ``centres_needed`` per unambiguous country and year from ``start_year`` on."""
    unambiguous = (
        _prepare_capping_input(forecast, start_year)
        .withColumn("most_rows", F.max("row_count").over(Window.partitionBy("country")))
        .filter("most_rows = 1")
        .select("country", "year", "hospitals", "centres_needed")
    )
    capped = cap_carry_forward(
        unambiguous, ["country"], "year", "hospitals", "centres_needed", start_year
    )
    return capped.filter(F.col("year") >= start_year)


def cap_forecast(forecast: DataFrame, start_year: int) -> DataFrame:
    """Return all forecast rows, with ``hospitals`` capped for unambiguous countries from ``start_year`` on."""
    updates = compute_capped_counts(forecast, start_year).select(
        "country", F.col("year").cast("string").alias("report_year"), "hospitals"
    )
    return update_from(forecast, updates, ["country", "report_year"])


def cap_stored_forecast(
    spark: SparkSession, staging_namespace: str, as_of: date | None = None
) -> DataFrame:
    """Cap the stored forecast starting in the year of ``as_of`` (default: today). This operation is idempotent.

    Returns the updated table with an ``ambiguous`` column that flags the skipped countries.
    """
    table_name = f"{staging_namespace}.{FORECAST_TABLE}"
    start_year = (as_of or date.today()).year
    capped = cap_forecast(read_table(spark, table_name), start_year)
    stored = replace_table(capped, table_name)
    ambiguous_countries = find_ambiguous_countries(stored, start_year).withColumn(
        "ambiguous", F.lit(True)
    )
    return join_dimension(stored, ambiguous_countries, "country").fillna(
        {"ambiguous": False}
    )


def write_ambiguous_countries(capped: DataFrame, staging_namespace: str) -> DataFrame:
    """Replace ``hospital_forecast_ambiguous`` with every country that :func:`cap_stored_forecast` left as it was."""
    countries = capped.filter("ambiguous").select("country").distinct()
    return replace_table(countries, f"{staging_namespace}.{AMBIGUOUS_COUNTRIES_TABLE}")


def _fit_by_country(panel: DataFrame) -> DataFrame:
    return panel.groupBy("country", "lmic").agg(
        *linear_fit_aggregates("hospitals", "report_year")
    )


def _prepare_capping_input(forecast: DataFrame, start_year: int) -> DataFrame:
    """Aggregate to one row per country and year from ``start_year - 1`` on, recording the input row count."""
    return (
        forecast.withColumn("year", F.col("report_year").try_cast("int"))
        .filter(F.col("country").isNotNull() & (F.col("year") >= start_year - 1))
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.max("hospitals").alias("hospitals"),
            F.max("centres_needed").alias("centres_needed"),
        )
    )
