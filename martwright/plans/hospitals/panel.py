"""Clean raw hospital reports into a panel with one row per country and year.

Raw rows are always aggregated to that grain first, with a map-side combine. Downstream window partitions
therefore hold one row per year, regardless of how many reports a country has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.text import all_not_null
from martwright.operators.changes import update_from
from martwright.operators.joins import join_dimension
from martwright.operators.ordering import add_running_aggregates
from martwright.operators.versions import deduplicate_by_precedence
from martwright.plans.hospitals.forecast import PROFILE_COLUMNS
from martwright.sources.keyed import KeyedTable
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_table, replace_table

PANEL_TABLE = "hospital_panel"
QUARANTINE_TABLE = "hospital_panel_quarantine"

REPORT_KEY = ("country", "report_year")
_DEDUP_ORDER_COLUMNS = (
    "loaded_at",
    "hospitals",
    "population",
    "incidence",
    "throughput",
    "lmic",
    "ropu",
)


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the most recently loaded row per country and year, breaking ties by the greater values."""
    return deduplicate_by_precedence(
        reports.filter(all_not_null(REPORT_KEY)), REPORT_KEY, _DEDUP_ORDER_COLUMNS
    ).select(*REPORT_KEY, "ropu", *PROFILE_COLUMNS, "hospitals", "loaded_at")


def get_latest_counts(reports: DataFrame) -> DataFrame:
    """Return the same ``hospitals`` counts as :func:`latest_reports`, without reading the other attributes."""
    return deduplicate_by_precedence(
        reports.filter(all_not_null(REPORT_KEY)), REPORT_KEY, _DEDUP_ORDER_COLUMNS[:2]
    ).drop("loaded_at")


def get_non_null_counts(reports: DataFrame) -> DataFrame:
    """Return the latest counts, excluding nulls (withdrawn or never reported)."""
    return get_latest_counts(reports).filter(F.col("hospitals").isNotNull())


def open_panel_table(schema_template: DataFrame, namespace: str) -> KeyedTable:
    """Open the clean panel table in ``namespace``, for raw reports with the same columns as ``schema_template``."""
    return KeyedTable.open(
        f"{namespace}.{PANEL_TABLE}", latest_reports(schema_template), ["country"]
    )


def merge_reports(batch: DataFrame, namespace: str) -> DataFrame:
    """Upsert a batch of new and restated reports into the panel table, and return the panel.

    Rows with a null country or year are deduplicated and quarantined. Batches may arrive in any order, and
    replays are idempotent for both tables.
    """
    panel = open_panel_table(batch, namespace)
    panel.merge(batch, latest_reports)
    quarantine = KeyedTable.open(
        f"{namespace}.{QUARANTINE_TABLE}", batch, ["loaded_at"]
    )
    quarantine.merge(batch.filter(~all_not_null(REPORT_KEY)), lambda df: df.distinct())
    return panel.read()


def apply_corrections(corrections: DataFrame, table_name: str) -> DataFrame:
    """Update the counts in a stored table with the latest correction for each country and year.

    Returns each row's old and new count, and whether a correction matched it.
    """
    target = read_table(corrections.sparkSession, table_name)
    with_old_counts = target.withColumn("old_hospitals", F.col("hospitals"))
    updated = materialize(
        update_from(
            with_old_counts, get_latest_counts(corrections), REPORT_KEY, flag="updated"
        )
    )
    replace_table(updated.select(*target.columns), table_name)
    return updated.select(*REPORT_KEY, "old_hospitals", "hospitals", "updated")


def compute_year_over_year(reports: DataFrame) -> DataFrame:
    """Return each count with the country's previous report, the change since then and the country's peak."""
    country_window = Window.partitionBy("country")
    ordered_window = country_window.orderBy("report_year")
    previous_count = F.lag("hospitals").over(ordered_window)
    return get_latest_counts(reports).withColumns(
        {
            "report_no": F.row_number().over(ordered_window),
            "previous_year": F.lag("report_year").over(ordered_window),
            "previous_hospitals": previous_count,
            "change": F.col("hospitals") - previous_count,
            "peak_hospitals": F.max("hospitals").over(country_window),
        }
    )


def find_restatements(reports: DataFrame) -> DataFrame:
    """Return each country and year whose latest count differs from the first one loaded.

    ``days_to_latest`` is the number of days from the first load to the last load that changed the count.
    """
    grouped_by_load = reports.filter(all_not_null(REPORT_KEY)).groupBy(
        *REPORT_KEY, "loaded_at"
    )
    counts = grouped_by_load.agg(F.max("hospitals").alias("hospitals"))
    has_changed = ~F.col("hospitals").eqNullSafe(F.col("greatest_before.hospitals"))
    return (
        add_running_aggregates(
            counts,
            REPORT_KEY,
            ["loaded_at"],
            carried=F.struct("loaded_at", "hospitals"),
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.min_by("hospitals", "loaded_at").alias("first_hospitals"),
            F.max_by("hospitals", "loaded_at").alias("hospitals"),
            F.datediff(
                F.max(F.when(has_changed, F.col("loaded_at"))), F.min("loaded_at")
            ).alias("days_to_latest"),
        )
        .filter("hospitals IS DISTINCT FROM first_hospitals")
        .withColumn("revision", F.col("hospitals") - F.col("first_hospitals"))
    )


def fill_gaps(reports: DataFrame) -> DataFrame:
    """Return every year from a country's first to its last known count, linearly interpolating missing counts."""
    ordered_window = Window.partitionBy("country").orderBy("report_year")
    year = F.col("report_year")
    count = F.col("hospitals").cast("double")
    segments = get_non_null_counts(reports).withColumns(
        {
            "length": F.coalesce(F.lead(year).over(ordered_window) - year, F.lit(1)),
            "rise": F.coalesce(F.lead(count).over(ordered_window) - count, F.lit(0.0)),
        }
    )
    step = F.col("step")
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    ).select(
        "country",
        (year + step).alias("report_year"),
        (count + F.col("rise") * step / F.col("length")).alias("hospitals"),
        (step > 0).alias("filled"),
    )


def validate_panel(reports: DataFrame) -> DataFrame:
    """Count the data quality issues in each country's raw rows that would duplicate, null out or bias its forecast."""
    is_invalid = F.expr(
        "report_year IS NULL OR population IS NULL OR incidence IS NULL OR throughput IS NULL "
        "OR throughput = 0 OR hospitals < 0"
    )
    year_stats = reports.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("row_count"),
        F.count("hospitals").alias("counted_rows"),
        F.count_if(is_invalid).alias("bad_rows"),
    )
    year = F.col("report_year").cast("bigint")
    country_stats = year_stats.groupBy("country").agg(
        F.sum("row_count").alias("row_count"),
        F.count_if(year.isNotNull() & (F.col("counted_rows") > 0)).alias(
            "usable_years"
        ),
        F.count_if(year.isNotNull() & (F.col("row_count") > 1)).alias("repeated_years"),
        F.zeroifnull(F.max(year) - F.min(year) + 1 - F.count(year)).alias(
            "missing_years"
        ),
        F.sum("bad_rows").alias("bad_rows"),
    )
    profile_counts = reports.groupBy("country").agg(
        F.count_distinct(F.struct(*PROFILE_COLUMNS)).alias("attribute_sets")
    )
    is_ready = F.expr(
        "country IS NOT NULL AND usable_years >= 2 AND attribute_sets = 1 "
        "AND repeated_years = 0 AND bad_rows = 0"
    )
    return join_dimension(
        country_stats, profile_counts, "country", nulls_match=True
    ).select(
        "country",
        "row_count",
        "usable_years",
        "repeated_years",
        "missing_years",
        "attribute_sets",
        "bad_rows",
        is_ready.alias("ready"),
    )
