"""Material jobs that run on a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.materials import prices, usage
from martwright.sources.landing import Landing
from martwright.sources.scratch import create_scratch_namespace


def material_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's open-ended list-price conditions with the amounts that apply to all customers."""
    return prices.get_list_prices(Landing.in_folder(spark, data_dir))


def list_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list-price changes per material, flagging those that suggest a misplaced decimal point."""
    return prices.find_price_changes(Landing.in_folder(spark, data_dir))


def material_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's valuation prices per plant, joined to its sales status date."""
    return prices.get_valuations_with_status_dates(Landing.in_folder(spark, data_dir))


def material_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each material's list price with its valuation per plant, flagging prices below cost."""
    return prices.compute_margins(Landing.in_folder(spark, data_dir))


def price_validity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price conditions whose validity period overlaps an earlier one, follows a gap or is invalid."""
    return prices.find_validity_conflicts(
        Landing.in_folder(spark, data_dir).source("A909")
    )


def material_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM count, equipment count and installed quantity for each material."""
    return usage.compute_where_used(Landing.in_folder(spark, data_dir))


def material_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis of materials by installed value to prioritize inventory control."""
    return usage.assign_abc_classes(Landing.in_folder(spark, data_dir))


def frequent_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent materials in BOM lines, to help select standard stock and anticipate join skew."""
    return usage.find_frequent_materials(
        Landing.in_folder(spark, data_dir).table("bom_lines")
    )


def approx_material_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each material's distinct BOM count, per year and overall, from stored HyperLogLog sketches."""
    table_name = f"{create_scratch_namespace(spark, 'staging')}.material_reach"
    usage.add_to_reach_summary(
        Landing.in_folder(spark, data_dir).table("bom_lines"), table_name, load_id=0
    )
    return usage.estimate_material_reach(spark, table_name)
