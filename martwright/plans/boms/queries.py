"""Entry points for running BOM jobs on a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import timestamp_ntz_literal
from martwright.plans.boms import classification, contents, history, lines, loads, value
from martwright.plans.texts import get_material_texts
from martwright.sources.landing import Landing
from martwright.sources.scratch import create_scratch_namespace
from martwright.sources.tables import read_table


def bom_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stock-item line in the equipment BOMs, including ties."""
    return lines.get_latest_lines(Landing.in_folder(spark, data_dir).table("bom_lines"))


def bom_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM lines whose latest status, per alternative, is not deleted."""
    return lines.get_active_status(
        Landing.in_folder(spark, data_dir).table("bom_status")
    )


def bom_active_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current contents of each equipment BOM: latest versions with active status and material text."""
    landing = Landing.in_folder(spark, data_dir)
    active_lines = lines.get_active_lines(
        landing.table("bom_lines"), landing.table("bom_status")
    )
    return lines.with_material_text(active_lines, get_material_texts(landing))


def bom_line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered versions of each line, with their material and quantity changes."""
    return history.build_version_history(
        Landing.in_folder(spark, data_dir).table("bom_lines")
    )


def material_supersessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each superseded material's replacement chain to a material that is still in use."""
    archive = Landing.in_folder(spark, data_dir).table("bom_line_archive")
    return history.resolve_supersessions(
        *_read_lines_and_status(spark, data_dir), archive
    )


def bom_counter_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines for which the mart shows a stale version because it compares counters as strings."""
    return history.find_counter_order_conflicts(
        Landing.in_folder(spark, data_dir).table("bom_lines")
    )


def bom_line_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classified line's spare-part attributes and recommended quantities."""
    return classification.build_line_classification(Landing.in_folder(spark, data_dir))


def spare_attribute_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per classified line, with a column for each attribute's recommended quantity."""
    return classification.build_attribute_matrix(
        bom_line_classification(spark, data_dir)
    )


def bom_class_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find class keys shared by multiple lines, which cause one line's attributes to be applied to the others."""
    landing = Landing.in_folder(spark, data_dir)
    classified_objects = classification.get_classified_objects(landing)
    return classification.find_class_key_collisions(
        landing.table("bom_lines"), classified_objects
    )


def bom_list_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each BOM alternative's value at current list prices and its number of priced lines."""
    return value.compute_list_values(Landing.in_folder(spark, data_dir))


def bom_value_bridge(
    spark: SparkSession, data_dir: str, since: date = date(2022, 12, 31)
) -> DataFrame:
    """Break down each BOM's list value change since a date into price effects and added, removed and changed lines."""
    return value.build_value_bridge(Landing.in_folder(spark, data_dir), since)


def bom_line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest line with its list price as of its valid-from date and its current price."""
    return value.get_prices_as_of(Landing.in_folder(spark, data_dir))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of line values at list price, for spare parts and other lines."""
    return value.compute_value_quantiles(Landing.in_folder(spark, data_dir))


def bom_alternative_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each BOM's alternatives to identify those that only duplicate mart rows."""
    return contents.compare_alternatives(*_read_lines_and_status(spark, data_dir))


def identical_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of BOMs with identical material sets, which could be consolidated into one shared BOM."""
    return contents.find_identical_boms(*_read_lines_and_status(spark, data_dir))


def similar_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of BOMs with similar material sets, whose equipment could share spare-part inventory."""
    return contents.find_similar_boms(*_read_lines_and_status(spark, data_dir))


def material_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials that frequently co-occur in BOMs, as candidates for spare-part kits."""
    return contents.find_associated_materials(*_read_lines_and_status(spark, data_dir))


def bom_lines_validated_load(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load raw lines into typed and quarantine tables and return a summary that accounts for every row."""
    namespace = namespace or create_scratch_namespace(spark, "staging")
    loads.load_validated(
        Landing.in_folder(spark, data_dir).table("bom_lines"), namespace
    )
    return loads.summarize_load(spark, namespace)


def bom_active_lines_incremental(
    spark: SparkSession, data_dir: str, new_from: date = date(2023, 6, 1)
) -> DataFrame:
    """Load active lines from rows landed before ``new_from``, apply the rest incrementally and report the changes."""
    line_rows, status_rows = _read_lines_and_status(spark, data_dir)
    is_new = F.col("loaded_at") >= timestamp_ntz_literal(new_from)
    namespace = create_scratch_namespace(spark, "staging")
    change_table = f"{namespace}.bom_changes_from_{new_from:%Y%m%d}"
    loads.update_active_lines(
        line_rows.filter(~is_new), status_rows.filter(~is_new), namespace
    )
    active_lines = loads.update_active_lines(
        line_rows.filter(is_new), status_rows.filter(is_new), namespace, change_table
    )
    return loads.build_change_report(active_lines, read_table(spark, change_table))


def _read_lines_and_status(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    landing = Landing.in_folder(spark, data_dir)
    return landing.table("bom_lines"), landing.table("bom_status")
