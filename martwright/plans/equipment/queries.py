"""Equipment jobs that run on a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.equipment import history, lineage, master, structure
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing
from martwright.sources.tables import publish_temp_view


def equipment_master(
    spark: SparkSession, data_dir: str, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Publish current equipment with description, parent, address and model as ``v_equipment``."""
    return publish_temp_view(
        master.build_equipment_master(Landing.in_folder(spark, data_dir), rules),
        "v_equipment",
    )


def equipment_structure(
    spark: SparkSession, data_dir: str, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Flatten the spare-part trees to paths and levels and publish them as ``v_structure``."""
    landing = Landing.in_folder(spark, data_dir)
    return publish_temp_view(
        structure.build_structure_from_landing(landing, rules), "v_structure"
    )


def equipment_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current installation of each equipment in the mart's plants, regardless of type."""
    return master.get_current_versions(Landing.in_folder(spark, data_dir))


def equipment_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all equipment of the allowed types, installed or not, with its English description."""
    return master.get_equipment_with_descriptions(Landing.in_folder(spark, data_dir))


def location_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every location with its address and country name."""
    return master.get_location_addresses(Landing.in_folder(spark, data_dir))


def equipment_model_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each equipment's free-text model to a model family."""
    return master.get_model_families(Landing.in_folder(spark, data_dir))


def equipment_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every root-to-equipment path with its root, depth and label path."""
    return structure.build_hierarchy_paths(_load_equipment_master(spark, data_dir))


def equipment_level_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each equipment's ancestors into level columns without splitting on slashes in descriptions."""
    return structure.flatten_ancestor_levels(_load_equipment_master(spark, data_dir))


def equipment_path_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode hierarchy paths into one row per segment, for drilling down beyond the level columns."""
    return structure.explode_path_segments(_load_equipment_master(spark, data_dir))


def equipment_tree_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's size and screening outcome: 'kept' or the reason it is excluded from the mart."""
    return structure.screen_trees(_load_equipment_master(spark, data_dir))


def installed_base_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installed spare-part equipment by country and root model family, with subtotals."""
    landing = Landing.in_folder(spark, data_dir)
    return structure.aggregate_installed_base(
        structure.build_structure_from_landing(landing),
        master.build_equipment_master(landing),
    )


def equipment_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestor-descendant pairs, for querying the subtree of any equipment."""
    return lineage.build_equipment_closure(_load_equipment_master(spark, data_dir))


def equipment_unreachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment unreachable from any root and trace each to a missing parent or a cycle."""
    landing = Landing.in_folder(spark, data_dir)
    return lineage.find_unreachable_equipment(
        master.build_equipment_master(landing), landing.table("equipment_versions")
    )


def equipment_inherited_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each equipment's address, falling back to the nearest ancestor with one."""
    landing = Landing.in_folder(spark, data_dir)
    return lineage.resolve_inherited_addresses(
        master.build_equipment_master(landing), landing.source("ADRC")
    )


def equipment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of installations, moves and removals for each equipment."""
    return history.find_equipment_moves(
        Landing.in_folder(spark, data_dir).table("equipment_versions")
    )


def equipment_hierarchy_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2022, 6, 30)
) -> DataFrame:
    """Return a snapshot of the hierarchy as of ``day``."""
    return history.build_hierarchy_as_of(
        Landing.in_folder(spark, data_dir).table("equipment_versions"), day
    )


def _load_equipment_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return master.build_equipment_master(Landing.in_folder(spark, data_dir))
