"""Spare-parts mart jobs that run on a directory of landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.boms.lines import BOM_TABLES
from martwright.plans.equipment.lineage import (
    build_equipment_closure,
    resolve_inherited_addresses,
)
from martwright.plans.equipment.master import build_equipment_master
from martwright.plans.equipment.structure import build_structure_from_landing
from martwright.plans.mart import analysis, items, publish, star
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing, register_landing
from martwright.sources.scratch import create_scratch_namespace, materialize
from martwright.sources.tables import publish_temp_view


def bom_items(
    spark: SparkSession, data_dir: str, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Publish the enriched active BOM lines of all equipment in spare-part hierarchies as ``v_bom_items``."""
    landing = Landing.in_folder(spark, data_dir)
    items_df = items.bom_items(
        landing, build_structure_from_landing(landing, rules), rules
    )
    return publish_temp_view(items_df, "v_bom_items")


def spare_parts_mart_publish(
    spark: SparkSession, data_dir: str, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Deploy and redeploy the mart to scratch namespaces, then return the row and key counts of each object."""
    landing, analytics, access = (
        create_scratch_namespace(spark, layer)
        for layer in ("landing", "analytics", "access")
    )
    register_landing(spark, data_dir, landing)
    for _ in ("deployment", "redeployment"):
        publish.publish_mart(spark, landing, analytics, access, rules)
    return publish.build_mart_inventory(spark, analytics, access)


def spare_parts_star_load(
    spark: SparkSession, data_dir: str, new_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Load the star schema with BOM data from before ``new_from``, reload it with all data, and read it back."""
    landing = Landing.in_folder(spark, data_dir)
    namespace = create_scratch_namespace(spark, "star")
    structure = materialize(build_structure_from_landing(landing).select("equnr"))
    for snapshot in (landing.loaded_before(new_from, *BOM_TABLES), landing):
        star.load_star(snapshot, structure, namespace)
    return star.read_star(spark, namespace)


def bom_headers_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance BOM headers for equipment in spare-part hierarchies."""
    landing = Landing.in_folder(spark, data_dir)
    return items.get_headers_in_scope(landing, build_structure_from_landing(landing))


def bom_items_row_multiplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how fan-out from alternatives, prices, attributes and plants inflates row counts and quantity sums."""
    landing = Landing.in_folder(spark, data_dir)
    return analysis.measure_join_fanout(landing, build_structure_from_landing(landing))


def bom_line_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment BOM lines excluded from the mart, with the reason for each."""
    landing = Landing.in_folder(spark, data_dir)
    return analysis.find_excluded_lines(landing, build_structure_from_landing(landing))


def recommended_spares_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum recommended spare quantities by root model family, attribute and material, without double counting."""
    landing = Landing.in_folder(spark, data_dir)
    return analysis.aggregate_recommended_spares(
        landing, build_structure_from_landing(landing)
    )


def site_spare_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum recommended spares by site and material, locating equipment by its own or inherited address."""
    landing = Landing.in_folder(spark, data_dir)
    return analysis.compute_site_demand(
        landing,
        resolve_inherited_addresses(
            build_equipment_master(landing), landing.source("ADRC")
        ),
    )


def equipment_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up BOM line counts and list values over each equipment subtree."""
    landing = Landing.in_folder(spark, data_dir)
    return analysis.roll_up_subtrees(
        landing, build_equipment_closure(build_equipment_master(landing))
    )
