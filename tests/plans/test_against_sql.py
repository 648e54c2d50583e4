"""Test that every deterministic job returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.operators.skew import TASK_ROWS_CONF
from martwright.plans.audits import queries as audits
from martwright.plans.audits import sql as audits_sql
from martwright.plans.boms import queries as boms
from martwright.plans.boms import sql as boms_sql
from martwright.plans.equipment import queries as equipment
from martwright.plans.equipment import sql as equipment_sql
from martwright.plans.hospitals import queries as hospitals
from martwright.plans.hospitals import sql as hospitals_sql
from martwright.plans.mart import queries as mart
from martwright.plans.mart import sql as mart_sql
from martwright.plans.materials import queries as materials
from martwright.plans.materials import sql as materials_sql
from tests.support import assert_same_rows, get_physical_plan, run_duckdb_sql, settings

REFERENCE_SQL_BY_QUERY = {
    hospitals.hospital_forecast_table: hospitals_sql.FORECAST_TABLE_SQL,
    hospitals.hospital_forecast_capped: hospitals_sql.FORECAST_CAPPED_SQL,
    hospitals.hospital_trend_fit: hospitals_sql.TREND_FIT_SQL,
    hospitals.hospital_corrections_update: hospitals_sql.CORRECTIONS_UPDATE_SQL,
    hospitals.hospital_year_over_year: hospitals_sql.YEAR_OVER_YEAR_SQL,
    hospitals.hospital_panel_gap_fill: hospitals_sql.GAP_FILL_SQL,
    hospitals.hospital_panel_validation: hospitals_sql.PANEL_VALIDATION_SQL,
    hospitals.regional_centre_shortfall: hospitals_sql.REGIONAL_SHORTFALL_SQL,
    hospitals.year_need_is_met: hospitals_sql.YEAR_NEED_IS_MET_SQL,
    hospitals.hospital_forecast_backtest: hospitals_sql.BACKTEST_SQL,
    hospitals.hospital_forecast_uncertainty: hospitals_sql.UNCERTAINTY_SQL,
    hospitals.stroke_centre_need: hospitals_sql.CENTRE_NEED_SQL,
    hospitals.hospital_projection: hospitals_sql.PROJECTION_SQL,
    hospitals.hospital_restatements: hospitals_sql.RESTATEMENTS_SQL,
    equipment.equipment_master: equipment_sql.MASTER_SQL,
    equipment.equipment_structure: equipment_sql.STRUCTURE_SQL,
    equipment.equipment_model_family: equipment_sql.MODEL_FAMILY_SQL,
    equipment.equipment_hierarchy_paths: equipment_sql.HIERARCHY_PATHS_SQL,
    equipment.equipment_level_columns: equipment_sql.LEVEL_COLUMNS_SQL,
    equipment.equipment_path_pieces: equipment_sql.PATH_SEGMENTS_SQL,
    equipment.equipment_tree_screening: equipment_sql.TREE_SCREENING_SQL,
    equipment.installed_base_rollup: equipment_sql.INSTALLED_BASE_SQL,
    equipment.equipment_ancestor_closure: equipment_sql.ANCESTOR_CLOSURE_SQL,
    equipment.equipment_unreachable: equipment_sql.UNREACHABLE_SQL,
    equipment.equipment_inherited_address: equipment_sql.INHERITED_ADDRESS_SQL,
    equipment.equipment_moves: equipment_sql.PARENT_CHANGES_SQL,
    equipment.equipment_hierarchy_as_of: equipment_sql.HIERARCHY_AS_OF_SQL,
    equipment.equipment_current_versions: equipment_sql.CURRENT_VERSIONS_SQL,
    equipment.equipment_descriptions: equipment_sql.DESCRIPTIONS_SQL,
    equipment.location_addresses: equipment_sql.LOCATION_ADDRESSES_SQL,
    boms.bom_latest_lines: boms_sql.LATEST_LINES_SQL,
    boms.bom_live_status: boms_sql.ACTIVE_STATUS_SQL,
    boms.bom_active_lines: boms_sql.ACTIVE_LINES_SQL,
    boms.bom_line_version_history: boms_sql.VERSION_HISTORY_SQL,
    boms.material_supersessions: boms_sql.SUPERSESSIONS_SQL,
    boms.bom_counter_order_conflicts: boms_sql.COUNTER_ORDER_CONFLICTS_SQL,
    boms.bom_line_classification: boms_sql.LINE_CLASSIFICATION_SQL,
    boms.spare_attribute_matrix: boms_sql.ATTRIBUTE_MATRIX_SQL,
    boms.bom_class_key_collisions: boms_sql.CLASS_KEY_COLLISIONS_SQL,
    boms.bom_list_value: boms_sql.LIST_VALUE_SQL,
    boms.bom_line_price_as_of: boms_sql.PRICE_AS_OF_SQL,
    boms.bom_alternative_differences: boms_sql.ALTERNATIVE_DIFFERENCES_SQL,
    boms.identical_boms: boms_sql.IDENTICAL_BOMS_SQL,
    boms.similar_boms: boms_sql.SIMILAR_BOMS_SQL,
    boms.material_association_rules: boms_sql.ASSOCIATION_RULES_SQL,
    boms.bom_lines_validated_load: boms_sql.VALIDATED_LOAD_SQL,
    boms.bom_active_lines_incremental: boms_sql.ACTIVE_LINE_CHANGES_SQL,
    materials.material_list_prices: materials_sql.LIST_PRICES_SQL,
    materials.material_margins: materials_sql.MARGINS_SQL,
    materials.price_validity_conflicts: materials_sql.VALIDITY_CONFLICTS_SQL,
    materials.material_where_used: materials_sql.WHERE_USED_SQL,
    materials.material_value_classes: materials_sql.ABC_CLASSES_SQL,
    materials.frequent_materials: materials_sql.FREQUENT_MATERIALS_SQL,
    materials.material_valuations: materials_sql.VALUATIONS_SQL,
    materials.list_price_changes: materials_sql.PRICE_CHANGES_SQL,
    mart.bom_items: mart_sql.BOM_ITEMS_SQL,
    mart.spare_parts_mart_publish: mart_sql.MART_INVENTORY_SQL,
    mart.bom_headers_in_scope: mart_sql.HEADERS_IN_SCOPE_SQL,
    mart.bom_items_row_multiplication: mart_sql.JOIN_FANOUT_SQL,
    mart.bom_line_exclusions: mart_sql.LINE_EXCLUSIONS_SQL,
    mart.recommended_spares_by_model: mart_sql.RECOMMENDED_SPARES_SQL,
    mart.equipment_subtree_rollup: mart_sql.SUBTREE_ROLLUP_SQL,
    mart.site_spare_demand: mart_sql.SITE_DEMAND_SQL,
    audits.landing_key_audit: audits_sql.KEY_AUDIT_SQL,
    audits.landing_reference_audit: audits_sql.DANGLING_IDS_SQL,
    boms.bom_value_bridge: boms_sql.VALUE_BRIDGE_SQL,
    mart.spare_parts_star_load: mart_sql.STAR_SQL,
    audits.english_text_gaps: audits_sql.TEXT_GAPS_SQL,
}

# Simulate a large cluster for the dirty dataset: no table is small enough to broadcast, and skewed keys exceed the task row limit.
SETTINGS_BY_DATASET = {
    "sf0.01": {},
    "dirty": {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_CONF: "4"},
    "empty": {},
}


@pytest.fixture(scope="module")
def runs(request, spark, landing_folders):
    """Run the selected jobs concurrently in separate sessions, since each job uses only one core on small tables."""

    def run_job(job, tables):
        session = spark.newSession()
        with settings(session, SETTINGS_BY_DATASET[tables]):
            result_df = job(session, landing_folders[tables])
            return result_df, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, landing_folders, job, tables, capsys):
    result_df, rows = runs[job, tables].result()
    expected_columns, expected_rows = run_duckdb_sql(
        landing_folders[tables], REFERENCE_SQL_BY_QUERY[job]
    )
    assert result_df.columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert expected_rows or tables == "empty"

    plan = get_physical_plan(result_df, capsys)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]
