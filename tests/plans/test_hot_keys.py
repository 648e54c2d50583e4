"""Test jobs end to end on skewed data where one material, one BOM and one tree each account for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from martwright import Landing
from martwright.plans.boms.value import compute_list_values
from martwright.plans.equipment.structure import build_equipment_structure
from martwright.plans.mart.items import bom_items
from martwright.plans.materials.prices import get_valuations_with_status_dates
from tests.support import (
    MINI_CLUSTER_SETTINGS,
    max_task_row_share,
    make_df,
    get_physical_plan,
    settings,
)


@pytest.fixture(autouse=True)
def miniature_cluster(spark):
    with settings(spark, MINI_CLUSTER_SETTINGS):
        yield


def inject_hot_key(column, hot_value, *hash_columns):
    return F.when(
        F.pmod(F.xxhash64(F.lit(column), *hash_columns), F.lit(3)) == 0, hot_value
    ).otherwise(F.col(column))


@pytest.fixture(scope="module")
def landing(spark, landing_folders, tmp_path_factory):
    base_landing = Landing.in_folder(spark, landing_folders["sf0.1"])
    material_id = base_landing.source("MARA").first().matnr
    bom_id = base_landing.table("bom_links").filter("stlan = '4'").first().stlnr
    hot_bom_columns = {
        "stlkn": F.concat("stlnr", "stlkn"),
        "stlnr": inject_hot_key("stlnr", bom_id, "stlnr"),
    }
    overrides_by_table = {
        "bom_lines": {
            **hot_bom_columns,
            "idnrk": inject_hot_key("idnrk", material_id, "stlnr", "stlkn"),
        },
        "bom_status": hot_bom_columns,
    }
    folder = tmp_path_factory.mktemp("hot")
    for name, columns in overrides_by_table.items():
        base_landing.table(name).withColumns(columns).repartition(16).write.parquet(
            f"{folder}/{name}.parquet"
        )
    skewed_landing = Landing.in_folder(spark, str(folder))
    return Landing(
        spark,
        lambda name: (
            skewed_landing if name in overrides_by_table else base_landing
        ).table(name),
    )


def test_bom_items_distribute_hot_material_across_tasks(landing):
    items_df = bom_items(landing, structure=landing.table("bom_links"))
    assert max_task_row_share(items_df) < 0.15


def with_extra_rows(base_landing, table, extra_df):
    """Return a landing layer with extra rows appended to the given table."""
    extended_df = base_landing.table(table).unionByName(
        extra_df, allowMissingColumns=True
    )
    return Landing(
        base_landing.spark,
        lambda name: extended_df if name == table else base_landing.table(name),
    )


def test_bom_items_distribute_high_fan_out_bom_across_tasks(spark, landing_folders):
    base_landing = Landing.in_folder(spark, landing_folders["sf0.1"])
    line_counts_df = (
        base_landing.table("bom_lines").filter("stlty = 'E'").groupBy("stlnr").count()
    )
    bom_id = (
        line_counts_df.filter("count >= 350").orderBy("count", "stlnr").first().stlnr
    )
    links_df = spark.range(1000).selectExpr(
        "concat('new', id) AS equnr", f"'{bom_id}' AS stlnr", "'4' AS stlan"
    )
    items_df = bom_items(
        with_extra_rows(base_landing, "bom_links", links_df), structure=links_df
    )
    assert items_df.count() > 200_000
    assert max_task_row_share(items_df) < 0.15


def test_valuations_distribute_hot_material_across_tasks(spark, landing_folders):
    base_landing = Landing.in_folder(spark, landing_folders["sf0.01"])
    material_id = base_landing.source("MARA").first().matnr
    valuations_df = spark.range(20_000).selectExpr(
        "'MBEW' AS tabname",
        f"'{material_id}' AS matnr",
        "'1100' AS bwkey",
        "'' AS bwtar",
        "string(id) AS laepr",
    )
    result_df = get_valuations_with_status_dates(
        with_extra_rows(base_landing, "material_records", valuations_df)
    )
    assert result_df.filter(F.col("matnr") == material_id).count() >= 20_000
    assert max_task_row_share(result_df) < 0.15


def test_price_lookup_uses_skew_join(landing, capsys):
    list_values_df = compute_list_values(landing)
    list_values_df.collect()
    assert "SortMergeJoin(skew=true) [idnrk" in get_physical_plan(
        list_values_df, capsys
    )


def test_equipment_structure_distributes_hot_tree_across_tasks(spark):
    master_df = spark.range(90_000, numPartitions=16).selectExpr(
        "string(id) AS equnr",
        "string(CASE WHEN id < 1000 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id % 1000 END) AS parent",
        "concat(id, ' Spare Part Products') AS label",
    )
    families_df = make_df(
        spark,
        "label string, typbz string, family string",
        [("0 Spare Part Products", "X", "Other")],
    )
    structure_df = build_equipment_structure(master_df, families_df)
    assert structure_df.count() == 90_000
    assert max_task_row_share(structure_df) < 0.15
