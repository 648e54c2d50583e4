"""Tests for the mart's BOM items and deployment, using hand-written test data."""

import re

import pytest

from martwright import Landing, MartRules
from martwright.plans.boms.lines import get_active_lines
from martwright.plans.mart import publish, queries, star
from martwright.plans.mart.items import bom_items
from martwright.plans.mart.sql import BOM_ITEMS_SQL
from martwright.sources.landing import register_landing
from martwright.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    make_landing,
    get_physical_plan,
    collect_sorted,
    settings,
)

CONDITION_ROW = dict(
    tabname="A909", knumh="K", matnr="M", kschl="PR00", vkorg="1100", datbi="99991231"
)
AMOUNT_ROW = dict(tabname="KONP", knumh="K", kunnr="", kbetr=5)
CLASS_OBJECT_ROW = dict(tabname="INOB", objek="EB7", klart="023", cuobj="O")
CHARACTERISTIC_VALUE_ROW = dict(
    tabname="AUSP", objek="O", klart="023", atinn="0000016648", atflv=2.0
)
VALUATION_ROW = dict(tabname="MBEW", matnr="M", bwkey="1100", bwtar="")


def items(spark, rules=MartRules(), **tables):
    """Build BOM items for one equipment with one active BOM line; ``tables`` overrides the default inputs."""
    default_tables = dict(
        bom_links=[dict(equnr="1")], bom_lines=[dict(clszu="7")], bom_status=[{}]
    )
    return bom_items(
        make_landing(spark, **{**default_tables, **tables}),
        make_df(spark, "equnr string", [("1",)] * 2),
        rules,
    )


@pytest.mark.parametrize(
    ("tables", "materials"),
    [
        pytest.param(
            dict(bom_lines=[dict(idnrk="a"), dict(idnrk="b")] * 2),
            "ab",
            id="tied versions",
        ),
        pytest.param(
            dict(bom_lines=[dict(stpoz="9"), dict(stpoz="10", idnrk="a")]),
            "M",
            id="version as text",
        ),
        pytest.param(
            dict(bom_lines=[{}, dict(stpoz="2", idnrk="a", postp="T")]),
            "M",
            id="newer text item",
        ),
        pytest.param(
            dict(bom_status=[dict(stasz="9", lkenz="X"), dict(stasz="10")]),
            "M",
            id="status as number",
        ),
        pytest.param(
            dict(bom_status=[{}, dict(stasz="2", lkenz="X")]), "", id="deleted last"
        ),
        pytest.param(
            dict(bom_status=[dict(lkenz=None), dict(stasz="x")]),
            "",
            id="no readable live status",
        ),
    ],
)
def test_items_include_only_active_lines(spark, tables, materials):
    assert collect_sorted(items(spark, **tables), "idnrk") == [
        (material,) for material in materials
    ]


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        pytest.param([CONDITION_ROW, AMOUNT_ROW, AMOUNT_ROW], ("K", 5), id="current"),
        pytest.param(
            [{**CONDITION_ROW, "datbi": "20220101"}, AMOUNT_ROW],
            (None, None),
            id="expired",
        ),
        pytest.param(
            [CONDITION_ROW, {**AMOUNT_ROW, "kunnr": " "}],
            ("K", None),
            id="for one customer",
        ),
    ],
)
def test_price(spark, records, expected):
    assert collect_sorted(items(spark, price_records=records), "knumh", "kbetr") == [
        expected
    ]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        pytest.param({}, ("Spare Parts Attribute 7", 2.0), id="known"),
        pytest.param(dict(klart="23"), (None, None), id="class written differently"),
        pytest.param(dict(atinn="999"), (None, 2.0), id="unknown attribute"),
        pytest.param(dict(atflv=0.5), (None, None), id="under one piece"),
    ],
)
def test_classification(spark, change, expected):
    classified_df = items(
        spark, class_records=[CLASS_OBJECT_ROW, {**CHARACTERISTIC_VALUE_ROW, **change}]
    )
    assert collect_sorted(classified_df, "attribute", "recommended_qty") == [expected]


def test_items_fan_out_by_alternative_attribute_and_valuation(spark):
    tables = dict(
        bom_status=[{}, dict(stlal="02")],
        class_records=[
            CLASS_OBJECT_ROW,
            CHARACTERISTIC_VALUE_ROW,
            {**CHARACTERISTIC_VALUE_ROW, "atinn": "444"},
        ],
        material_records=[
            VALUATION_ROW,
            VALUATION_ROW,
            {**VALUATION_ROW, "bwkey": "2800"},
        ],
    )
    assert items(spark, **tables).count() == 2 * 2 * 3
    assert (
        items(spark, MartRules(plants=("2800",), class_type=1), **tables).count() == 2
    )
    assert items(spark, MartRules(bom_usage=1), **tables).count() == 0


def build_mart_for_equipment(spark, equipment_ids, **tables):
    """Build BOM items for a single BOM linked to each of the given equipment IDs."""
    landing = make_landing(
        spark, bom_links=[dict(equnr=equnr) for equnr in equipment_ids], **tables
    )
    return bom_items(
        landing, make_df(spark, "equnr string", [(equnr,) for equnr in equipment_ids])
    )


@pytest.mark.parametrize(("users", "last_key"), [("1", "idnrk"), ("123", "stlnr")])
def test_join_with_largest_data_growth_runs_last(spark, capsys, users, last_key):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            build_mart_for_equipment(spark, users, bom_lines=[{}], bom_status=[{}]),
            capsys,
        )
    assert re.search(r"Join \[(\w+)#", plan)[1] == last_key
    assert "status_key" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize("users", ["1", "123"])
def test_null_keys_and_duplicates_give_same_items_in_either_join_order(spark, users):
    lines = [
        dict(clszu="7"),
        dict(stlkn="2", clszu="8", idnrk=None),
        dict(stlkn="3", idnrk=""),
        dict(stlkn=None),
    ]
    result_df = build_mart_for_equipment(
        spark,
        users,
        bom_lines=lines * 2,
        bom_status=[dict(stlkn=node) for node in ("1", "1", "2", "3", None)],
        class_records=[{**CLASS_OBJECT_ROW, "cuobj": None}] * 2,
        material_records=[VALUATION_ROW] * 2,
    )
    row_with_valuation = ("E", "M", "EB7", "1BE", "EB7", None, "1100")
    expected = [
        row_with_valuation,
        row_with_valuation,
        ("E", None, "EB8", "2BE", None, None, None),
        ("E", "", None, "3BE", None, None, None),
    ]
    columns = (
        "equnr",
        "stlty",
        "idnrk",
        "class_key",
        "status_key",
        "objek",
        "cuobj",
        "bwkey",
    )
    assert collect_sorted(result_df, *columns) == sort_rows(
        (equnr, *row) for equnr in users for row in expected
    )


def test_published_items_match_sql_and_are_not_shuffled_after_material_join(
    spark, data_root, capsys
):
    data_dir = str(data_root / "sf0.001")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.bom_items(spark, data_dir)
        plan = get_physical_plan(result_df, capsys)
    assert re.search(r"Join \[(\w+)#", plan)[1] == "idnrk"
    assert assert_matches_sql(result_df, data_dir, BOM_ITEMS_SQL)


def test_active_lines_shuffle_each_table_once(spark, data_root, capsys):
    landing = Landing.in_folder(spark, str(data_root / "sf0.001"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            get_active_lines(landing.table("bom_lines"), landing.table("bom_status")),
            capsys,
        )
    assert plan.count("Exchange") == 2


def test_rerun_completes_interrupted_deployment(
    spark, data_root, namespace, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    analytics_namespace = f"{namespace}_analytics"
    access_namespace = f"{namespace}_access"
    register_landing(spark, data_dir, namespace)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publish, "bom_items", raise_interrupt)
        publish.publish_mart(spark, namespace, analytics_namespace, access_namespace)
    publish.publish_mart(spark, namespace, analytics_namespace, access_namespace)

    expected = assert_matches_sql(
        read_table(spark, f"{access_namespace}.v_bom_items"), data_dir, BOM_ITEMS_SQL
    )
    row_counts = dict(
        collect_sorted(
            publish.build_mart_inventory(spark, analytics_namespace, access_namespace),
            "object_name",
            "row_count",
        )
    )
    assert (
        row_counts["class_codes"],
        row_counts["v_class_codes"],
        row_counts["v_bom_items"],
    ) == (2, 2, len(expected))
    assert [
        table.tableType
        for table in spark.catalog.listTables(access_namespace)
        if not table.isTemporary
    ] == ["VIEW"] * 4


def test_star_loads_reuse_materialized_structure(
    spark, landing_folders, monkeypatch, capsys
):
    plans = []
    monkeypatch.setattr(
        star,
        "load_star",
        lambda _, structure_df, __: plans.append(
            get_physical_plan(structure_df, capsys)
        ),
    )
    monkeypatch.setattr(star, "read_star", lambda *_: None)
    queries.spare_parts_star_load(spark, landing_folders["dirty"])
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
