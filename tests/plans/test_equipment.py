"""Test the equipment master and structure with handwritten data."""

import pytest

from martwright import Landing, MartRules
from martwright.plans.equipment.master import build_equipment_master
from martwright.plans.equipment.structure import build_structure_from_landing
from tests.support import make_landing, get_physical_plan, collect_sorted

# Each row is (equipment number, parent equipment number, description).
INSTALLATION = [
    ("1", " ", "Spare Part Products A"),
    ("2", "1", "Pump"),
    ("3", "2", None),
    ("4", "1", "In/Out"),
    ("5", "", "Spare Part Products B"),
    ("6", "5", "Fan"),
    ("7", "99", "Orphan"),
    ("8", "9", "Loop"),
    ("9", "8", "Loop"),
    ("10", "", "Spare Part Products Eiffel"),
    ("11", "10", "Fan"),
    ("12", "10", "Fan"),
    ("100", None, "Spare Part Products Error"),
    *((str(number), str(number - 1), "Link") for number in range(101, 118)),
]


@pytest.fixture(scope="module")
def landing(spark):
    return make_landing(
        spark,
        equipment_versions=[
            dict(equnr=equnr, hequi=parent) for equnr, parent, _ in INSTALLATION
        ],
        equipment=[
            dict(equnr=equnr, typbz="SGT- 800 B" if equnr == "1" else None)
            for equnr, _, _ in INSTALLATION
        ],
        object_texts=[
            dict(objkey=equnr, tabname="EQKT", txt=text)
            for equnr, _, text in INSTALLATION
        ],
    )


@pytest.fixture(scope="module")
def structure(landing):
    return {row.equnr: row for row in build_structure_from_landing(landing).collect()}


def test_excludes_small_blocklisted_and_unreachable_trees(structure):
    assert sorted(map(int, structure)) == [1, 2, 3, 4, *range(100, 118)]


def test_nodes_inherit_tree_size_and_root_model(structure):
    pump = structure["2"]
    assert pump.path == "/1 Spare Part Products A/2 Pump"
    assert (pump.nodes_in_tree, pump.root_model, pump.root_family) == (
        4,
        "SGT- 800 B",
        "SGT-800",
    )
    assert structure["101"].root_family == "Other"


def test_level_columns_match_path_segments(structure):
    assert (structure["4"].level2, structure["4"].level3, structure["4"].level4) == (
        "4 In",
        "Out",
        None,
    )
    assert (structure["3"].label, structure["3"].level3) == (None, "")
    assert structure["117"].level16 == "115 Link"


def test_rules_configure_tree_filters(landing):
    rules = MartRules(
        least_tree_size=2,
        wanted_words=("Products B", "Eiffel"),
        barred_words=(),
        level_count=2,
    )
    structure_df = build_structure_from_landing(landing, rules)
    assert sorted(int(row.equnr) for row in structure_df.collect()) == [
        5,
        6,
        10,
        11,
        12,
    ]
    assert "level3" not in structure_df.columns


def test_rules_configure_plants_language_and_equipment_types(landing):
    assert build_equipment_master(landing, MartRules(plants=("2800",))).isEmpty()
    assert build_equipment_master(landing, MartRules(equipment_types=("C",))).isEmpty()
    assert set(
        collect_sorted(
            build_equipment_master(landing, MartRules(language="D")), "label"
        )
    ) == {(None,)}


def test_hierarchy_query_prunes_address_scans_and_pushes_down_filters(
    spark, data_root, capsys
):
    master_df = build_equipment_master(
        Landing.in_folder(spark, str(data_root / "sf0.001"))
    )
    plan = get_physical_plan(
        master_df.select("equnr", "parent", "label").distinct(), capsys
    )
    assert plan.count("FileScan") == 3
    assert (
        "PushedFilters: [IsNotNull(datbi), IsNotNull(eqlfn), EqualTo(datbi,99991231)"
        in plan
    )
