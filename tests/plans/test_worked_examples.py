"""Tests that run jobs on small inputs and compare with hand-calculated results. All data is synthetic."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from martwright.plans.audits import queries as audits
from martwright.plans.boms import queries as boms
from martwright.plans.hospitals import queries as hospitals
from martwright.plans.mart import queries as mart
from martwright.plans.materials import queries as materials
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_same_rows,
    collect_sorted,
    write_landing,
)

NEXT_YEAR = datetime(2023, 5, 1)
ROOT_TEXT = dict(objkey="1", tabname="EQKT", txt="Spare Part Products")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted(
        job(spark, write_landing(tmp_path, tables))
    )


def make_yearly_reports(counts_by_year, **attributes):
    return [
        dict(report_year=year, hospitals=count, **attributes)
        for year, count in counts_by_year.items()
    ]


def make_price_records(matnr, amount, datab="20200101", datbi="99991231"):
    knumh = f"{matnr}-{datab}"
    return [
        dict(
            tabname="A909",
            knumh=knumh,
            matnr=matnr,
            kschl="PR00",
            vkorg="1100",
            datab=datab,
            datbi=datbi,
        ),
        dict(tabname="KONP", knumh=knumh, kunnr="", kbetr=amount),
    ]


def make_active_lines(*lines):
    """Build input tables containing the given BOM lines and an active status record for each."""
    status_rows = [
        {key: line[key] for key in ("stlnr", "stlkn") if key in line} for line in lines
    ]
    return dict(bom_lines=list(lines), bom_status=status_rows)


def make_equipment_tree(**parents):
    """Build a hierarchy rooted at equipment 1. Each keyword (e2, e3, ...) sets that equipment's parent."""
    parent_by_node = {"1": "", **{name[1:]: parent for name, parent in parents.items()}}
    return dict(
        equipment_versions=[
            dict(equnr=node, hequi=parent, iloan=f"L{node}")
            for node, parent in parent_by_node.items()
        ],
        equipment=[dict(equnr=node) for node in parent_by_node],
    )


def test_backtest(run):
    panel = make_yearly_reports({2020: 1, 2021: 3, 2022: 4}) + make_yearly_reports(
        {2020: 10, 2021: 10, 2022: 13, 2023: None}, country="B"
    )
    actual = run(hospitals.hospital_forecast_backtest, hospital_years=panel)
    assert_same_rows(
        actual, [(2021, 1, 2, (1 + 3) / 2, sqrt((1 + 9) / 2), (1 + 3) / 2)]
    )


def test_uncertainty(run):
    panel = make_yearly_reports({2020: 1, 2021: 4, 2022: 4}) + make_yearly_reports(
        {2020: 1, 2021: 2}, country="too short"
    )
    actual = run(hospitals.hospital_forecast_uncertainty, hospital_years=panel)
    # The fitted line is 3 + 1.5 * (year - 2021); its residuals -0.5, 1 and -0.5 have a sum of squares of 1.5.
    assert_same_rows(
        actual,
        [
            ("A", 2021 + d, 3, 3 + 1.5 * d, sqrt(1.5 * (4 / 3 + d * d / 2)))
            for d in range(2, 10)
        ],
    )


def test_gap_fill(run):
    panel = make_yearly_reports(
        {2009: None, 2010: 2, 2011: None, 2013: 8}
    ) + make_yearly_reports({2012: -1}, country="B")
    assert run(hospitals.hospital_panel_gap_fill, hospital_years=panel) == [
        ("A", 2010, 2.0, False),
        ("A", 2011, 4.0, True),
        ("A", 2012, 6.0, True),
        ("A", 2013, 8.0, False),
        ("B", 2012, -1.0, False),
    ]


def test_surplus_does_not_offset_shortfall_across_countries(run):
    # Each country needs ten centres.
    counts_by_country = {"A": 4, "B": 30, "C": -2}
    panel = [
        row
        for country, count in counts_by_country.items()
        for row in make_yearly_reports({2021: count, 2022: count}, country=country)
    ]
    expected = [("North", year, 3, 4 + 30, 30, 6 + 10, 2) for year in range(2023, 2031)]
    assert run(hospitals.regional_centre_shortfall, hospital_years=panel) == expected


def test_restatements_count_days_until_current_value_took_effect(run):
    loads_by_year = {
        2020: {0: 5, 10: 7, 300: 7},
        2021: {0: 5, 10: 7, 20: None, 30: 7},
        2022: {0: 5, 10: 7, 20: 5},
    }
    panel = [
        dict(
            report_year=year,
            hospitals=count,
            loaded_at=DEFAULT_LOADED_AT + timedelta(day_offset),
        )
        for year, counts in loads_by_year.items()
        for day_offset, count in counts.items()
    ]
    actual = run(hospitals.hospital_restatements, hospital_years=panel)
    assert actual == [("A", 2020, 5, 7, 10, 2), ("A", 2021, 5, 7, 30, 2)]


def test_key_audit(run):
    lines = [
        {},
        dict(loaded_at=NEXT_YEAR),
        dict(stlkn="2"),
        dict(stlkn="2", idnrk=None),
    ]
    lines += [dict(stlkn=""), dict(stpoz=None)]
    actual = run(audits.landing_key_audit, bom_lines=lines)
    assert len(actual) == 16
    assert [row for row in actual if any(row[1:])] == [("STPO", 6, 1, 3, 2, 1)]


def test_reference_audit(run):
    lines = [dict(idnrk=material) for material in ("M", "m", "m", " ", None)]
    links = [dict(equnr="1", stlnr="B"), dict(equnr="01", stlnr="C")]
    tables = dict(bom_lines=lines, bom_links=links, equipment=[dict(equnr="1")] * 2)
    actual = run(
        audits.landing_reference_audit,
        material_records=[dict(tabname="MARA", matnr="M")],
        **tables,
    )
    assert actual == [("bom", "C", 1), ("link", "01", 1), ("material", "m", 2)]


def test_text_gaps(run):
    descriptions = [
        ("1", "E", "Pump"),
        ("1", "E", "Pump"),
        ("2", "E", "Pump"),
        ("2", "E", "pump"),
        ("9", "D", "Unbekannt"),
    ]
    descriptions += [("3", "E", " "), ("3", "e", "Fan"), ("3", "D", "Lüfter")]
    texts = [
        dict(objkey=key, tabname="EQKT", spras=language, txt=text)
        for key, language, text in descriptions
    ]
    tables = dict(
        equipment=[dict(equnr=key) for key in "123"],
        material_records=[dict(tabname="MARA", matnr="1")],
    )
    assert run(audits.english_text_gaps, object_texts=texts, **tables) == [
        ("equipment", "2", "ambiguous", 2, ""),
        ("equipment", "3", "missing", 0, "D,e"),
        ("material", "1", "missing", 0, ""),
    ]


def test_margins(run):
    costs = [
        ("A", "S", 4, 99),
        ("A", "S", 5, 99),
        ("B", "V", 1, 20),
        ("C", "S", 0, 3),
        ("D", "S", 1, 1),
    ]
    valuations = [
        dict(
            tabname="MBEW",
            matnr=matnr,
            bwkey="1100",
            bwtar="",
            vprsv=price_control,
            stprs=standard_price,
            verpr=moving_avg_price,
        )
        for matnr, price_control, standard_price, moving_avg_price in costs
    ]
    prices = (
        make_price_records("A", 10)
        + make_price_records("B", 10)
        + make_price_records("C", 10)
    )
    assert run(
        materials.material_margins, material_records=valuations, price_records=prices
    ) == [
        ("A", "1100", 5, 10, 5, 2.0, "ok"),
        ("B", "1100", 20, 10, -10, 0.5, "below_cost"),
        ("C", "1100", None, 10, None, None, "no_cost"),
        ("D", "1100", 1, None, None, None, "no_price"),
    ]


def test_validity_conflicts(run):
    periods = [("0101", "0131"), ("0110", "0112"), ("0201", "0210"), ("0215", "0220")]
    periods += [("0230", "0301"), ("0402", "0401")]
    prices = [
        row
        for start, end in periods
        for row in make_price_records("M", 1, f"2022{start}", f"2022{end}")
    ]
    assert [
        (row[4], *row[6:])
        for row in run(materials.price_validity_conflicts, price_records=prices)
    ] == [
        ("20220110", "overlap", 3),
        ("20220215", "gap", 4),
        ("20220230", "invalid", None),
        ("20220402", "invalid", None),
    ]


def test_price_changes_skip_invalid_periods_and_include_drop_to_zero(run):
    prices = [row for material in "ABC" for row in make_price_records(material, 10)]
    prices += (
        make_price_records("A", 500, "20220101", "20210101")
        + make_price_records("B", 0, "20220101")
        + make_price_records("C", 99, "20220101")
    )
    actual = run(materials.list_price_changes, price_records=prices)
    assert actual == [
        ("B", date(2022, 1, 1), 10, 0, True),
        ("C", date(2022, 1, 1), 10, 99, False),
    ]


def test_material_is_superseded_only_if_absent_from_next_version(run):
    versions_by_line = {
        "tied": [("1", "A"), ("1", "Z")],
        "stays": [("1", "S"), ("2", "S"), ("2", "M")],
        "chain": [("2", "X"), ("9", "Y"), ("10", "M")],
        "dead end": [("1", "P"), ("2", "Q")],
    }
    archive = [
        dict(
            archive_id=0,
            stlnr="closed",
            stlty="E",
            stlkn=line,
            stpoz=counter,
            idnrk=material,
        )
        for line, versions in versions_by_line.items()
        for counter, material in versions
    ]
    actual = run(
        boms.material_supersessions, bom_line_archive=archive, **make_active_lines({})
    )
    assert actual == [
        ("P", "Q", 1, None, None),
        ("X", "Y", 1, "M", 2),
        ("Y", "M", 1, "M", 1),
    ]


def test_line_exclusions(run):
    lines = [
        {},
        dict(stlkn="2", postp="T"),
        dict(stlkn="3"),
        dict(stlkn="4"),
        dict(stlkn="4"),
        dict(stlnr="C"),
    ]
    status_rows = [
        {},
        dict(stlkn="2"),
        dict(stlkn="3", stasz="x"),
        dict(stlkn="4", lkenz="X"),
        dict(stlnr="C"),
    ]
    tables = dict(
        bom_lines=lines,
        bom_status=status_rows,
        bom_links=[dict(equnr="2")],
        object_texts=[ROOT_TEXT],
    )
    assert run(
        mart.bom_line_exclusions, **make_equipment_tree(e2="1", e3="1"), **tables
    ) == [
        ("B", "2", "no_stock_version", 1),
        ("B", "3", "no_status", 1),
        ("B", "4", "not_live", 2),
        ("C", "1", "out_of_scope", 1),
    ]


def test_subtree_rollup_counts_shared_bom_once_per_equipment(run):
    links = [dict(equnr="2"), dict(equnr="3"), dict(equnr="1", stlan="5")]
    tables = dict(bom_links=links, price_records=make_price_records("M", 10))
    lines = make_active_lines(dict(menge=2), dict(stlkn="2", idnrk="unpriced"))
    assert run(
        mart.equipment_subtree_rollup,
        **make_equipment_tree(e2="1", e3="2"),
        **lines,
        **tables,
    ) == [
        ("1", 0, 0, 3, 2, 4, 40),
        ("2", 2, 20, 2, 1, 4, 40),
        ("3", 2, 20, 1, 0, 2, 20),
    ]


def test_site_demand_uses_inherited_equipment_address(run):
    sites = [
        dict(tabname="ILOA", iloan="L2", adrnr="S"),
        dict(tabname="ADRC", addrnumber="S"),
    ]
    classes = [
        dict(tabname="INOB", objek="EB7", klart="023", cuobj="O"),
        dict(tabname="AUSP", objek="O", klart="023", atinn="16648", atflv=3.0),
    ]
    tables = dict(
        site_records=sites,
        class_records=classes,
        bom_links=[dict(equnr=key) for key in "123"],
    )
    tables |= (
        make_equipment_tree(e2="1", e3="2")
        | make_active_lines(dict(clszu="7"))
        | dict(price_records=make_price_records("M", 10))
    )
    assert run(mart.site_spare_demand, **tables) == [
        ("S", "M", 6, 60),
        (None, "M", 3, 30),
    ]


def test_value_classes(run):
    values = {"W": 70, "X": 20, "Y": 6, "Z": 4}
    lines = make_active_lines(
        *(
            dict(stlkn=material, idnrk=material, menge=value)
            for material, value in values.items()
        )
    )
    prices = [row for material in values for row in make_price_records(material, 1)]
    actual = run(
        materials.material_value_classes,
        price_records=prices,
        bom_links=[dict(equnr="1")],
        **lines,
    )
    assert [(*row[:2], row[-1]) for row in actual] == [
        ("W", 70, "A"),
        ("X", 20, "A"),
        ("Y", 6, "B"),
        ("Z", 4, "C"),
    ]


def test_alternative_differences(run):
    lines_by_alternative = {"01": "123", "02": "12", "03": "14"}
    status_rows = [
        dict(stlal=alternative, stlkn=line)
        for alternative, lines in lines_by_alternative.items()
        for line in lines
    ]
    lines = [*(dict(stlkn=line) for line in "1234"), dict(stlnr="single")]
    actual = run(
        boms.bom_alternative_differences,
        bom_lines=lines,
        bom_status=[*status_rows, dict(stlnr="single")],
    )
    assert actual == [
        ("B", "01", 3, 3, 1, 1),
        ("B", "02", 3, 2, 1, 0),
        ("B", "03", 3, 2, 1, 1),
    ]


def test_value_bridge(run):
    new_lines = [
        dict(stpoz="2", menge=5, loaded_at=NEXT_YEAR),
        dict(stlkn="3", menge=100, loaded_at=NEXT_YEAR),
    ]
    tables = make_active_lines(dict(menge=2), dict(stlkn="2", menge=7), *new_lines)
    tables["bom_status"].append(
        dict(stlkn="2", stasz="2", lkenz="X", loaded_at=NEXT_YEAR)
    )
    prices = make_price_records("M", 10, "20200101", "20221231") + make_price_records(
        "M", 11, "20230101"
    )
    assert run(boms.bom_value_bridge, price_records=prices, **tables) == [
        ("B", "01", 90, 9, 1100, 77, 33, 1155)
    ]


def test_star_surrogate_keys_are_stable_across_loads(run):
    new_lines = [dict(stpoz="2", idnrk="A", menge=3), dict(stlnr="C", idnrk="")]
    tables = make_equipment_tree(e2="1", e3="1") | make_active_lines(
        {}, *(line | dict(loaded_at=NEXT_YEAR) for line in new_lines)
    )
    tables |= dict(
        bom_links=[dict(equnr="3"), dict(equnr="1", stlnr="C")],
        price_records=make_price_records("A", 10),
    )
    texts = [
        ROOT_TEXT,
        *(dict(objkey="A", tabname="MAKT", txt=text) for text in ("Axle", "Shaft")),
    ]
    assert run(mart.spare_parts_star_load, object_texts=texts, **tables) == [
        (1, "3", None, "B", "1", 2, "A", "Shaft", 10, 3),
        (2, "1", "1 Spare Part Products", "C", "1", 0, None, None, None, 1),
    ]
