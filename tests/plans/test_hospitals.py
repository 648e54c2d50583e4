"""Test the hospital forecast and the stored panel with handwritten data."""

from datetime import date, datetime

import pytest

from martwright.plans.hospitals import forecast, panel
from martwright.sources.tables import read_table, replace_table
from tests.support import make_landing_df, collect_sorted


def make_reports_df(spark, rows):
    return make_landing_df(spark, "hospital_years", rows)


def make_yearly_reports(counts, **attributes):
    """Build one report per count, for consecutive years ending in 2022."""
    return [
        dict(report_year=year, hospitals=n, **attributes)
        for year, n in enumerate(counts, 2023 - len(counts))
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        pytest.param([2, 4, 6], [8, 10, 22], id="rising"),
        pytest.param([9, 6, 3], [0, -3, -21], id="falling below zero"),
        pytest.param([1, None, 2], [3, 3, 6], id="null count and exact half"),
        pytest.param([5], [None, None, None], id="one year"),
    ],
)
def test_forecast_projects_trend_to_2023_2024_and_2030(spark, counts, expected):
    hospitals_by_year = dict(
        collect_sorted(
            forecast.build_forecast(
                make_reports_df(spark, make_yearly_reports(counts))
            ),
            "report_year",
            "hospitals",
        )
    )
    assert len(hospitals_by_year) == len(counts) + 8
    assert [hospitals_by_year[year] for year in ("2023", "2024", "2030")] == expected


def test_centres_needed_is_at_least_one_or_null(spark):
    rows = [
        dict(country="a"),
        dict(country="b", population=10_000, incidence=100.0),
        dict(country="c", population=None),
        dict(country="d", throughput=0.0),
    ]
    actual = collect_sorted(
        forecast.with_centres_needed(make_reports_df(spark, rows)),
        "country",
        "cases",
        "centres_needed",
    )
    assert actual == [
        ("a", 2000, 10),
        ("b", 10, 1),
        ("c", None, None),
        ("d", 2000, None),
    ]


@pytest.mark.parametrize(
    ("change", "row_count"), [(dict(population=5), 16), (dict(lmic="Yes"), 32)]
)
def test_attribute_changes_fan_out_projection_rows(spark, change, row_count):
    assert (
        forecast.project_trends(
            make_reports_df(
                spark, make_yearly_reports([1, 2]) + make_yearly_reports([3], **change)
            )
        ).count()
        == row_count
    )


@pytest.fixture
def stored_forecast(spark, namespace):
    rows = (
        make_yearly_reports([1, 2], country=None)
        + make_yearly_reports([2, 5, 8], country="B")
        + make_yearly_reports([6, 9], country="A") * 2
    )
    replace_table(make_reports_df(spark, rows), f"{namespace}.hospital_years")
    return forecast.write_forecast(
        spark, namespace, namespace, first_year=2023, horizon=2
    )


def test_stored_forecast_is_ordered_with_nulls_last(stored_forecast):
    keys = [(row.country, row.report_year) for row in stored_forecast.collect()]
    assert keys == collect_sorted(stored_forecast, "country", "report_year")


def test_cap_updates_table_idempotently_and_flags_ambiguous_countries(
    spark, namespace, stored_forecast
):
    expected = [
        ("A", "2023", 12, True),
        ("A", "2024", 15, True),
        ("B", "2023", 10, False),
        ("B", "2024", 10, False),
    ]
    for _ in range(2):
        capped_df = forecast.cap_stored_forecast(spark, namespace, date(2023, 7, 1))
        projected_df = capped_df.filter("report_year > '2022' AND country IS NOT NULL")
        assert (
            collect_sorted(
                projected_df, "country", "report_year", "hospitals", "ambiguous"
            )
            == expected
        )
    stored_df = read_table(spark, f"{namespace}.{forecast.FORECAST_TABLE}")
    assert stored_df.dtypes == stored_forecast.dtypes
    assert collect_sorted(stored_df) == collect_sorted(capped_df.drop("ambiguous"))


def test_cap_defaults_to_current_date_and_preserves_past_years(
    spark, namespace, stored_forecast
):
    assert collect_sorted(
        forecast.cap_stored_forecast(spark, namespace).drop("ambiguous")
    ) == collect_sorted(stored_forecast)


def test_corrections_update_only_hospital_count_and_are_idempotent(spark, namespace):
    table = f"{namespace}.counts"
    original_df = replace_table(
        make_reports_df(spark, make_yearly_reports([1, 2, 3])), table
    )
    corrections = (
        make_yearly_reports([None, 9], population=5)
        + make_yearly_reports([7], loaded_at=datetime(2023, 1, 1))
        + [dict(country="new")]
    )
    for _ in range(2):
        panel.apply_corrections(make_reports_df(spark, corrections), table)
        assert collect_sorted(read_table(spark, table), "report_year", "hospitals") == [
            (2020, 1),
            (2021, None),
            (2022, 7),
        ]
    assert collect_sorted(read_table(spark, table).drop("hospitals")) == collect_sorted(
        original_df.drop("hospitals")
    )


def test_merge_handles_out_of_order_and_replayed_batches(spark, namespace):
    older_batch = make_yearly_reports([1, 2]) + [
        dict(country=None, report_year=2022),
        dict(report_year=None),
    ]
    newer_batch = make_yearly_reports([None], loaded_at=datetime(2023, 1, 1), ropu=None)
    for batch in (newer_batch, older_batch, older_batch):
        merged_df = panel.merge_reports(make_reports_df(spark, batch), namespace)
    assert collect_sorted(merged_df, "report_year", "hospitals", "ropu") == [
        (2021, 1, "North"),
        (2022, None, None),
    ]
    quarantine_df = read_table(spark, f"{namespace}.{panel.QUARANTINE_TABLE}")
    assert collect_sorted(quarantine_df, "country", "report_year") == [
        ("A", None),
        (None, 2022),
    ]
