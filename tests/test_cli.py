import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.cli import available_jobs, main
from martwright.sources.tables import read_table
from tests.support import make_landing_arrow_table, collect_sorted, write_landing

parametrize_small_dataset = pytest.mark.parametrize(
    "data_dir", ["sf0.001"], indirect=True
)


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(available_jobs())
    assert {"bom_items", "hospital_forecast_table"} <= set(listed_jobs)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert not [name for name in available_jobs() if f"| `{name}` |" not in readme]


@parametrize_small_dataset
def test_run_writes_result_to_table(spark, data_dir, namespace):
    assert (
        main(
            ["run", "material_list_prices", data_dir, "--table", f"{namespace}.prices"]
        )
        == 0
    )
    expected_df = available_jobs()["material_list_prices"](spark, data_dir)
    assert collect_sorted(read_table(spark, f"{namespace}.prices")) == collect_sorted(
        expected_df
    )


@parametrize_small_dataset
def test_forecast_and_mart_from_registered_landing_tables(
    spark, data_dir, namespace, tmp_path
):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"plants": ["2800"]}))
    for command in (
        ["register-landing", data_dir, f"{namespace}_landing"],
        [
            "forecast",
            f"{namespace}_landing",
            namespace,
            "--first-year",
            "2024",
            "--horizon",
            "2",
        ],
        ["cap-forecast", namespace, "--as-of", "2024-01-01"],
        [
            "publish-mart",
            f"{namespace}_landing",
            namespace,
            namespace,
            "--rules",
            str(rules_path),
        ],
    ):
        assert main(command) == 0
    assert (
        read_table(spark, f"{namespace}.hospital_forecast")
        .selectExpr("max(report_year)")
        .first()[0]
        == "2025"
    )
    assert set(
        collect_sorted(read_table(spark, f"{namespace}.v_equipment"), "iwerk")
    ) == {("2800",)}


@parametrize_small_dataset
def test_stream_processes_available_input_files(spark, data_dir, namespace, tmp_path):
    (tmp_path / "bom_lines").mkdir()
    pq.write_table(
        make_landing_arrow_table("bom_lines", [{}, {}]),
        tmp_path / "bom_lines" / "first.parquet",
    )
    main(["register-landing", data_dir, namespace])
    main(
        [
            "stream",
            "priced-lines",
            str(tmp_path),
            namespace,
            str(tmp_path / "progress"),
            "--landing",
            namespace,
        ]
    )
    assert collect_sorted(
        read_table(spark, f"{namespace}.bom_priced_lines"), "idnrk"
    ) == [("M",)]


def test_failed_refresh_returns_nonzero_exit_code(spark, namespace, capsys):
    spark.sql(
        f"CREATE VIEW {namespace}.vw_broken AS SELECT 1 div id AS n FROM range(1)"
    )
    assert main(["refresh-reports", namespace, "none"]) == 0
    assert main(["refresh-reports", namespace, "broken"]) == 1
    assert capsys.readouterr().out.splitlines() == [
        "No view matches.",
        "vw_broken: failed",
    ]


def test_cap_forecast_writes_all_ambiguous_countries(spark, namespace, tmp_path):
    # Two distinct population values produce two forecast rows per country and year.
    countries = [f"country {number:02}" for number in range(30)]
    yearly_rows = [
        dict(report_year=year, hospitals=1, population=year) for year in (2021, 2022)
    ]
    hospital_rows = [
        dict(country=name, **row) for name in countries for row in yearly_rows
    ]
    for command in (
        [
            "register-landing",
            write_landing(tmp_path, {"hospital_years": hospital_rows}),
            f"{namespace}_landing",
        ],
        ["forecast", f"{namespace}_landing", namespace],
        ["cap-forecast", namespace, "--as-of", "2024-01-01"],
    ):
        assert main(command) == 0
    assert collect_sorted(
        read_table(spark, f"{namespace}.hospital_forecast_ambiguous")
    ) == [(name,) for name in countries]
