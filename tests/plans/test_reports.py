import json

import pytest

from martwright.plans.reports.refresh import find_report_views, refresh_reports
from martwright.sources.tables import read_table
from tests.support import collect_sorted


@pytest.fixture
def define(spark, namespace):
    """Create three sales report views and two other views, and return a helper that creates or replaces a view."""

    def define_view(view, query):
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {query}")

    for view in ("vw_sales_c", "VW_SALES_A", "vw_sales_b", "vw_hr_a", "sales_draft"):
        define_view(view, "SELECT 1 AS amount")
    return define_view


def read_report_values(spark, namespace):
    """Return the amounts in each report table (``rpt_*``) and its copy (``mv_*``), keyed by table name."""
    table_names = (
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {namespace} LIKE 'rpt_*|mv_*'").collect()
    )
    return {
        name: [
            row[0]
            for row in collect_sorted(
                read_table(spark, f"{namespace}.{name}"), "amount"
            )
        ]
        for name in table_names
    }


def expected_sales_tables(**amounts):
    return {
        f"{prefix}_sales_{suffix}": [amount]
        for prefix in ("rpt", "mv")
        for suffix, amount in amounts.items()
    }


@pytest.mark.usefixtures("define")
def test_prefix_is_literal_and_matches_only_catalog_views(spark, namespace, request):
    spark.range(1).createOrReplaceTempView("vw_sales_temporary")
    request.addfinalizer(lambda: spark.catalog.dropTempView("vw_sales_temporary"))
    spark.range(1).write.saveAsTable(f"{namespace}.vw_sales_table")
    assert find_report_views(spark, namespace, "Sales") == [
        "vw_sales_a",
        "vw_sales_b",
        "vw_sales_c",
    ]
    assert len(find_report_views(spark, namespace, "")) == 4
    assert not any(
        find_report_views(spark, namespace, prefix)
        for prefix in ("%", "*", "s_les", "'")
    )


@pytest.mark.usefixtures("define")
def test_no_match_writes_nothing(spark, namespace):
    assert refresh_reports(spark, namespace, "none").status == "no_match"
    assert read_report_values(spark, namespace) == {}


def test_refresh_updates_reports_and_copies_and_keeps_original_column_names(
    spark, namespace, define
):
    assert refresh_reports(spark, namespace, "sales").status == "refreshed"
    define("vw_sales_a", "SELECT 2L AS renamed")
    assert refresh_reports(spark, namespace, "sales").status == "refreshed"
    assert read_report_values(spark, namespace) == expected_sales_tables(a=2, b=1, c=1)


@pytest.mark.parametrize(
    "broken",
    ["SELECT 2 AS amount, 0 AS extra", "SELECT 1 div id AS amount FROM range(1)"],
)
def test_refresh_returns_first_failure_and_completes_on_rerun(
    spark, namespace, define, broken
):
    refresh_reports(spark, namespace, "sales")
    for view, query in dict(
        vw_sales_a="SELECT 2 AS n", vw_sales_b=broken, vw_sales_c="SELECT 2 AS n"
    ).items():
        define(view, query)

    result = refresh_reports(spark, namespace, "sales")
    assert [view.status for view in result.views] == ["refreshed", "failed", "skipped"]
    assert (result.status, list(json.loads(result.error))) == ("failed", ["Error:"])
    assert read_report_values(spark, namespace) == expected_sales_tables(a=2, b=1, c=1)

    define("vw_sales_b", "SELECT 2 AS n")
    assert refresh_reports(spark, namespace, "sales").error is None
    assert read_report_values(spark, namespace) == expected_sales_tables(a=2, b=2, c=2)


def test_none_prefix_matches_nothing_and_errors_before_first_write_are_returned(
    spark, namespace, define
):
    assert refresh_reports(spark, namespace, None).status == "no_match"
    unknown_namespace_result = refresh_reports(spark, f"{namespace}_unknown", "sales")
    assert (unknown_namespace_result.status, unknown_namespace_result.views) == (
        "failed",
        (),
    ) and "_unknown" in json.loads(unknown_namespace_result.error)["Error:"]

    define("vw_sales_a", f"TABLE {namespace}.sales_draft")
    spark.sql(f"DROP VIEW {namespace}.sales_draft")
    broken_view_result = refresh_reports(spark, namespace, "sales")
    assert [view.status for view in broken_view_result.views] == [
        "failed",
        "skipped",
        "skipped",
    ]
    assert read_report_values(spark, namespace) == {}
