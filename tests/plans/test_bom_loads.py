from datetime import date, datetime

import pytest

from martwright import Landing
from martwright.plans.boms import loads
from martwright.sources.keyed import KeyedTable
from martwright.sources.tables import read_table
from tests.sources.test_keyed import get_file_sizes
from tests.support import make_landing_df, collect_sorted


def test_validated_load_casts_valid_rows_quarantines_invalid_rows_and_overwrites_output(
    spark, namespace
):
    loads.load_validated(
        make_landing_df(spark, "bom_lines", [dict(loaded_at=datetime(2021, 1, 1))]),
        namespace,
    )
    # The invalid values are synthetic.
    rows = [
        dict(stpoz=" 07"),
        dict(stlkn=" ", stpoz="x"),
        dict(stpoz="x"),
        dict(datuv="20220230"),
        dict(menge=0),
    ]
    loads.load_validated(make_landing_df(spark, "bom_lines", rows), namespace)

    typed_df = read_table(spark, f"{namespace}.{loads.TYPED_TABLE}")
    assert collect_sorted(typed_df, "stpoz", "datuv") == [(7, date(2022, 5, 1))]
    assert all("/load_month=2022-05/" in path for path in typed_df.inputFiles())
    assert collect_sorted(
        read_table(spark, f"{namespace}.{loads.QUARANTINE_TABLE}"),
        "reason",
        "stpoz",
        "datuv",
    ) == [
        ("bad_counter", "x", "20220501"),
        ("bad_date", "1", "20220230"),
        ("bad_quantity", "1", "20220501"),
        ("missing_key", "x", "20220501"),
    ]


@pytest.fixture
def load(spark, namespace):
    """Seed two active lines and provide a function that applies a batch and returns the active lines and change set."""

    def apply_batch(batch_name, line_rows, status_rows):
        changes_table = f"{namespace}.{batch_name}"
        batch_dfs = make_landing_df(spark, "bom_lines", line_rows), make_landing_df(
            spark, "bom_status", status_rows
        )
        active_df = loads.update_active_lines(*batch_dfs, namespace, changes_table)
        return collect_sorted(active_df, "stlkn", "stpoz"), collect_sorted(
            read_table(spark, changes_table), "stlkn", "stpoz", "change"
        )

    apply_batch("first", [dict(stpoz="5"), dict(stlkn="2")], [{}, dict(stlkn="2")])
    return apply_batch


def test_stale_versions_are_ignored_and_deleted_lines_can_be_restored(load):
    after_delete = load(
        "second", [dict(stpoz="4")], [dict(stlkn="2", stasz="2", lkenz="X")]
    )
    assert after_delete == ([("1", "5")], [("2", "1", "removed")])
    after_restore = load("third", [], [dict(stlkn="2", stasz="3")])
    assert after_restore == ([("1", "5"), ("2", "1")], [("2", "1", "added")])


def test_rerun_after_interruption_is_idempotent(load, monkeypatch):
    original_replace = KeyedTable.replace

    def interrupt_active_lines_write(table, affected, df):
        if table.name.endswith(loads.ACTIVE_LINES_TABLE):
            raise KeyboardInterrupt
        original_replace(table, affected, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "replace", interrupt_active_lines_write)
        load("second", [dict(stpoz="6")], [])
    for _ in range(2):
        active_lines, changes = load("second", [dict(stpoz="6")], [])
        assert active_lines == [("1", "6"), ("2", "1")]
        assert changes == [("1", "5", "removed"), ("1", "6", "added")]


def test_daily_merge_grows_storage_by_less_than_five_percent(
    spark, namespace, landing_folders
):
    lines_df = Landing.in_folder(spark, landing_folders["sf0.1"]).table("bom_lines")
    table, _ = loads.merge_line_versions(
        lines_df.filter("loaded_at < '2023-06-30'"), namespace
    )
    bytes_before = sum(get_file_sizes(table).values())
    loads.merge_line_versions(lines_df.filter("loaded_at >= '2023-06-30'"), namespace)
    assert bytes_before < sum(get_file_sizes(table).values()) < 1.05 * bytes_before
