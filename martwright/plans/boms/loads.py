"""Full and incremental loads of BOM landing data into persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_date, parse_integer
from martwright.functions.text import is_not_blank
from martwright.operators.changes import diff_snapshots
from martwright.operators.versions import get_latest_rows
from martwright.plans.boms.lines import (
    ALTERNATIVE_LINE_KEY,
    LINE_KEY,
    greatest_marks,
    is_active,
    is_stock_item,
    to_mergeable_status,
)
from martwright.sources.keyed import AffectedKeys, KeyedTable
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_table_if_absent, read_table, replace_table

TYPED_TABLE = "bom_lines_typed"
QUARANTINE_TABLE = "bom_lines_quarantine"
LATEST_LINES_TABLE = "bom_latest_lines"
STATUS_TABLE = "bom_line_states"
ACTIVE_LINES_TABLE = "bom_active_lines"


def load_validated(lines: DataFrame, namespace: str) -> None:
    """Overwrite the typed table with valid lines and the quarantine table with invalid lines and rejection reasons.

    The typed table stores the counter as a number and the date as a date type, and is partitioned by load month.
    """
    rejection_reason = (
        F.when(
            ~(is_not_blank("stlnr") & is_not_blank("stlty") & is_not_blank("stlkn")),
            "missing_key",
        )
        .when(parse_integer("stpoz").isNull(), "bad_counter")
        .when(parse_date("datuv").isNull(), "bad_date")
        .when(F.zeroifnull("menge") <= 0, "bad_quantity")
    )
    load_month = F.col("loaded_at").cast("date").cast("string").substr(1, 7)
    checked_lines = lines.withColumns(
        {"reason": rejection_reason, "load_month": load_month}
    )
    accepted = checked_lines.filter("reason IS NULL").drop("reason")
    typed_lines = accepted.withColumns(
        {"stpoz": parse_integer("stpoz"), "datuv": parse_date("datuv")}
    )
    replace_table(
        typed_lines.hint("rebalance", "load_month"),
        f"{namespace}.{TYPED_TABLE}",
        ["load_month"],
    )
    replace_table(
        checked_lines.filter("reason IS NOT NULL"), f"{namespace}.{QUARANTINE_TABLE}"
    )


def summarize_load(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the row count and total quantity per outcome and load month from the typed and quarantine tables."""
    accepted = read_table(spark, f"{namespace}.{TYPED_TABLE}").select(
        F.lit("accepted"), "load_month", "menge"
    )
    rejected = read_table(spark, f"{namespace}.{QUARANTINE_TABLE}").select(
        "reason", "load_month", "menge"
    )
    return (
        rejected.union(accepted)
        .groupBy(F.col("reason").alias("outcome"), "load_month")
        .agg(F.count("*").alias("row_count"), F.sum("menge").alias("total_qty"))
    )


def merge_line_versions(
    lines: DataFrame, namespace: str
) -> tuple[KeyedTable, AffectedKeys]:
    """Upsert raw lines into the latest versions table. Return the table and the affected keys."""
    versions = lines.filter(is_stock_item()).select(
        *LINE_KEY, "stpoz", "idnrk", "menge", "datuv"
    )
    table = KeyedTable.open(f"{namespace}.{LATEST_LINES_TABLE}", versions, ["stlnr"])
    return table, table.merge(
        versions, lambda df: get_latest_rows(df, LINE_KEY, "stpoz", distinct=True)
    )


def merge_status_changes(
    status: DataFrame, namespace: str
) -> tuple[KeyedTable, AffectedKeys]:
    """Upsert raw status rows into the line states table. Return the table and the affected keys."""
    status_updates = to_mergeable_status(status)
    table = KeyedTable.open(f"{namespace}.{STATUS_TABLE}", status_updates, ["stlnr"])
    return table, table.merge(status_updates, greatest_marks)


def update_active_lines(
    new_lines: DataFrame,
    new_status: DataFrame,
    namespace: str,
    change_table: str | None = None,
) -> DataFrame:
    """Incrementally update the active lines table from newly landed rows and return its contents.

    Latest versions and line states are persisted separately, so late-arriving rows and restored lines are
    handled correctly without rereading history. Only BOMs referenced by the new rows are rebuilt.

    ``change_table`` names a table, unique to each load, that receives the added and removed rows. It is written
    once, before the active lines are updated, so it is still complete when an interrupted load is rerun.
    """
    versions_table, affected_by_lines = merge_line_versions(new_lines, namespace)
    status_table, affected_by_status = merge_status_changes(new_status, namespace)
    affected_keys = affected_by_lines | affected_by_status
    rebuilt_lines = (
        versions_table.read(affected_keys)
        .join(status_table.read(affected_keys).filter(is_active()), list(LINE_KEY))
        .select(*ALTERNATIVE_LINE_KEY, "stpoz", "idnrk", "menge")
        .distinct()
    )
    active_table = KeyedTable.open(
        f"{namespace}.{ACTIVE_LINES_TABLE}", rebuilt_lines, ["stlnr"]
    )
    if change_table is not None:
        rebuilt_lines = materialize(rebuilt_lines)
        create_table_if_absent(
            diff_snapshots(active_table.read(affected_keys), rebuilt_lines).filter(
                "change <> 'kept'"
            ),
            change_table,
        )
    active_table.replace(affected_keys, rebuilt_lines)
    return active_table.read()


def build_change_report(active_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Union a load's change set with the unchanged active lines, which are marked 'kept'."""
    unchanged_lines = active_lines.subtract(
        changes.filter("change = 'added'").drop("change")
    )
    return changes.unionByName(unchanged_lines.withColumn("change", F.lit("kept")))
