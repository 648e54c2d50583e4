"""Current contents of equipment BOMs.

A line is a node (``stlkn``) of a BOM (``stlnr``). It has versions in ``bom_lines`` and, for each
alternative (``stlal``) of its BOM, status changes in ``bom_status``. Version counters are compared as strings and
status counters as numbers, so '9' sorts after '10' as a version counter but before it as a status counter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_integer
from martwright.functions.text import all_not_null, is_blank
from martwright.operators.joins import join_dimension
from martwright.operators.versions import get_latest_rows
from martwright.plans.rules import DEFAULT_RULES, EQUIPMENT_BOM, STOCK_ITEM, MartRules
from martwright.session import run_concurrently

BOM_TABLES = ("bom_lines", "bom_status")
LINE_KEY = ("stlnr", "stlkn")
ALTERNATIVE_LINE_KEY = ("stlnr", "stlal", "stlkn")
LINE_DETAIL_COLUMNS = ("idnrk", "menge", "datuv", "erskz", "clszu", "potx1", "posnr")


def in_equipment_bom() -> Column:
    """Whether a line or status row belongs to an equipment BOM. BOM numbers are not unique across categories."""
    return F.col("stlty") == EQUIPMENT_BOM


def is_stock_item() -> Column:
    """Whether a line version is a stock item of an equipment BOM."""
    return in_equipment_bom() & (F.col("postp") == STOCK_ITEM)


def has_material() -> Column:
    """Whether a line references a material. Text items have an empty material ID."""
    return F.col("idnrk") != ""


def class_key() -> Column:
    """Build a line's ERP classification key. It has no separators, so keys of different lines can collide."""
    return F.concat(F.lit(EQUIPMENT_BOM), "stlnr", "clszu")


def status_key() -> Column:
    """Build a line's ERP status key, concatenated without separators like :func:`class_key`."""
    return F.concat("stlkn", "stlnr", F.lit(EQUIPMENT_BOM))


def get_maintenance_links(
    links: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct (equipment, BOM) pairs with maintenance usage."""
    return (
        links.filter(parse_integer("stlan") == rules.bom_usage)
        .select("equnr", "stlnr")
        .distinct()
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return all rows of each line's latest stock-item version, including ties and duplicates."""
    versions = lines.filter(is_stock_item()).select(
        "stlty", *LINE_KEY, "stpoz", *LINE_DETAIL_COLUMNS
    )
    return get_latest_rows(versions, LINE_KEY, "stpoz")


def get_latest_versions(
    lines: DataFrame, detail_cols: Sequence[str] = LINE_DETAIL_COLUMNS
) -> DataFrame:
    """Return the distinct rows of :func:`get_latest_lines`, pruning unrequested detail columns before the shuffle."""
    versions = lines.filter(is_stock_item()).select(*LINE_KEY, "stpoz", *detail_cols)
    return get_latest_rows(versions, LINE_KEY, "stpoz", distinct=True)


def parse_status_counters(status: DataFrame) -> DataFrame:
    """Return status rows with non-null alternative and line keys, with a parsed ``counter`` (null if non-numeric)."""
    keyed_status = status.filter(
        in_equipment_bom() & all_not_null(ALTERNATIVE_LINE_KEY)
    )
    return keyed_status.select(
        *ALTERNATIVE_LINE_KEY, parse_integer("stasz").alias("counter"), "lkenz"
    )


def get_active_status(status: DataFrame) -> DataFrame:
    """Return the latest status rows per line and alternative, excluding those flagged as deleted."""
    latest = get_latest_rows(
        parse_status_counters(status),
        [*LINE_KEY, "stlal"],
        "counter",
        distinct=True,
        spread_by=LINE_KEY,
    )
    return latest.filter(is_blank("lkenz"))


def to_mergeable_status(status: DataFrame) -> DataFrame:
    """Convert status rows to a mergeable form, where ``live_counter`` equals ``counter`` or is null for deletions."""
    live_counter = F.when(is_blank("lkenz"), F.col("counter"))
    return parse_status_counters(status).select(
        *ALTERNATIVE_LINE_KEY, "counter", live_counter.alias("live_counter")
    )


def greatest_marks(marks: DataFrame) -> DataFrame:
    """Return the maximum counters per line and alternative for :func:`is_active`, dropping groups with no counter."""
    return (
        marks.groupBy(*ALTERNATIVE_LINE_KEY)
        .agg(
            F.max("counter").alias("counter"),
            F.max("live_counter").alias("live_counter"),
        )
        .filter("counter IS NOT NULL")
    )


def is_active() -> Column:
    """Whether a line's highest status counter belongs to a row that is not flagged as deleted."""
    return F.col("counter").eqNullSafe(F.col("live_counter"))


def get_active_alternatives(status: DataFrame) -> DataFrame:
    """Return one row per line and alternative in which the line is not deleted."""
    return (
        greatest_marks(to_mergeable_status(status))
        .filter(is_active())
        .select(*ALTERNATIVE_LINE_KEY)
    )


def get_active_versions(
    lines: DataFrame, status: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    """Filter the result of :func:`get_latest_versions` to lines that are active in any alternative."""
    return get_latest_versions(lines, detail_cols).join(
        get_active_alternatives(status), list(LINE_KEY), "left_semi"
    )


def get_active_lines(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Join each latest version to its active status rows and add the ERP's concatenated class and status keys."""
    versions, active_status = run_concurrently(
        lines.sparkSession,
        lambda: get_latest_versions(lines),
        lambda: get_active_status(status),
    )
    return versions.join(active_status, list(LINE_KEY)).select(
        F.lit(EQUIPMENT_BOM).alias("stlty"),
        *LINE_KEY,
        "stpoz",
        *LINE_DETAIL_COLUMNS,
        class_key().alias("class_key"),
        status_key().alias("status_key"),
        "stlal",
        "lkenz",
    )


def with_material_text(active_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``material_text`` after the line columns of :func:`get_active_lines`, with one row per matching text."""
    columns = active_lines.columns
    columns.insert(columns.index("class_key"), "material_text")
    return join_dimension(active_lines, texts, "idnrk").select(*columns)
