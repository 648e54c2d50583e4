"""Version history of BOM lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_integer
from martwright.functions.text import all_not_null
from martwright.operators.hierarchy import find_nearest_marked_ancestors
from martwright.operators.joins import join_dimension
from martwright.operators.ordering import add_running_aggregates
from martwright.plans.boms.lines import (
    LINE_KEY,
    get_active_versions,
    has_material,
    in_equipment_bom,
    is_stock_item,
)
from martwright.sources.scratch import materialize


def build_version_history(lines: DataFrame) -> DataFrame:
    """Number each line's distinct versions in numeric counter order and compute material and quantity changes."""
    # Pack each version into a sortable struct. The null flags make nulls sort last.
    version_struct = F.struct(
        "counter",
        F.isnull("idnrk").alias("no_material"),
        "idnrk",
        F.isnull("menge").alias("no_quantity"),
        "menge",
    )
    versions = (
        lines.filter(in_equipment_bom() & F.col("stlkn").isNotNull())
        .withColumn("counter", parse_integer("stpoz"))
        .filter("counter IS NOT NULL")
        .select(*LINE_KEY, version_struct.alias("version"))
    )
    current = F.col("version")
    previous = F.col("greatest_before")
    return add_running_aggregates(
        versions, LINE_KEY, ["version"], carried=current
    ).select(
        *LINE_KEY,
        F.col("position").cast("int").alias("version_no"),
        F.col("group_rows").cast("int").alias("versions"),
        "version.counter",
        "version.idnrk",
        "version.menge",
        previous["idnrk"].alias("previous_idnrk"),
        (previous.isNotNull() & ~previous["idnrk"].eqNullSafe(current["idnrk"])).alias(
            "material_changed"
        ),
        (current["menge"] - previous["menge"]).alias("qty_change"),
    )


def find_material_replacements(lines: DataFrame) -> DataFrame:
    """Return a row each time a line's material is replaced in its next version, with the ``successor`` material.

    Materials with the same counter do not replace each other. Ties between successors resolve to the lowest ID.
    """
    line_materials = materialize(
        lines.filter(in_equipment_bom() & F.col("stlkn").isNotNull())
        .select(
            *LINE_KEY,
            parse_integer("stpoz").alias("counter"),
            F.when(has_material(), F.col("idnrk")).alias("idnrk"),
        )
        .filter("counter IS NOT NULL")
        .distinct()
    )
    versions = line_materials.groupBy(*LINE_KEY, "counter").agg(
        F.min("idnrk").alias("successor")
    )
    next_versions = add_running_aggregates(
        versions, LINE_KEY, ["counter"], carried=F.col("counter")
    ).selectExpr(
        *LINE_KEY, "greatest_before AS counter", "counter AS next_counter", "successor"
    )
    transitions = join_dimension(
        line_materials.dropna(), next_versions.dropna(), [*LINE_KEY, "counter"], "inner"
    )
    next_materials = line_materials.withColumnRenamed("counter", "next_counter")
    return transitions.join(
        next_materials, [*LINE_KEY, "next_counter", "idnrk"], "left_anti"
    ).select("idnrk", "successor")


def resolve_supersessions(
    lines: DataFrame, status: DataFrame, archive: DataFrame
) -> DataFrame:
    """Resolve the current replacement for each superseded material that no active line uses.

    ``successor`` is the most frequent replacement across open and archived BOMs (lowest ID on ties), and ``times``
    is its frequency. The successor chain is followed to the first material still in use, ``current_material``,
    with ``steps`` counting the hops. Both are null if the chain never reaches one.
    """
    active_materials = materialize(
        get_active_versions(lines, status, ["idnrk"])
        .selectExpr("idnrk AS node")
        .dropna()
        .distinct()
    )
    most_frequent_successor = F.min_by(
        "successor", F.struct(-F.col("count"), "successor")
    )
    superseded = materialize(
        find_material_replacements(lines.unionByName(archive, allowMissingColumns=True))
        .groupBy(F.col("idnrk").alias("node"), "successor")
        .count()
        .groupBy("node")
        .agg(most_frequent_successor.alias("parent"), F.max("count").alias("times"))
        .join(active_materials, "node", "left_anti")
    )
    return superseded.join(
        find_nearest_marked_ancestors(superseded, active_materials), "node", "left"
    ).selectExpr(
        "node AS idnrk",
        "parent AS successor",
        "times",
        "source AS current_material",
        "distance AS steps",
    )


def find_counter_order_conflicts(lines: DataFrame) -> DataFrame:
    """Find lines whose lexicographically highest counter, which the mart uses, is not the numerically highest."""
    counters = (
        lines.filter(is_stock_item() & all_not_null([*LINE_KEY, "stpoz"]))
        .select(*LINE_KEY, "stpoz")
        .withColumn("counter", parse_integer("stpoz"))
    )
    conflicts = (
        counters.groupBy(*LINE_KEY)
        .agg(
            F.max("stpoz").alias("text_winner"),
            F.max("counter").alias("greatest_counter"),
        )
        .withColumn("shown_counter", parse_integer("text_winner"))
        .filter("shown_counter IS DISTINCT FROM greatest_counter")
    )
    return (
        join_dimension(counters, conflicts, LINE_KEY, "inner")
        .filter("shown_counter IS NULL OR counter > shown_counter")
        .groupBy(*LINE_KEY, "text_winner", "greatest_counter")
        .agg(F.count_distinct("counter").alias("newer_versions"))
    )
