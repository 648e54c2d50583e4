"""Comparison of BOMs and their alternatives by materials and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.operators.sets import (
    mine_association_rules,
    group_equal_sets,
    find_similar_pairs,
)
from martwright.plans.boms.lines import (
    LINE_KEY,
    get_active_versions,
    has_material,
    is_stock_item,
    get_active_alternatives,
)
from martwright.sources.scratch import materialize


def find_identical_boms(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Return BOMs with identical material sets, along with each group's first BOM and size."""
    return (
        group_equal_sets(_build_material_sets(lines, status))
        .filter("copies > 1")
        .selectExpr(
            "set_id AS stlnr",
            "first_id AS first_stlnr",
            "copies AS group_size",
            "size AS material_count",
        )
    )


def find_similar_boms(
    lines: DataFrame,
    status: DataFrame,
    min_similarity: float = 0.7,
    min_materials: int = 5,
) -> DataFrame:
    """Find pairs of BOMs whose material sets have a Jaccard similarity of at least ``min_similarity``."""
    return (
        find_similar_pairs(
            _build_material_sets(lines, status), min_similarity, min_materials
        )
        .withColumnsRenamed({"set_a": "stlnr_a", "set_b": "stlnr_b"})
        .withColumn("similarity", F.col("shared") / F.col("combined"))
    )


def find_associated_materials(
    lines: DataFrame,
    status: DataFrame,
    min_support_count: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules for materials that co-occur in enough BOMs to be kitted together."""
    rules = mine_association_rules(
        _build_material_sets(lines, status), min_support_count, min_confidence
    )
    return rules.withColumnRenamed("item", "material")


def compare_alternatives(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Count active lines per alternative (total, common to all, and exclusive) for BOMs with multiple alternatives."""
    stock_line_keys = (
        lines.filter(is_stock_item() & F.col("stpoz").isNotNull())
        .select(*LINE_KEY)
        .distinct()
    )
    active_lines = materialize(
        join_dimension(
            get_active_alternatives(status), stock_line_keys, LINE_KEY, "left_semi"
        )
    )
    counts_by_line = active_lines.groupBy(*LINE_KEY).agg(F.count("*").alias("held_by"))
    counts_by_bom = (
        active_lines.groupBy("stlnr")
        .agg(F.count_distinct("stlal").alias("alternatives"))
        .filter("alternatives > 1")
    )
    return (
        join_dimension(
            active_lines,
            join_dimension(counts_by_line, counts_by_bom, "stlnr", "inner"),
            LINE_KEY,
            "inner",
        )
        .groupBy("stlnr", "stlal", "alternatives")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("held_by") == F.col("alternatives")).alias("common_lines"),
            F.count_if(F.col("held_by") == 1).alias("own_lines"),
        )
    )


def _build_material_sets(lines: DataFrame, status: DataFrame) -> DataFrame:
    active_versions = get_active_versions(lines, status, ["idnrk"]).filter(
        has_material()
    )
    return materialize(
        active_versions.selectExpr("stlnr AS set_id", "idnrk AS item").distinct()
    )
