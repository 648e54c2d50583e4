"""Hierarchy history, derived from equipment usage periods across all plants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_date
from martwright.functions.text import blank_to_null
from martwright.operators.hierarchy import find_nearest_marked_ancestors
from martwright.plans.rules import FIRST_SEGMENT
from martwright.sources.scratch import materialize


def get_usage_periods(versions: DataFrame) -> DataFrame:
    """Return one row per equipment and valid end date, taking the minimum non-blank ``parent``."""
    return (
        versions.filter(F.col("eqlfn") == FIRST_SEGMENT)
        .withColumn("last_day", parse_date("datbi"))
        .filter(F.col("last_day").isNotNull())
        .groupBy("equnr", "datbi", "last_day")
        .agg(F.min(blank_to_null("hequi")).alias("parent"))
    )


def find_equipment_moves(versions: DataFrame) -> DataFrame:
    """Find parent changes between consecutive usage periods. Each window partition has at most one row per day."""
    period_window = Window.partitionBy("equnr").orderBy("last_day")
    transitions = get_usage_periods(versions).select(
        "equnr",
        F.lag("last_day").over(period_window).alias("last_day"),
        F.lag("parent").over(period_window).alias("from_parent"),
        F.col("parent").alias("to_parent"),
    )
    change_type = (
        F.when(F.col("from_parent").isNull(), "installed")
        .when(F.col("to_parent").isNull(), "removed")
        .otherwise("moved")
    )
    return transitions.filter(
        "last_day IS NOT NULL AND from_parent IS DISTINCT FROM to_parent"
    ).withColumn("kind", change_type)


def build_hierarchy_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return each equipment's parent, root and depth on ``as_of_date``.

    Root and depth are null if no root is reachable.
    """
    edges = materialize(
        get_usage_periods(versions)
        .filter(F.col("last_day") >= as_of_date)
        .groupBy(F.col("equnr").alias("node"))
        .agg(
            F.min_by("parent", "last_day").alias("parent"),
            F.min("datbi").alias("valid_to"),
        )
    )
    roots = find_nearest_marked_ancestors(
        edges, edges.filter("parent IS NULL").select("node")
    )
    return edges.join(roots, "node", "left").selectExpr(
        "node AS equnr", "parent", "valid_to", "source AS root", "distance + 1 AS depth"
    )
