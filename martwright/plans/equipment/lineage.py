"""Ancestor traversals of the equipment hierarchy: transitive closure, reachability and address inheritance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import is_not_blank
from martwright.operators.hierarchy import (
    build_ancestor_closure,
    find_nearest_marked_ancestors,
)
from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize

_ROOT, _MISSING_PARENT = 0, 1


def build_equipment_closure(master: DataFrame) -> DataFrame:
    """Build the bridge table of all ancestor-descendant pairs, including those unreachable from a root."""
    return build_ancestor_closure(master.withColumnRenamed("equnr", "node"))


def find_unreachable_equipment(master: DataFrame, versions: DataFrame) -> DataFrame:
    """Find master equipment unreachable from any root, with the nearest missing parent or 'loop' as the cause.

    A missing parent is 'filtered_parent' if it exists in the raw ``versions``, otherwise 'unknown_parent'.
    """
    edges = materialize(master.selectExpr("equnr AS node", "parent").distinct())
    roots = edges.filter("parent IS NULL").select(
        "node", F.lit(_ROOT).alias("priority")
    )
    parents = edges.filter("parent IS NOT NULL").selectExpr("parent AS node").distinct()
    missing_parents = parents.join(edges, "node", "left_anti").withColumn(
        "priority", F.lit(_MISSING_PARENT)
    )

    unreachable_nodes = (
        edges.select("node")
        .distinct()
        .join(
            find_nearest_marked_ancestors(edges, roots.unionByName(missing_parents)),
            "node",
            "left",
        )
        .filter(~F.col("priority").eqNullSafe(_ROOT))
    )
    raw_equipment_keys = versions.select(
        F.col("equnr").alias("source"), F.lit(True).alias("landed")
    ).distinct()
    cause = (
        F.when(F.col("source").isNull(), "loop")
        .when(F.col("landed"), "filtered_parent")
        .otherwise("unknown_parent")
    )
    return join_dimension(unreachable_nodes, raw_equipment_keys, "source").select(
        F.col("node").alias("equnr"),
        cause.alias("cause"),
        F.col("source").alias("missing_parent"),
        "distance",
    )


def resolve_inherited_addresses(master: DataFrame, addresses: DataFrame) -> DataFrame:
    """Look up each equipment's address in the raw ADRC ``addresses``, falling back to the nearest ancestor with one."""
    address_lookup = (
        addresses.filter(is_not_blank("addrnumber"))
        .groupBy(F.col("addrnumber").alias("adrnr"))
        .agg(F.max("country").alias("country"))
    )
    edges = materialize(
        master.selectExpr("equnr AS node", "parent", "adrnr").distinct()
    )
    direct_addresses = (
        join_dimension(edges, address_lookup, "adrnr", "inner")
        .groupBy("node")
        .agg(F.min(F.struct("adrnr", "country")).alias("address"))
    )
    resolved_addresses = join_dimension(
        find_nearest_marked_ancestors(edges, direct_addresses),
        direct_addresses.withColumnRenamed("node", "source"),
        "source",
    )
    return (
        edges.select("node")
        .distinct()
        .join(resolved_addresses, "node", "left")
        .selectExpr(
            "node AS equnr",
            "source AS source_equnr",
            "address.adrnr",
            "distance",
            "address.country",
        )
    )
