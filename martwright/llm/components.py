"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration redirects edges to smaller nodes without increasing the edge count. The iteration count grows
    with the log of the largest component's size. Neighbors are only aggregated with ``min``, never collected.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        large_star = join_dimension(
            edges, _get_min_neighbors(edges).withColumnRenamed("node", "root"), "root"
        )
        large_star = large_star.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        with_min_neighbor = join_dimension(
            large_star, _get_min_neighbors(large_star), "node", "inner"
        )
        edges = _orient_edges(
            with_min_neighbor.select(F.explode(F.array("node", "root")), "lowest")
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return materialize_to_parquet(oriented.filter("node != root").distinct())


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    violates_star = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
