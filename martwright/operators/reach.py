"""Exact distinct counts across a many-to-many relation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension, salted_join
from martwright.sources.scratch import materialize


def count_distinct_holders(
    contents: DataFrame, holdings: DataFrame, container_col: str, holder_col: str
) -> DataFrame:
    """Count the distinct holders that have each item in any of their containers, as column ``reached``.

    ``contents`` has distinct rows of a container and the columns that identify an item. ``holdings`` has
    distinct rows of a container, a holder and any additional grouping columns.

    A direct join would pair every holder of a container with every item in it. Instead, holders are
    pre-aggregated under their largest container, whose items are joined only to that count. Only a holder's
    smaller containers are expanded, to find the items missing from its largest one.
    """
    item_cols = [column for column in contents.columns if column != container_col]
    group_cols = [
        column
        for column in holdings.columns
        if column not in (container_col, holder_col)
    ]

    container_sizes = contents.groupBy(container_col).agg(F.count("*").alias("_size"))
    sized_holdings = join_dimension(holdings, container_sizes, container_col, "inner")
    largest_containers = sized_holdings.groupBy(*group_cols, holder_col).agg(
        F.max(F.struct("_size", container_col))[container_col].alias("_largest")
    )
    enriched_holdings = materialize(
        join_dimension(
            sized_holdings,
            largest_containers,
            [*group_cols, holder_col],
            "inner",
            nulls_match=True,
        )
    )

    is_largest = F.col(container_col) == F.col("_largest")
    holder_counts = (
        enriched_holdings.filter(is_largest)
        .groupBy(*group_cols, container_col)
        .agg(F.count("*").alias("reached"))
    )
    counts_from_largest = join_dimension(
        contents, holder_counts, container_col, "inner"
    ).select(*group_cols, *item_cols, "reached")

    sized_contents = join_dimension(
        contents, container_sizes, container_col, "inner"
    ).withColumn("_item", F.struct(*item_cols))
    counts_from_others = (
        salted_join(
            enriched_holdings.filter(~is_largest),
            sized_contents,
            container_col,
            "_item",
            "_size",
        )
        .join(
            contents.withColumnRenamed(container_col, "_largest"),
            ["_largest", *item_cols],
            "left_anti",
        )
        .select(*group_cols, *item_cols, holder_col)
        .distinct()
        .select(*group_cols, *item_cols, F.lit(1).alias("reached"))
    )
    return (
        counts_from_largest.unionByName(counts_from_others)
        .groupBy(*group_cols, *item_cols)
        .agg(F.sum("reached").alias("reached"))
    )
