"""Running aggregates over ordered groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.operators.skew import estimate_volume, repartition_by_row_count
from martwright.sources.scratch import materialize


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carried: Column | None = None,
    summed: Column | None = None,
) -> DataFrame:
    """Deduplicate rows and add running aggregates per group, in ascending ``order_by`` order.

    Adds ``position`` (1-based), ``group_rows``, and two aggregates over the group's preceding rows:
    ``greatest_before``, the maximum of ``carried``, and ``sum_before``, the sum of ``summed`` or 0. Keys must
    not be null, and ``order_by`` must uniquely identify each distinct row within a group.

    Without skew, this uses a plain window. Otherwise the rows are range-partitioned, the ranges are scanned
    in parallel, and each range is offset by the totals of the preceding ranges. In both cases the task count
    scales with the input, so task size stays bounded.
    """
    carried, summed = (
        F.lit(0) if column is None else column for column in (carried, summed)
    )
    row_count, is_skewed = estimate_volume(df, keys)
    if not is_skewed:
        return _apply_running_window(
            repartition_by_row_count(df, row_count, keys).distinct(),
            keys,
            order_by,
            carried,
            summed,
        )

    # Range boundaries are sampled. Checkpointing keeps them stable for both consumers and across task retries.
    partitioned = repartition_by_row_count(
        df.distinct(), row_count, [*keys, *order_by], by_range=True
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.max(carried).alias("_greatest"),
            F.sum(summed).alias("_sum"),
        )
        .withColumns(
            {
                "_rows_before": F.sum("_rows").over(preceding_window),
                "_greatest_before": F.max("_greatest").over(preceding_window),
                "_sum_before": F.sum("_sum").over(preceding_window),
                "_group_rows": F.sum("_rows").over(group_window),
            }
        )
        .filter("_rows < _group_rows")
    )
    return join_dimension(
        _apply_running_window(
            repartition_by_row_count(partitioned, row_count, range_keys),
            range_keys,
            order_by,
            carried,
            summed,
        ),
        offsets,
        range_keys,
    ).select(
        *df.columns,
        (F.col("position") + F.zeroifnull("_rows_before")).alias("position"),
        F.coalesce("_group_rows", "group_rows").alias("group_rows"),
        F.greatest("_greatest_before", "greatest_before").alias("greatest_before"),
        (F.col("sum_before") + F.zeroifnull("_sum_before")).alias("sum_before"),
    )


def _apply_running_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carried: Column,
    summed: Column,
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        F.row_number().over(ordered_window).cast("bigint").alias("position"),
        F.count("*").over(full_window).alias("group_rows"),
        F.max(carried).over(preceding_window).alias("greatest_before"),
        F.zeroifnull(F.sum(summed).over(preceding_window)).alias("sum_before"),
    )
