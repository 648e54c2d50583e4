"""Compute running totals over a corpus in a deterministic order, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.feistel import integer_divide
from martwright.sources.scratch import materialize_to_parquet

ROWS_PER_BUCKET = 100_000
MIN_BUCKETS = 1024


@dataclass(frozen=True)
class GroupOffsets:
    """Rows with their starting ``offset`` within their group, and the ``total`` of each group."""

    rows: DataFrame
    totals: DataFrame


def compute_group_offsets(rows: DataFrame, group_cols: Sequence[str]) -> GroupOffsets:
    """Compute the exclusive prefix sum of ``size`` within each group. Group columns must not be null.

    The order is determined by ``ticket``, a hash of the row's identifying columns; rows with the same hash are
    interchangeable. Each group is bucketed by this hash. A row's offset is the total of the preceding buckets
    plus that of the preceding rows in its own bucket, which takes a single, evenly distributed shuffle.
    """
    bucket_cols = [*group_cols, "bucket"]

    def compute_bucket_stats(bucketed: DataFrame) -> DataFrame:
        return materialize_to_parquet(
            bucketed.groupBy(*bucket_cols).agg(
                F.sum("size").alias("filled"), F.count("*").alias("rows")
            )
        )

    bucket_id = F.pmod(
        "ticket", F.lit(max(MIN_BUCKETS, rows.count() // ROWS_PER_BUCKET))
    )
    bucketed = rows.withColumn("bucket", F.array(bucket_id))
    bucket_stats = compute_bucket_stats(bucketed)
    skewed_ids = (
        bucket_stats.filter(F.col("rows") > 4 * ROWS_PER_BUCKET)
        .agg(F.collect_set(F.col("bucket")[0]))
        .first()[0]
    )
    if skewed_ids:
        # Only heavily duplicated rows can skew a bucket. Salt by row position, and materialise to keep the salt stable.
        salted_key = F.array(
            bucket_id,
            "ticket",
            integer_divide(F.monotonically_increasing_id(), ROWS_PER_BUCKET),
        )
        bucketed = materialize_to_parquet(
            rows.withColumn(
                "bucket",
                F.when(bucket_id.isin(skewed_ids), salted_key).otherwise(
                    F.array(bucket_id)
                ),
            )
        )
        bucket_stats = compute_bucket_stats(bucketed)

    group_window = Window.partitionBy(*group_cols).orderBy("bucket")
    bucket_starts = bucket_stats.select(
        *bucket_cols,
        (F.sum("filled").over(group_window) - F.col("filled")).alias("start"),
    )
    bucket_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy("ticket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.withColumn(
        "offset", F.sum("size").over(bucket_window) - F.col("size")
    ).join(bucket_starts, bucket_cols)
    return GroupOffsets(
        rows=with_offsets.select(
            *rows.columns, (F.col("start") + F.col("offset")).alias("offset")
        ),
        totals=bucket_stats.groupBy(*group_cols).agg(F.sum("filled").alias("total")),
    )
