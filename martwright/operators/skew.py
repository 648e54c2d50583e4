"""Cheap estimates of row count and key skew, used to choose execution plans and size partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import added_settings

# Session config key for the maximum number of rows per task.
TASK_ROWS_CONF = "spark.martwright.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Tasks with fewer rows are not worth the scheduling overhead, regardless of the configured limit.
_MIN_TASK_ROWS = 1_000

# Expected number of sampled rows for a group at the limit. A group is reported as skewed at half this count.
_EXPECTED_SAMPLE_HITS = 64

# Compressed shuffle partition size that safely fits in a hash table.
_SMALL_PARTITION_SIZE = "16m"
_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": _SMALL_PARTITION_SIZE,
    # The JVM does not JIT-compile larger methods, and Spark's generated code for a wide join can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class VolumeEstimate(NamedTuple):
    """Approximate row count, and whether any key has too many rows for one task."""

    rows: int
    crowded: bool


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def estimate_volume(df: DataFrame, keys: Sequence[str]) -> VolumeEstimate:
    """Estimate row count and key skew from a small sample of the key columns.

    The estimate is only used to choose between equivalent plans. A group at the limit is missed about
    once in 300,000 times, and one of twice that size practically never.
    """
    max_task_rows = get_max_task_rows(df.sparkSession)
    expected_hits = min(_EXPECTED_SAMPLE_HITS, max_task_rows)
    key_counts = (
        df.select(*keys)
        .sample(fraction=expected_hits / max_task_rows, seed=0)
        .groupBy(*keys)
        .count()
    )
    sample_size, max_key_count = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    return VolumeEstimate(
        sample_size * max_task_rows // expected_hits, max_key_count >= expected_hits / 2
    )


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task, according to :func:`estimate_volume`."""
    return estimate_volume(df, keys).crowded


def repartition_by_row_count(
    df: DataFrame, row_count: int, keys: Sequence[str], *, by_range: bool = False
) -> DataFrame:
    """Repartition about ``row_count`` rows by key, targeting at most :func:`get_max_task_rows` rows per task.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count, so memory
    per task would grow with the input. If the rows fit in one wave of tasks, Spark chooses the partition count.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    num_tasks = _compute_task_count(spark, row_count)
    tasks_per_wave = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        repartition(num_tasks, *keys)
        if num_tasks > tasks_per_wave
        else repartition(*keys)
    )


def tune_shuffle_partitions(
    spark: SparkSession, row_count: int, *, hash_joins: bool = False
) -> AbstractContextManager[None]:
    """Return a context manager that keeps partitions small for shuffles of up to about ``row_count`` rows.

    Spark sorts on an eight-byte key prefix and falls back to row comparisons on ties, as with zero-padded IDs.
    ``hash_joins`` avoids these sorts, except in joins with a partition above the size threshold at runtime.
    """
    num_partitions = max(
        _compute_task_count(spark, row_count),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_PARTITION_SIZE,
    }
    return added_settings(
        spark, settings | _HASH_JOIN_SETTINGS if hash_joins else settings
    )


def _compute_task_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(row_count / max(get_max_task_rows(spark), _MIN_TASK_ROWS))
