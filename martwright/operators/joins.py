"""Skew-tolerant joins and other helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFILTER_KEYS = 4_000_000
SHARD_ROWS = 256
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a dimension in a way that lets Spark split hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A dimension
    that was just aggregated or joined on the same keys does not, so the hot key ends up in one task.
    Coalescing to more partitions than exist moves no data but discards the known output partitioning.
    Spark still broadcasts a dimension that turns out to be small at runtime.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    dimension = dimension.coalesce(_PARTITION_COUNT_UPPER_BOUND)
    if not nulls_match:
        return rows.join(dimension, keys, how)
    key_aliases = {key: f"_twin_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        dimension.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def make_splittable_subquery(query: str) -> str:
    """Wrap a SQL query for the right side of a join so Spark can split hot keys, as in :func:`join_dimension`."""
    return f"(SELECT /*+ COALESCE({_PARTITION_COUNT_UPPER_BOUND}) */ * FROM ({query}))"


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, on a best-effort basis and without shuffling them.

    Only 8-byte hashes of the keys are broadcast, and only if ``key_count`` is at most ``PREFILTER_KEYS``.
    False positives may remain, so an exact join must follow.
    """
    if key_count > PREFILTER_KEYS:
        return rows
    hashes = keys_df.select(F.xxhash64(key).alias("_hash"))
    return rows.join(
        F.broadcast(hashes), F.xxhash64(key) == F.col("_hash"), "left_semi"
    )


def salted_join(
    probes: DataFrame,
    members: DataFrame,
    key: str,
    member_col: str,
    size: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Run a high fan-out inner join, salted to spread large groups across tasks.

    Spark detects skew from input size and cannot predict the fan-out. Both sides must have the member count
    per key in column ``size``. Members are hashed on ``member_col`` into shards of about ``shard_rows`` rows,
    and each probe row is replicated to every shard of its key. A small group has a single shard.
    """
    num_shards = F.ceil(F.col(size) / shard_rows)
    replicated = probes.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0).cast("bigint"), num_shards - 1))
    )
    salted = members.withColumn(
        "_shard", F.pmod(F.xxhash64(member_col), num_shards)
    ).drop(size)
    return replicated.join(salted, [key, "_shard"]).drop("_shard")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
