"""High fan-out joins, where a single row can have a very large number of matches.

Spark detects skew from a join's input size and cannot predict its output size, and it never splits the right side
of a left join. Hot keys are therefore identified first and joined in tiles by salting both sides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import all_not_null
from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize

# A key is hot if each of its rows has more matches than this.
MAX_FAN_OUT = 256
TILE_ROWS = 64


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join in which no task's fan-out exceeds ``MAX_FAN_OUT``.

    ``right`` is read twice and should be materialized. Both sides of a hot key are split into buckets of about
    ``TILE_ROWS`` rows, and the bucket pairs (tiles) are distributed across the cluster.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(F.count("*").alias("_partners"))
        .filter(F.col("_partners") > MAX_FAN_OUT)
    )
    if hot_keys.isEmpty():
        return join_dimension(left, right, keys, how)

    # Unlike content hashes, row IDs also spread duplicate rows. Materializing keeps them stable across task retries.
    row_id = F.monotonically_increasing_id()
    left, right = (materialize(df.withColumn("_row", row_id)) for df in (left, right))
    hot_key_counts = materialize(
        left.groupBy(*keys).agg(F.count("*").alias("_rows")).join(hot_keys, list(keys))
    )

    def count_buckets(size_col: str) -> Column:
        return F.ceil(F.col(size_col) / TILE_ROWS)

    def assign_tiles(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        salted = join_dimension(df, hot_key_counts, keys, "inner").withColumn(
            own_col, F.pmod(F.xxhash64("_row"), count_buckets(own_col))
        )
        replicated = salted.repartition(num_partitions, "_row").withColumn(
            other_col, F.explode(F.sequence(F.lit(0), count_buckets(other_col) - 1))
        )
        return replicated.drop("_row").repartition(num_partitions, *tile_keys)

    def exclude_hot_keys(df: DataFrame) -> DataFrame:
        return join_dimension(df, hot_key_counts, keys, "left_anti").drop("_row")

    tile_keys = [*keys, "_rows", "_partners"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_tiles = assign_tiles(left, "_rows", "_partners").join(
        assign_tiles(right, "_partners", "_rows"), tile_keys
    )
    return join_dimension(
        exclude_hot_keys(left), exclude_hot_keys(right), keys, how
    ).unionByName(joined_tiles.drop("_rows", "_partners"))


def compute_mean_fan_out(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> float:
    """Return the mean match count per matched left row, or 0 if none match. Only per-key counts are shuffled."""
    is_left = F.col("_is_row")
    combined = left.select(*keys, F.lit(True).alias("_is_row")).union(
        right.select(*keys, F.lit(False))
    )
    counts = (
        combined.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.count_if(is_left).cast("double").alias("_rows"),
            F.count_if(~is_left).alias("_partners"),
        )
        .filter("_rows > 0 AND _partners > 0")
    )
    return counts.selectExpr("zeroifnull(sum(_rows * _partners) / sum(_rows))").first()[
        0
    ]


def build_combined_lookup(
    dimensions: Sequence[DataFrame], key: str
) -> Callable[[DataFrame], DataFrame]:
    """Materialize dimensions sharing a join key, check their fan-out, and return a transform that left-joins them.

    The transform emits each row once per combination of its matches. If there are no hot keys, the combinations
    are built per key first, so the input is shuffled once for all dimensions.
    """
    unioned = materialize(_union_dimensions(dimensions, key))
    struct_cols = unioned.columns[1:]

    def join_combined(df: DataFrame) -> DataFrame:
        # Spark sorts to collect lists. A leading hash avoids slow comparisons of keys with a common prefix.
        collected = unioned.groupBy(F.xxhash64(key), key).agg(
            *(F.collect_list(name).alias(name) for name in struct_cols)
        )
        return join_dimension(
            df, collected.select(key, *map(F.inline_outer, struct_cols)), key
        )

    def join_sequentially(df: DataFrame) -> DataFrame:
        for name in struct_cols:
            df = fan_out_join(
                df,
                unioned.filter(F.col(name).isNotNull()).select(key, f"{name}.*"),
                [key],
                "left",
            )
        return df

    is_low_fan_out = (
        _count_key_combinations(unioned, key)
        .filter(F.col("combinations") > MAX_FAN_OUT)
        .isEmpty()
    )
    return join_combined if is_low_fan_out else join_sequentially


def count_combinations(dimensions: Sequence[DataFrame], key: str) -> DataFrame:
    """Count, per key, the ``combinations`` :func:`build_combined_lookup` emits for a row, without building them."""
    return _count_key_combinations(_union_dimensions(dimensions, key), key)


def _union_dimensions(dimensions: Sequence[DataFrame], key: str) -> DataFrame:
    """Union the dimensions into the key plus one struct column each, which is null in other dimensions' rows."""
    packed = (
        dimension.select(
            key, F.struct(*dimension.drop(key).columns).alias(f"_part_{index}")
        )
        for index, dimension in enumerate(dimensions)
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), packed
    )
    return unioned.filter(F.col(key).isNotNull())


def _count_key_combinations(unioned: DataFrame, key: str) -> DataFrame:
    factors = (F.greatest(F.count(name), F.lit(1)) for name in unioned.columns[1:])
    return unioned.groupBy(key).agg(math.prod(factors).alias("combinations"))
