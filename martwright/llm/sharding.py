"""Deterministic shuffling of a corpus into shards balanced by row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import pack_rows, unpack_rows
from martwright.llm.feistel import permute, integer_divide
from martwright.llm.offsets import compute_group_offsets

_ROUNDS = 6


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards`` - 1) and ``slot``, a consecutive zero-based position within the shard.

    Rows are numbered from 0 in an order determined by ``key_columns``. The row numbers are shuffled with a Feistel
    permutation keyed by ``seed`` and assigned to shards round-robin, so shard sizes differ by at most one row.
    Rows with duplicate keys, including nulls, get distinct positions in arbitrary order. Empty input produces
    no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    offsets = compute_group_offsets(
        pack_rows(docs, ticket=F.xxhash64(*key_columns), size=F.lit(1)), []
    )
    row_count = offsets.totals.first()["total"] or 1
    shuffled = offsets.rows.withColumn(
        "place", shuffled_index(F.col("offset"), row_count, seed)
    )
    return unpack_rows(
        shuffled,
        shard=(F.col("place") % num_shards).cast("int"),
        slot=integer_divide(F.col("place"), num_shards),
    )


def shuffled_index(row_number: Column, row_count: int, seed: int) -> Column:
    """Return a row's shuffled index. It is computed per row, so reshuffling for a new epoch needs no corpus scan."""
    return permute(
        row_number,
        F.lit(row_count),
        lambda round_index, half: F.xxhash64(F.lit(seed), round_index, half),
        _ROUNDS,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot across files in filename order.

    Rows are range-partitioned by shard and slot, so a shard can be much larger than a single task can handle.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
