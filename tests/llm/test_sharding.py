import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.llm import offsets, queries
from martwright.llm.feistel import permute
from martwright.llm.offsets import compute_group_offsets
from martwright.llm.sharding import assign_shards, shuffled_index, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    MINI_CLUSTER_SETTINGS,
    max_task_row_share,
    collect_sorted,
    settings,
)


def test_permute_is_bijective_for_every_bound(spark):
    values_df = spark.range(1, 140).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("value")
    )
    permuted_df = values_df.select(
        "id",
        permute(F.col("value"), F.col("id"), lambda n, half: F.xxhash64(n, half), 4),
    )
    assert collect_sorted(permuted_df) == collect_sorted(values_df)


def test_shuffle_is_uncorrelated_with_input_order_and_supports_large_corpora(spark):
    position = shuffled_index(F.col("id"), 10_007, seed=0)
    assert abs(spark.range(10_007).select(F.corr("id", position)).first()[0]) < 0.04
    large_indices = [
        row[0]
        for row in spark.range(1000)
        .select(shuffled_index(F.col("id"), 10**18 - 11, seed=0))
        .collect()
    ]
    assert (
        len(set(large_indices)) == 1000
        and 0 <= min(large_indices)
        and 10**17 < max(large_indices) < 10**18 - 11
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:1], EDGE_CASE_ROWS * 3])
def test_slots_are_contiguous_and_shards_are_balanced(spark, rows):
    sharded_rows = assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows)), 4
    ).collect()
    assert sorted(row.slot * 4 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert_conflicting_columns_preserved(sharded_rows, "shard")


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(spark, make_document_rows(["same"] * 100) + EDGE_CASE_ROWS)
    baseline = collect_sorted(assign_shards(docs, 7))
    assert baseline == collect_sorted(assign_shards(docs.repartition(11), 7))
    assert baseline != collect_sorted(assign_shards(docs, 7, seed=1))


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, make_document_rows(map(str, range(50)))), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            (row["slot"], row["text"])
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]
        assert written_rows == collect_sorted(
            sharded_df.filter(F.col("shard") == shard), "slot", "text"
        )


def test_job_computes_size_checksum_and_shard_for_every_sample_document(
    spark, data_root
):
    sharded_rows = collect_sorted(
        queries.shuffled_shards(spark, str(data_root / "sf0.01"))
    )
    texts = [
        (doc_id, text.encode())
        for doc_id, text, _ in read_sample_rows(data_root, "sf0.01")
    ]
    assert [row[:4] for row in sharded_rows] == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    )
    assert sorted(slot * 16 + shard for *_, shard, slot, _ in sharded_rows) == list(
        range(len(texts))
    )


def test_offsets_for_skewed_group_are_computed_across_tasks(spark):
    group = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 20).alias("group")
    df = spark.range(100_000).select(
        group, F.xxhash64("id").alias("ticket"), F.lit(2).alias("size")
    )
    with settings(spark, MINI_CLUSTER_SETTINGS):
        offsets_df = compute_group_offsets(df, ["group"]).rows
        assert max_task_row_share(offsets_df) < 0.1
    assert collect_sorted(offsets_df.filter("group = 0"), "offset") == [
        (offset,) for offset in range(0, 100_000, 2)
    ]


def test_hot_sort_key_is_split_without_changing_offsets(spark, monkeypatch):
    sort_key = F.xxhash64(F.when(F.col("id") % 3 > 0, F.col("id"))).alias("ticket")
    df = spark.range(30_000).select(sort_key, F.lit(1).alias("size"))
    unsplit_rows = collect_sorted(compute_group_offsets(df, []).rows)
    monkeypatch.setattr(offsets, "ROWS_PER_BUCKET", 100)
    with settings(spark, MINI_CLUSTER_SETTINGS):
        split_df = compute_group_offsets(df, []).rows
        assert max_task_row_share(split_df) < 0.1
    assert collect_sorted(split_df) == unsplit_rows
