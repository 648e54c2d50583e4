"""Test that a skewed key with a third of all rows is distributed across multiple tasks."""

import pytest
from pyspark.sql import functions as F

from martwright.operators.fan_out import (
    build_combined_lookup,
    fan_out_join,
    compute_mean_fan_out,
)
from martwright.operators.joins import (
    PREFILTER_KEYS,
    join_dimension,
    prefilter_by_keys,
    salted_join,
)
from martwright.operators.ordering import add_running_aggregates
from martwright.operators.skew import has_skewed_key, tune_shuffle_partitions
from martwright.operators.versions import get_latest_rows
from tests.support import (
    MINI_CLUSTER_SETTINGS,
    max_task_row_share,
    make_df,
    get_physical_plan,
    collect_sorted,
    settings,
)

NUM_ROWS = 300_000


@pytest.fixture(autouse=True)
def miniature_cluster(spark):
    with settings(spark, MINI_CLUSTER_SETTINGS):
        yield


@pytest.fixture
def lopsided(spark):
    df = spark.range(NUM_ROWS, numPartitions=16)
    return df.selectExpr("if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS id")


def test_detects_skewed_key(lopsided):
    assert has_skewed_key(lopsided, ["key"])
    assert not has_skewed_key(lopsided.filter("key > 0"), ["key"])


def test_dimension_join_splits_skewed_key_unlike_plain_join(lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert max_task_row_share(lopsided.join(counts_df, "key", "left")) > 0.33
    assert max_task_row_share(join_dimension(lopsided, counts_df, "key")) < 0.1


def test_dimension_join_handles_skew_before_group_by_on_join_key(lopsided, capsys):
    grouped_df = (
        join_dimension(lopsided, lopsided.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("id"), F.sum("count"))
    )
    grouped_df.collect()
    assert "skew=true" in get_physical_plan(grouped_df, capsys)


def test_dimension_join_supports_null_safe_matching(spark):
    fact_df = make_df(spark, "key int", [(1,), (None,)])
    dimension_df = make_df(spark, "key int, name string", [(None, "none")])
    assert collect_sorted(join_dimension(fact_df, dimension_df, "key")) == [
        (1, None),
        (None, None),
    ]
    assert collect_sorted(
        join_dimension(fact_df, dimension_df, "key", nulls_match=True)
    ) == [(1, None), (None, "none")]


def test_prefilter_broadcasts_only_within_key_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert collect_sorted(prefilter_by_keys(df, keys_df, "id", 3)) == [(0,), (1,), (2,)]
    assert prefilter_by_keys(df, keys_df, "id", PREFILTER_KEYS + 1) is df


def test_latest_rows_split_skewed_key_when_all_versions_tie(lopsided):
    assert (
        max_task_row_share(
            get_latest_rows(
                lopsided.withColumn("version", F.length("id")), ["key"], "version"
            )
        )
        < 0.1
    )


def test_running_aggregates_split_skewed_key(lopsided):
    result_df = add_running_aggregates(lopsided, ["key"], ["id"])
    assert max_task_row_share(result_df) < 0.2
    hot_key_stats = (
        result_df.filter("key = 0")
        .agg(F.count("*"), F.count_distinct("position"), F.max("position"))
        .first()
    )
    assert len(set(hot_key_stats)) == 1


@pytest.mark.parametrize("key", ["id % 5000", "if(id % 3 = 0, 0, id % 5000)"])
def test_running_aggregates_scale_beyond_shuffle_partitions_for_large_input(spark, key):
    df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(f"{key} AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert max_task_row_share(add_running_aggregates(df, ["key"], ["id"])) < 0.2


def test_shuffle_tuning_scales_partitions_and_enables_hash_joins_within_context(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_join_plan():
        joined_df = session.range(5000).join(session.range(4000), "id", "left")
        assert len(joined_df.collect()) == 5000
        return get_physical_plan(joined_df, capsys)

    with tune_shuffle_partitions(session, 10_000_000, hash_joins=True):
        plan = get_join_plan()
    assert "ShuffledHashJoin" in plan and ", 40), ENSURE_REQUIREMENTS" in plan
    assert "SortMergeJoin" in get_join_plan()


def test_combined_lookup_preserves_duplicates_and_avoids_skew(spark):
    duplicates_df = spark.range(NUM_ROWS).selectExpr(
        "if(id < 100001, -1, id % 7000) AS key", "'same' AS note"
    )
    joined_df = (
        spark.range(-2, 7000)
        .toDF("key")
        .transform(build_combined_lookup([duplicates_df], "key"))
    )
    expected = [
        (-2, None, 1),
        *collect_sorted(duplicates_df.groupBy("key", "note").count()),
    ]
    assert collect_sorted(joined_df.groupBy("key", "note").count()) == expected
    assert max_task_row_share(joined_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_plain_join_and_avoids_skew(spark, how):
    left_df = spark.range(420).selectExpr(
        "if(id < 400, 0, nullif(id, 419)) AS key", "id % 300 AS a"
    )
    right_df = spark.range(1020).selectExpr(
        "if(id < 1000, 0, nullif(id - 590, 410)) AS key", "id % 7 AS b"
    )
    joined_df = fan_out_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert collect_sorted(
        joined_df.groupBy(*expected_df.columns).count()
    ) == collect_sorted(expected_df.groupBy(*expected_df.columns).count())
    assert max_task_row_share(joined_df) < 0.15


def test_mean_fan_out_weights_keys_by_row_count(spark):
    left_df = make_df(spark, "key int", [(1,), (1,), (1,), (2,), (3,), (None,)])
    right_df = make_df(spark, "key int", [*[(1,)] * 5, (2,), (4,), (None,)])
    assert compute_mean_fan_out(left_df, right_df, ["key"]) == (3 * 5 + 1) / 4
    assert compute_mean_fan_out(left_df, right_df.limit(0), ["key"]) == 0


def test_salted_join_distributes_single_key_across_tasks(spark):
    group_df = spark.range(1000).selectExpr("id div 1000 AS key", "id", "1000 AS size")
    pairs_df = salted_join(
        group_df.withColumnRenamed("id", "other"),
        group_df,
        "key",
        "id",
        "size",
        shard_rows=10,
    )
    assert pairs_df.count() == 1000 * 1000
    assert max_task_row_share(pairs_df) < 0.15
