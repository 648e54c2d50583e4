import os
import random
from urllib.parse import urlsplit

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from martwright.sources import keyed
from martwright.sources.keyed import KeyedTable
from martwright.sources.tables import read_table
from tests.support import make_df, sort_rows, get_physical_plan, collect_sorted

SCHEMA = "key int, value int"
INITIAL_VALUES = {key: 1 for key in [*range(19), None]}


def greatest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


@pytest.fixture
def table(spark, namespace):
    initial_df = make_df(spark, SCHEMA, INITIAL_VALUES.items())
    table = KeyedTable.open(f"{namespace}.t", initial_df, ["key"])
    table.merge(initial_df, greatest)
    return table


def get_file_sizes(table):
    paths = (
        read_table(table.spark, table.log)
        .select(F.input_file_name())
        .distinct()
        .collect()
    )
    return {path: os.path.getsize(urlsplit(path).path) for (path,) in paths}


def assert_table_contents(table, expected):
    assert (
        collect_sorted(table.read())
        == collect_sorted(read_table(table.spark, table.name))
        == sort_rows(expected.items())
    )


def upsert_or_delete(table, keys, values):
    """Upsert ``values`` and delete any of ``keys`` that are missing from ``values``."""
    _, footprint = table.footprint(
        make_df(table.spark, "key int", [(key,) for key in keys])
    )
    table.replace(footprint, make_df(table.spark, SCHEMA, values.items()))


@pytest.mark.parametrize("broadcast_hashes", [keyed.BROADCAST_HASHES, 0])
def test_merge_writes_only_inserted_and_deleted_rows(
    spark, table, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(keyed, "BROADCAST_HASHES", broadcast_hashes)
    sizes_before = get_file_sizes(table)
    footprint = table.merge(
        make_df(spark, SCHEMA, [(3, 5), (3, 4), (4, 0), (None, 2)]), greatest
    )
    assert sizes_before.keys() < get_file_sizes(table).keys()
    assert read_table(spark, table.log).count() == len(INITIAL_VALUES) + 4
    assert collect_sorted(table.read(footprint)) == [(3, 5), (4, 1), (None, 2)]
    assert_table_contents(table, INITIAL_VALUES | {3: 5, None: 2})


@pytest.mark.parametrize(
    "rows", [[], INITIAL_VALUES.items()], ids=["empty", "replayed"]
)
def test_batch_without_changes_writes_nothing(spark, table, rows):
    sizes_before = get_file_sizes(table)
    table.merge(make_df(spark, SCHEMA, rows), greatest)
    assert get_file_sizes(table) == sizes_before


def test_merge_scans_batch_and_table_once(spark, table, tmp_path, monkeypatch, capsys):
    make_df(spark, SCHEMA, [(3, 5)]).write.parquet(str(tmp_path / "batch"))
    batch_df = spark.read.parquet(str(tmp_path / "batch"))
    checkpoint_plans = []
    resolve_plans = []
    original_checkpoint = type(batch_df).checkpoint

    def checkpoint_spy(rows):
        checkpoint_plans.append(get_physical_plan(rows, capsys))
        return original_checkpoint(rows)

    def resolve_spy(rows):
        resolve_plans.append(get_physical_plan(rows, capsys))
        return greatest(rows)

    monkeypatch.setattr(type(batch_df), "checkpoint", checkpoint_spy)
    table.merge(batch_df, resolve_spy)
    assert [plan.count("FileScan") for plan in resolve_plans] == [0]
    assert ["FileScan" in plan for plan in checkpoint_plans] == [True, True, False]
    assert_table_contents(table, INITIAL_VALUES | {3: 5})


def test_rows_dropped_by_resolver_leave_table_unchanged(spark, namespace):
    table = KeyedTable.open(f"{namespace}.t", make_df(spark, SCHEMA, []), ["key"])
    for batch, expected in [
        ([], {}),
        ([(1, None), (None, None)], {}),
        ([(1, 2), (1, 2), (None, 3), (2, None)], {1: 2, None: 3}),
        ([(1, None), (None, None)], {1: 2, None: 3}),
    ]:
        table.merge(
            make_df(spark, SCHEMA, batch),
            lambda rows: greatest(rows.filter("value IS NOT NULL")),
        )
        assert_table_contents(table, expected)


def test_table_can_be_emptied_and_repopulated(table):
    upsert_or_delete(table, INITIAL_VALUES, {})
    assert_table_contents(table, {})
    table.compact()
    assert_table_contents(table, {})
    upsert_or_delete(table, INITIAL_VALUES, INITIAL_VALUES)
    assert_table_contents(table, INITIAL_VALUES)


def test_compaction_limits_batch_count_and_preserves_rows(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_BATCHES", 2)
    rng, expected = random.Random(0), dict(INITIAL_VALUES)
    for step in range(8):
        deleted_key, upserted_key = rng.sample(list(INITIAL_VALUES), 2)
        upsert_or_delete(
            table, [deleted_key, upserted_key], {upserted_key: step or None}
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | {upserted_key: step or None}
        assert_table_contents(table, expected)
        assert spark.sql(f"SHOW PARTITIONS {table.log}").count() <= 3


@pytest.mark.parametrize(
    ("removed", "stop_at"), [(2, "(batch_id = 2)"), (15, "ALTER VIEW")]
)
def test_interrupted_compaction_leaves_rows_unchanged(
    table, monkeypatch, removed, stop_at
):
    upsert_or_delete(table, [0], {0: 7})
    upsert_or_delete(table, range(removed), {})
    original_sql = SparkSession.sql

    def interrupting_sql(session, statement, **kwargs):
        if stop_at in statement:
            raise KeyboardInterrupt
        return original_sql(session, statement, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SparkSession, "sql", interrupting_sql)
        table.compact()
    upsert_or_delete(table, [None], {})
    assert_table_contents(table, {key: 1 for key in range(removed, 19)})
