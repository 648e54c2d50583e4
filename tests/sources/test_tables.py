import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.sources import tables
from tests.support import make_df, collect_sorted


@pytest.fixture
def name(spark, namespace):
    """Create a two-row table and return its qualified name."""
    tables.replace_table(
        make_df(spark, "id int, note string", [(1, "a"), (2, None)]), f"{namespace}.t"
    )
    return f"{namespace}.t"


def test_table_can_be_rebuilt_from_itself_while_readers_keep_their_snapshot(
    spark, name
):
    original_df = tables.read_table(spark, name)
    tables.replace_table(original_df.withColumn("id", F.col("id") * 10), name)
    assert collect_sorted(tables.read_table(spark, name)) == [(10, "a"), (20, None)]
    assert collect_sorted(original_df) == [(1, "a"), (2, None)]


def test_replace_overwrites_schema_with_special_characters_in_column_names(spark, name):
    result_df = tables.replace_table(
        spark.range(1).toDF("Qty (recommended) / `No.`"), name
    )
    assert result_df.dtypes == [("Qty (recommended) / `No.`", "bigint")]
    assert collect_sorted(tables.insert_overwrite_table(spark.range(5, 6), name)) == [
        (5,)
    ]


def test_failed_write_preserves_existing_rows(spark, name):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "int(id)", "if(id = 99, raise_error('lost'), 'x') AS note"
    )
    with pytest.raises(PySparkException, match="lost"):
        tables.replace_table(failing_df, name)
    assert collect_sorted(tables.read_table(spark, name)) == [(1, "a"), (2, None)]


def test_create_if_absent_leaves_existing_table_unchanged(spark, name):
    assert not tables.create_table_if_absent(spark.range(9), name)
    assert tables.create_table_if_absent(spark.range(9), name + "2")
    assert [
        tables.read_table(spark, table).count() for table in (name, name + "2")
    ] == [2, 9]


def test_insert_overwrite_resolves_columns_by_position_and_preserves_schema(
    spark, name
):
    result_df = tables.insert_overwrite_table(
        make_df(spark, "note bigint, id int", [(7, 8)]), name
    )
    assert result_df.dtypes == [("id", "int"), ("note", "string")]
    assert collect_sorted(result_df) == [(7, "8")]


def test_insert_overwrite_rejects_schema_mismatch_and_invalid_cast(spark, name):
    with pytest.raises(tables.SchemaMismatchError):
        tables.insert_overwrite_table(spark.range(1), name)
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        tables.insert_overwrite_table(
            make_df(spark, "a string, b string", [("no number", "x")]), name
        )
    assert collect_sorted(tables.read_table(spark, name)) == [(1, "a"), (2, None)]


def test_insert_overwrite_preserves_partitioning_and_drops_old_partitions(spark, name):
    tables.replace_table(
        make_df(spark, "id int, month string", [(1, "jan"), (2, "feb")]),
        name,
        ["month"],
    )
    result_df = tables.insert_overwrite_table(
        make_df(spark, "a int, b string", [(3, "mar")]), name
    )
    assert collect_sorted(result_df) == [(3, "mar")]
    assert all("/month=mar/" in path for path in result_df.inputFiles())


def test_managed_table_is_overwritten_but_never_dropped(spark, namespace):
    name = f"{namespace}.managed"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(tables.SchemaMismatchError):
        tables.replace_table(spark.range(1).toDF("other"), name)
    assert collect_sorted(tables.insert_overwrite_table(spark.range(1), name)) == [(0,)]


def test_table_updates_are_visible_through_view_and_in_other_sessions(
    spark, namespace, name
):
    other_session = spark.newSession()
    tables.publish_view(spark, f"TABLE {name}", f"{namespace}.v")
    assert tables.read_table(other_session, f"{namespace}.v").count() == 2
    tables.seed_table(spark, name, "id int, note string", [(5, "it's")])
    assert collect_sorted(tables.read_table(spark, f"{namespace}.v")) == [(5, "it's")]
    assert collect_sorted(tables.read_table(other_session, name)) == [(5, "it's")]


def test_append_batch_overwrites_existing_batch_id(spark, namespace):
    name = f"{namespace}.log"
    for batch_id, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(0)),
        (2, spark.range(5, 7)),
        (2, spark.range(5, 6)),
    ]:
        tables.append_batch(batch_df, name, batch_id)
    assert collect_sorted(tables.read_table(spark, name)) == [(0, 0), (1, 0), (5, 2)]


def test_superseded_files_match_files_from_previous_versions(spark, name):
    old_files = tables.read_table(spark, name).inputFiles()
    assert tables.find_superseded_files(spark, name).count() == 0
    tables.copy_table(spark, name, name)
    superseded_files = [
        row.path for row in tables.find_superseded_files(spark, name).collect()
    ]
    assert sorted(path.rpartition("/")[2] for path in superseded_files) == sorted(
        path.rpartition("/")[2] for path in old_files
    )


def test_namespace_location_supports_special_characters(spark, tmp_path):
    location = tmp_path / "team's data"
    tables.create_namespace(spark, "awkward", str(location))
    for count in (1, 2):
        assert tables.replace_table(spark.range(count), "awkward.t").count() == count
    assert [path.name for path in tmp_path.iterdir()] == [location.name]


@pytest.mark.parametrize("renames_before_the_stop", [0, 1])
def test_interrupted_schema_change_preserves_table(
    spark, namespace, name, monkeypatch, renames_before_the_stop
):
    original_rename = tables._rename
    allowed_renames = iter(range(renames_before_the_stop))

    def interrupting_rename(*args):
        if next(allowed_renames, None) is None:
            raise KeyboardInterrupt
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "_rename", interrupting_rename)
        tables.replace_table(spark.range(1), name)
    assert collect_sorted(tables.read_table(spark, name)) == [(1, "a"), (2, None)]
    assert collect_sorted(
        tables.replace_table(tables.read_table(spark, name).select("id"), name)
    ) == [(1,), (2,)]
    assert [table.name for table in spark.catalog.listTables(namespace)] == ["t"]


def test_create_namespace_rejects_local_warehouse_on_cluster(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(tables, "runs_on_one_machine", lambda _: False)
    tables.create_namespace(spark, namespace)
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        tables.create_namespace(spark, f"{namespace}_new")
