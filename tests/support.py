"""Test helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright import Landing
from martwright.operators.skew import TASK_ROWS_CONF
from martwright.sources.schemas import LANDING_SCHEMAS

DEFAULT_LOADED_AT = datetime(2022, 5, 1, 12)

# Default values that pass the standard filters, so tests only need to set the relevant columns.
ROW_DEFAULTS = {
    "hospital_years": dict(
        country="A",
        ropu="North",
        lmic="No",
        population=1_000_000,
        incidence=200.0,
        throughput=200.0,
        loaded_at=DEFAULT_LOADED_AT,
    ),
    "equipment_versions": dict(
        hequi="",
        iwerk="1100",
        datbi="99991231",
        eqlfn="001",
        loaded_at=DEFAULT_LOADED_AT,
    ),
    "equipment": dict(typbz="", eqtyp="M"),
    "object_texts": dict(spras="E"),
    "country_texts": dict(spras="E"),
    "bom_links": dict(stlnr="B", stlan="4"),
    "bom_lines": dict(
        stlnr="B",
        stlty="E",
        stlkn="1",
        stpoz="1",
        idnrk="M",
        menge=1,
        datuv="20220501",
        postp="L",
        loaded_at=DEFAULT_LOADED_AT,
    ),
    "bom_status": dict(
        stlnr="B",
        stlty="E",
        stlal="01",
        stlkn="1",
        stasz="1",
        lkenz="",
        loaded_at=DEFAULT_LOADED_AT,
    ),
}

# Spark size thresholds, scaled down so that test data is treated as large and skewed.
MINI_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    TASK_ROWS_CONF: "10000",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Decimal columns also accept ints and strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(record.keys() <= set(arrow_schema.names) for record in records)

    def get_column_values(field):
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type):
            return [None if value is None else Decimal(value) for value in values]
        return values

    return pa.table(
        {field.name: get_column_values(field) for field in arrow_schema},
        schema=arrow_schema,
    )


def make_landing_arrow_table(table_name, rows):
    """Build an Arrow table with a landing table's schema, applying ROW_DEFAULTS to omitted columns."""
    return make_arrow_table(
        LANDING_SCHEMAS[table_name],
        [{**ROW_DEFAULTS.get(table_name, {}), **row} for row in rows],
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_landing_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_landing_arrow_table(table_name, rows), LANDING_SCHEMAS[table_name]
    )


def make_landing(spark, **tables):
    """Build a landing layer from the given rows per table. Unspecified tables are empty."""
    return Landing(
        spark, lambda name: make_landing_df(spark, name, tables.get(name, []))
    )


def write_landing(data_dir, tables):
    for name in LANDING_SCHEMAS:
        pq.write_table(
            make_landing_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_sql(data_dir, sql):
    """Run SQL in DuckDB against a directory of landing tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in LANDING_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sort_rows(rows):
    """Return rows as sorted tuples, with nulls last and floats used only as tiebreakers."""

    def sort_key(row):
        non_float_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""

    def is_close(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(is_close, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_duckdb_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
    return expected


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def max_task_row_share(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.xxhash64(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def get_physical_plan(df, capsys):
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]
