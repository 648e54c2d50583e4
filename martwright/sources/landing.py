"""The landing layer: raw input tables for all jobs."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date
from functools import cache
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.parsing import timestamp_ntz_literal
from martwright.session import configure_session
from martwright.sources.schemas import (
    LANDING_SCHEMAS,
    DEDICATED_TABLE_BY_SOURCE,
    SHARED_TABLE_BY_SOURCE,
)
from martwright.sources.tables import quote_name, quote_text, read_table


class Landing:
    """Access landing tables by name, with their declared schemas. Tables are opened lazily on first use."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = configure_session(spark)
        self._open_table = cache(open_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Landing:
        """Read each table from the Parquet file or directory ``<data_dir>/<table>.parquet``."""
        return cls(
            spark,
            lambda name: spark.read.schema(LANDING_SCHEMAS[name]).parquet(
                _table_path(data_dir, name)
            ),
        )

    @classmethod
    def in_namespace(cls, spark: SparkSession, namespace: str) -> Landing:
        """Read tables or views of any format from a catalog namespace. Undeclared columns are dropped."""

        def open_table(name: str) -> DataFrame:
            schema = StructType.fromDDL(LANDING_SCHEMAS[name])
            return (
                read_table(spark, f"{namespace}.{name}")
                .select(*schema.names)
                .to(schema)
            )

        return cls(spark, open_table)

    def table(self, name: str) -> DataFrame:
        """Return a full landing table, such as ``bom_lines``."""
        return self._open_table(name)

    def source(self, name: str) -> DataFrame:
        """Return the rows of one ERP source table, such as ``KONP``."""
        if name in DEDICATED_TABLE_BY_SOURCE:
            return self.table(DEDICATED_TABLE_BY_SOURCE[name])
        return (
            self.table(SHARED_TABLE_BY_SOURCE[name])
            .filter(F.col("tabname") == name)
            .drop("tabname")
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that references landing tables through placeholders such as ``{bom_lines}``."""
        return self.spark.sql(
            query,
            **{
                name: self.table(name)
                for name in LANDING_SCHEMAS
                if f"{{{name}}}" in query
            },
        )

    def loaded_before(self, cutoff_date: date, *tables: str) -> Landing:
        """Return a landing layer with the given tables filtered to rows loaded before ``cutoff_date``."""
        is_before_cutoff = F.col("loaded_at") < timestamp_ntz_literal(cutoff_date)
        return Landing(
            self.spark,
            lambda name: (
                self.table(name).filter(is_before_cutoff)
                if name in tables
                else self.table(name)
            ),
        )


def format_sql_literals(*values: str) -> str:
    """Format strings as a list of literals for :meth:`Landing.sql`. Empty input gives NULL, which matches nothing."""
    return (
        ", ".join(map(quote_text, values)).replace("{", "{{").replace("}", "}}")
        or "NULL"
    )


def qualify_landing_tables(query: str, namespace: str) -> str:
    """Replace the placeholders in a :meth:`Landing.sql` query with qualified table names, for use in a view."""
    return query.format(
        **{name: quote_name(f"{namespace}.{name}") for name in LANDING_SCHEMAS}
    )


def register_landing(
    spark: SparkSession, data_dir: str, namespace: str, *tables: str
) -> None:
    """Register Parquet landing tables (all by default) as external tables in a namespace, without copying data."""
    # The catalog would resolve a relative path against the namespace's location.
    data_dir = data_dir if urlsplit(str(data_dir)).scheme else os.path.abspath(data_dir)
    landing = Landing.in_folder(spark, data_dir)
    for name in tables or LANDING_SCHEMAS:
        qualified_name = quote_name(f"{namespace}.{name}")
        if not spark.catalog.tableExists(qualified_name):
            spark.catalog.createTable(
                qualified_name,
                _table_path(data_dir, name),
                "parquet",
                landing.table(name).schema,
            )


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"
