"""Catalog tables and views that can be replaced safely.

Parquet cannot be updated in place, and an interrupted overwrite loses the table. New data is therefore always
written to a new directory, and the table location is updated once the write has succeeded. This lets a table
be rebuilt from itself, leaves the old data intact on failure, and does not disrupt concurrent readers. No files
are deleted here; :func:`find_superseded_files` lists the ones a retention job can remove.

Names are ``namespace.table``, unquoted. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import runs_on_one_machine

BATCH_COLUMN = "batch_id"

# Temporary names for the old and new catalog entries during a table swap.
_OUTGOING = "{}__outgoing"
_INCOMING = "{}__incoming"


class SchemaMismatchError(ValueError):
    """Raised when new data is incompatible with the target table."""


def quote_identifier(identifier: str) -> str:
    """Escape and quote a single SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_name(name: str) -> str:
    """Quote each part of a dot-separated catalog name."""
    return ".".join(quote_identifier(part) for part in name.split("."))


def quote_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, folder: str | None = None) -> None:
    """Create a namespace if it does not exist, located in ``folder`` or, by default, the session's warehouse.

    On a cluster, a local warehouse directory is rejected because each executor would write to its own disk.
    """
    if spark.catalog.databaseExists(quote_name(name)):
        return
    on_local_disk = urlsplit(spark.conf.get("spark.sql.warehouse.dir")).scheme in (
        "",
        "file",
    )
    if folder is None and on_local_disk and not runs_on_one_machine(spark):
        raise RuntimeError(
            "Set spark.sql.warehouse.dir to storage that all executors can reach."
        )
    location_clause = f" LOCATION {quote_text(folder)}" if folder else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(name)}{location_clause}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table or view exists in the catalog."""
    return _resolve_table_name(spark, name) is not None


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view, refreshing it first in case another session has replaced it."""
    resolved_name = quote_name(_resolve_table_name(spark, name) or name)
    spark.catalog.refreshTable(resolved_name)
    return spark.table(resolved_name)


def replace_table(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create a table or replace its data and schema, and return the stored table.

    For an unpartitioned table with an unchanged schema, the swap is a single catalog update. Otherwise a staging
    table is registered and swapped in by renaming both tables. If the job fails between the two renames,
    :func:`read_table` still resolves the old table, and the next run restores its name.
    """
    spark, table = rows.sparkSession, quote_name(name)
    resolved_name = _resolve_table_name(spark, name)
    if resolved_name not in (None, name):
        _rename(spark, resolved_name, name)
    exists = resolved_name is not None
    can_set_location = (
        exists and not partition_by and _is_plain_parquet_like(rows, name)
    )
    if (
        exists
        and not can_set_location
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise SchemaMismatchError(
            f"{name} is a view or a managed table of another layout; drop it first."
        )

    version_path = new_version_path(spark, name)
    rows.write.parquet(version_path, partitionBy=list(partition_by))
    if can_set_location:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_text(version_path)}")
    elif exists or partition_by:
        backup_table = _OUTGOING.format(name)
        staging_table = _INCOMING.format(name)
        for stale_table in (backup_table, staging_table):
            spark.sql(f"DROP TABLE IF EXISTS {quote_name(stale_table)}")
        _register_external_table(rows, staging_table, version_path, partition_by)
        if partition_by:
            spark.catalog.recoverPartitions(quote_name(staging_table))
        if exists:
            _rename(spark, name, backup_table)
        _rename(spark, staging_table, name)
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(backup_table)}")
    else:
        _register_external_table(rows, name, version_path)
    return spark.table(table)


def create_table_if_absent(rows: DataFrame, name: str) -> bool:
    """Create a table from ``rows`` if it does not exist, and return whether it was created."""
    if table_exists(rows.sparkSession, name):
        return False
    replace_table(rows, name)
    return True


def create_partitioned_if_absent(
    template_df: DataFrame, name: str, *partition_columns: str
) -> None:
    """Create an empty table, if absent, with the schema of ``template_df`` and bigint ``partition_columns``."""
    spark = template_df.sparkSession
    if not table_exists(spark, name):
        placeholders = {column: F.lit(0).cast("bigint") for column in partition_columns}
        empty_df = template_df.limit(0).withColumns(placeholders)
        version_path = new_version_path(spark, name)
        empty_df.write.parquet(version_path, partitionBy=list(partition_columns))
        _register_external_table(empty_df, name, version_path, partition_columns)


def insert_overwrite_table(rows: DataFrame, name: str) -> DataFrame:
    """Overwrite an existing table, matching columns by position and keeping its column names and types."""
    fields = read_table(rows.sparkSession, name).schema.fields
    if len(fields) != len(rows.columns):
        raise SchemaMismatchError(
            f"{name} has {len(fields)} columns, the new rows {len(rows.columns)}."
        )
    renamed_df = rows.toDF(*(field.name for field in fields))
    cast_columns = [
        F.col(quote_identifier(field.name)).cast(field.dataType) for field in fields
    ]
    return replace_table(
        renamed_df.select(*cast_columns),
        name,
        _get_partition_columns(rows.sparkSession, name),
    )


def append_batch(
    rows: DataFrame, name: str, batch_id: int, split_by: str | None = None
) -> None:
    """Append rows to a table as partition ``batch_id``. A replayed batch overwrites its earlier output.

    ``split_by`` names an additional partition column of type bigint.
    """
    spark = rows.sparkSession
    table = quote_name(name)
    partition_columns = [split_by] if split_by else []
    create_partitioned_if_absent(rows, name, *partition_columns, BATCH_COLUMN)
    version_path = new_version_path(spark, name)
    batch_spec = f"{BATCH_COLUMN} = {batch_id:d}"
    (rows.hint("rebalance", split_by) if split_by else rows).write.parquet(
        version_path, partitionBy=partition_columns
    )
    locations = {batch_spec: version_path}
    if split_by:
        subdirs = {
            path.split("/")[-2]
            for path in spark.read.schema(rows.schema)
            .parquet(version_path)
            .inputFiles()
        }
        locations = {
            f"{subdir}, {batch_spec}": f"{version_path}/{subdir}" for subdir in subdirs
        }

    is_replay = not spark.sql(
        f"SHOW PARTITIONS {table} PARTITION ({batch_spec})"
    ).isEmpty()
    if locations:
        clauses = " ".join(
            f"PARTITION ({spec}) LOCATION {quote_text(path)}"
            for spec, path in locations.items()
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")
    if is_replay:
        for spec, path in locations.items():
            spark.sql(
                f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {quote_text(path)}"
            )


def copy_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Create or refresh a materialized copy of a table."""
    return replace_table(read_table(spark, source), name)


def seed_table(
    spark: SparkSession, name: str, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create or replace a small table from literal rows cast to ``schema``."""
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_literals = literals.cast(f"array<struct<{schema}>>")
    return replace_table(
        spark.range(1, numPartitions=1).select(F.inline(typed_literals)), name
    )


def publish_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Create or atomically redefine a catalog view from a SQL query over catalog tables, and return it."""
    spark.sql(
        f"{'ALTER' if table_exists(spark, name) else 'CREATE'} VIEW {quote_name(name)} AS {query}"
    )
    return spark.table(quote_name(name))


def publish_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view, and return it."""
    rows.createOrReplaceTempView(quote_name(name))
    return rows.sparkSession.table(quote_name(name))


def find_superseded_files(spark: SparkSession, name: str) -> DataFrame:
    """Return the path, length and modificationTime of a table's data files that contain no current rows."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    path = F.col("_metadata.file_path").alias("path")
    files_df = reader.load(_versions_dir(spark, name)).select(
        path, "length", "modificationTime"
    )
    return files_df.join(
        read_table(spark, name).select(path).distinct(), "path", "left_anti"
    )


def new_version_path(spark: SparkSession, name: str) -> str:
    """Return a unique directory path for the next version of a table."""
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{_versions_dir(spark, name)}/{timestamp}-{uuid.uuid4().hex[:12]}"


def _resolve_table_name(spark: SparkSession, name: str) -> str | None:
    """Return the table's catalog name, its backup name if a swap is incomplete, or None if neither exists."""
    candidates = (name, _OUTGOING.format(name))
    return next(
        (
            candidate
            for candidate in candidates
            if spark.catalog.tableExists(quote_name(candidate))
        ),
        None,
    )


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(new)}")


def _register_external_table(
    template_df: DataFrame, name: str, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Register ``folder`` as an external Parquet table with the schema of ``template_df``."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    template_df.sparkSession.sql(
        f"CREATE TABLE {quote_name(name)} ({template_df.schema.toNullable().toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {quote_text(folder)}"
    )


def _versions_dir(spark: SparkSession, name: str) -> str:
    namespace, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(
        quote_name(namespace or spark.catalog.currentDatabase())
    ).locationUri
    return f"{unquote(location)}/{table.lower()}.versions"


def _get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    return _describe_table(spark, _resolve_table_name(spark, name)).get(
        "partition_columns", []
    )


def _is_plain_parquet_like(rows: DataFrame, name: str) -> bool:
    spark = rows.sparkSession
    metadata = _describe_table(spark, name)
    return (
        metadata.get("provider", "").lower() == "parquet"
        and not metadata.get("partition_columns")
        and not metadata.get("num_buckets")
        and spark.table(quote_name(name)).dtypes == rows.dtypes
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)} AS JSON").first()[0]
    )
