"""Keyed updates and change detection between snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension


def update_from(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], flag: str | None = None
) -> DataFrame:
    """Update the target rows whose key is in ``changes``, like SQL's ``UPDATE ... FROM``.

    Each non-key column of ``changes`` overwrites the target column of the same name, even with null. Null keys
    never match and no rows are inserted. Duplicate keys in ``changes`` fail the job, as no row has precedence.
    ``flag`` names an optional boolean output column indicating whether the row was matched.
    """
    columns = [column for column in changes.columns if column not in keys]
    conflict_error = F.raise_error(
        F.concat(F.lit("Several changes for key "), F.to_json(F.struct(*keys)))
    )
    change = F.when(F.count("*") > 1, conflict_error).otherwise(
        F.first(F.struct(*columns))
    )
    joined = join_dimension(
        target,
        changes.dropna(subset=keys).groupBy(*keys).agg(change.alias("_change")),
        keys,
    )

    is_matched = F.col("_change").isNotNull()
    assignments = {
        name: F.when(is_matched, F.col("_change")[name]).otherwise(F.col(name))
        for name in columns
    }
    flag_cols = [is_matched.alias(flag)] if flag else []
    return joined.withColumns(assignments).select(*target.columns, *flag_cols)


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Tag each distinct row of either snapshot with ``change``: 'kept', 'removed' or 'added'. Nulls compare equal."""
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    change_type = (
        F.when(F.bool_and("_is_new"), "added")
        .when(F.bool_or("_is_new"), "kept")
        .otherwise("removed")
    )
    return combined.groupBy(*old_df.columns).agg(change_type.alias("change"))
