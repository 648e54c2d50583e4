"""Latest-version selection and deduplication for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.text import all_not_null
from martwright.operators.joins import join_dimension
from martwright.operators.skew import has_skewed_key


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    *,
    distinct: bool = False,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return all rows with the highest version for each key, including ties.

    Rows with a null key or version are dropped. Exact duplicates are kept unless ``distinct`` is set.

    Normally the rows are shuffled once, by ``spread_by`` (a prefix of ``keys``, by default all of them), so a
    downstream join or aggregation on those columns needs no further shuffle. If those columns are skewed,
    the maximum is instead computed with map-side aggregation and joined back, which Spark can split across
    many tasks even when all rows of a key are tied.
    """
    spread_by = spread_by or keys
    keyed_rows = df.filter(all_not_null(keys))
    versions = keyed_rows.filter(F.col(version_col).isNotNull())
    if has_skewed_key(keyed_rows, spread_by):
        max_versions = versions.groupBy(*keys).agg(
            F.max(version_col).alias(version_col)
        )
        candidates = versions.distinct() if distinct else versions
        return join_dimension(
            candidates, max_versions, [*keys, version_col], "left_semi"
        ).select(*df.columns)

    # Sorting by all columns makes duplicates adjacent, which is cheaper than a separate deduplication.
    value_cols = (
        [name for name in df.columns if name not in (*keys, version_col)]
        if distinct
        else []
    )
    version_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(version_col), *value_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    keep_row = F.col(version_col) == F.first(version_col).over(version_window)
    if distinct:
        keep_row &= F.row_number().over(version_window) == F.rank().over(version_window)
    return (
        versions.repartition(*spread_by)
        .withColumn("_wanted", keep_row)
        .filter("_wanted")
        .drop("_wanted")
    )


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest-ranking row per key, comparing the ``precedence`` columns in order with nulls lowest.

    The result contains the key and precedence columns, all taken from the selected row.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("_winner"))
        .select(*keys, "_winner.*")
    )
