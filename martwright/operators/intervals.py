"""Point-in-time lookups against effective date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize


def lookup_effective_period(
    days: DataFrame, periods: DataFrame, key: str, value_col: str
) -> DataFrame:
    """For each distinct key and day, return ``value_col`` from the latest-starting period containing that day.

    ``days`` has the key and ``day``; ``periods`` has the key, ``first_day``, ``last_day`` (both inclusive)
    and the value. Periods may overlap or nest. Ties on start date are broken by the greatest value.
    Days with no matching period are omitted.

    Both sides are reduced to one row per key and calendar day before the join, so the work per key is
    bounded by the number of distinct days and does not grow with its row count.
    """
    periods_by_start = materialize(
        periods.groupBy(key, "first_day", "last_day")
        .agg(F.max(value_col).alias(value_col))
        .groupBy(key, "first_day")
        .agg(
            F.max("last_day").alias("latest_end"),
            F.collect_list(F.struct("last_day", value_col)).alias("ends"),
        )
    )
    latest_starts = (
        days.select(key, "day")
        .distinct()
        .join(periods_by_start, key)
        .filter("day BETWEEN first_day AND latest_end")
        .groupBy(key, "day")
        .agg(F.max("first_day").alias("first_day"))
    )
    active_periods = F.filter("ends", lambda period: period["last_day"] >= F.col("day"))
    return join_dimension(latest_starts, periods_by_start, [key, "first_day"]).select(
        key, "day", F.array_max(active_periods[value_col]).alias(value_col)
    )
