"""Linear trends and caps for many short time series in long format: one row per key and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_periods(periods: range) -> Column:
    """Return an expression that explodes each row into one row per period in the range."""
    return F.explode(F.array(*map(F.lit, periods)).cast("array<int>"))


def linear_fit_aggregates(value_col: str, period_col: str) -> list[Column]:
    """Return aggregates for a per-group least-squares fit, ignoring rows with a null value or period.

    The columns are ``observations``, ``first_period``, ``last_period``, ``slope`` and ``intercept``. Slope and
    intercept are null with fewer than two distinct periods.
    """
    observed_period = F.when(F.col(value_col).isNotNull(), F.col(period_col))
    has_multiple_periods = F.min(observed_period) < F.max(observed_period)
    return [
        F.count(observed_period).alias("observations"),
        F.min(observed_period).alias("first_period"),
        F.max(observed_period).alias("last_period"),
        F.when(has_multiple_periods, F.regr_slope(value_col, period_col)).alias(
            "slope"
        ),
        F.when(has_multiple_periods, F.regr_intercept(value_col, period_col)).alias(
            "intercept"
        ),
    ]


def line_value(period: Column | int) -> Column:
    """Predict the value at ``period`` using the slope and intercept from :func:`linear_fit_aggregates`."""
    return F.col("slope") * period + F.col("intercept")


def cap_carry_forward(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    cap_col: str,
    start: int,
) -> DataFrame:
    """Stop each series from growing past its cap, from period ``start`` onward.

    A value below its cap is unchanged. Any other value becomes the cap if the previous period's adjusted value
    was below it. Otherwise that adjusted value is carried forward, so a series already above its cap is held
    flat rather than reduced. Comparisons with null count as false, and a missing period counts as null.

    Although each period depends on the previous one, no loop is needed: from one unchanged value to the next,
    the result is the running maximum of that value and the subsequent caps. ``series`` must have one row per
    key and period, which also bounds the window size by the number of periods.
    """
    series_window = Window.partitionBy(*keys).orderBy(period_col)
    is_unchanged = F.coalesce(
        (F.col(period_col) < start) | (F.col(value_col) < F.col(cap_col)), F.lit(False)
    )
    follows_gap = (
        ~F.lag(period_col).over(series_window).eqNullSafe(F.col(period_col) - 1)
    )
    with_runs = series.withColumns(
        {
            "_opens_run": is_unchanged | follows_gap,
            "_level": F.when(is_unchanged, F.col(value_col)).when(
                ~follows_gap, F.col(cap_col)
            ),
        }
    ).withColumn("_run", F.count_if("_opens_run").over(series_window))

    run_window = Window.partitionBy(*keys, "_run").orderBy(period_col)
    adjusted = F.when(
        F.first("_level").over(run_window).isNotNull(), F.max("_level").over(run_window)
    )
    return with_runs.withColumn(value_col, adjusted).select(*series.columns)
