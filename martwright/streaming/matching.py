"""Streaming interval join of BOM line versions and status rows on line key and load time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.parsing import timestamp_ntz_literal
from martwright.functions.text import all_not_null
from martwright.operators.fan_out import fan_out_join
from martwright.plans.boms.lines import LINE_KEY, in_equipment_bom
from martwright.sources.scratch import materialize_measured
from martwright.sources.tables import BATCH_COLUMN, append_batch, read_table
from martwright.streaming.feeds import start_foreach_batch

MATCHES_TABLE = "bom_line_status_matches"
ARRIVALS_TABLE = "bom_line_status_arrivals"

_TOLERANCES_PER_BUCKET = 8
_PERIOD = timedelta(weeks=4)
_MICROSECOND = timedelta(microseconds=1)


def emit_status_matches(
    lines: DataFrame,
    status: DataFrame,
    namespace: str,
    checkpoint: str,
    interval: str | None = None,
    within: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append matching line and status rows loaded at most ``within`` apart to ``bom_line_status_matches``.

    Rows may arrive out of order and arbitrarily late. They are stored in ``bom_line_status_arrivals``, partitioned
    by load period, and each batch reads only the partitions that could contain a match. Each pair is written
    exactly once, by the batch in which the second of its two rows arrives.
    """
    matches_table = f"{namespace}.{MATCHES_TABLE}"
    arrivals_table = f"{namespace}.{ARRIVALS_TABLE}"
    tolerance_micros = within // _MICROSECOND
    period_micros = _PERIOD // _MICROSECOND

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = F.struct(
            F.collect_set("period"),
            F.min("micros") - tolerance_micros,
            F.max("micros") + tolerance_micros,
        )
        new_df, (periods, lower_bound, upper_bound) = materialize_measured(
            batch_df.withColumn("period", _time_bucket(0, period_micros)), batch_stats
        )
        append_batch(new_df, arrivals_table, batch_id, split_by="period")

        margin = tolerance_micros // period_micros + 1
        candidate_periods = sorted(
            {
                period + offset
                for period in periods
                for offset in range(-margin, margin + 1)
            }
        )
        in_range = F.col("period").isin(candidate_periods) & F.col("micros").between(
            F.lit(lower_bound), F.lit(upper_bound)
        )
        history_df = read_table(batch_df.sparkSession, arrivals_table).filter(
            in_range & (F.col(BATCH_COLUMN) < batch_id)
        )
        append_batch(
            _join_new_pairs(
                new_df, history_df.select(*new_df.columns), tolerance_micros
            ),
            matches_table,
            batch_id,
        )

    events_df = _select_timestamped_rows(lines, True, "stpoz").unionByName(
        _select_timestamped_rows(status, False, "stlal", "stasz", "lkenz"), True
    )
    return start_foreach_batch(
        events_df, match_batch, matches_table, checkpoint, interval
    )


def _join_new_pairs(
    new_df: DataFrame, history_df: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Join new lines to all status rows, and historical lines to new status rows.

    The join key includes a time bucket several times as wide as the tolerance. A status row has one bucket and a line
    the one or two within its tolerance, so rows with a hot line key are compared only with rows close in time.
    """
    bucket_micros = _TOLERANCES_PER_BUCKET * max(tolerance_micros, 1)
    events_df = new_df.withColumn("is_new", F.lit(True)).union(
        history_df.withColumn("is_new", F.lit(False))
    )
    lines = (
        events_df.filter("is_line")
        .withColumn(
            "is_new",
            F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))),
        )
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    _time_bucket(-tolerance_micros, bucket_micros),
                    _time_bucket(tolerance_micros, bucket_micros),
                )
            ),
        )
        .select(
            *LINE_KEY, "slot", "is_new", "stpoz", F.col("micros").alias("line_micros")
        )
    )
    status = (
        events_df.filter("NOT is_line")
        .withColumn("slot", _time_bucket(0, bucket_micros))
        .drop("stpoz", "period", "is_line")
    )
    return (
        fan_out_join(lines, status, [*LINE_KEY, "slot", "is_new"])
        .select(
            *LINE_KEY,
            "stpoz",
            "stlal",
            "stasz",
            "lkenz",
            (F.col("micros") - F.col("line_micros")).alias("lag_micros"),
        )
        .filter(F.abs("lag_micros") <= tolerance_micros)
    )


def _time_bucket(offset_micros: int, bucket_micros: int) -> Column:
    return F.call_function("div", F.col("micros") + offset_micros, F.lit(bucket_micros))


def _select_timestamped_rows(
    stream_df: DataFrame, is_line: bool, *columns: str
) -> DataFrame:
    """Select equipment BOM rows with ``loaded_at`` as epoch microseconds, independent of the session time zone."""
    epoch_seconds = (F.col("loaded_at") - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    valid_df = stream_df.filter(
        in_equipment_bom() & all_not_null([*LINE_KEY, "loaded_at"])
    )
    epoch_micros = (epoch_seconds * 10**6).cast("bigint")
    return valid_df.select(
        *LINE_KEY,
        F.lit(is_line).alias("is_line"),
        epoch_micros.alias("micros"),
        *columns,
    )
