"""Daily load report maintained incrementally from a stream rather than by full reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.parsing import parse_date
from martwright.sources.tables import copy_table, replace_table
from martwright.streaming.feeds import start_foreach_batch

REPORT_TABLE = "rpt_daily_loads"
COPY_TABLE = "mv_daily_loads"


def aggregate_daily_loads(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count total, late and undated BOM lines and sum their quantity per load day and category."""
    dated_lines = lines.withColumns(
        {"load_day": F.col("loaded_at").cast("date"), "valid_from": parse_date("datuv")}
    )
    return dated_lines.groupBy("load_day", "stlty").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.datediff("load_day", "valid_from") > late_after_days).alias(
            "late_rows"
        ),
        F.count_if(F.col("valid_from").isNull()).alias("undated_rows"),
        F.sum("menge").alias("total_qty"),
    )


def maintain_daily_loads(
    lines: DataFrame, namespace: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``rpt_daily_loads`` and its copy ``mv_daily_loads``.

    Each line is read once and aggregated in Spark's state store. The report has only one row per day
    and category, including the current day, so it is fully overwritten after each micro-batch, which
    makes batch retries idempotent.
    """
    table = f"{namespace}.{REPORT_TABLE}"

    def write_report(totals: DataFrame, _: int) -> None:
        replace_table(totals, table)
        copy_table(totals.sparkSession, table, f"{namespace}.{COPY_TABLE}")

    return start_foreach_batch(
        aggregate_daily_loads(lines),
        write_report,
        table,
        checkpoint,
        interval,
        output_mode="complete",
    )
