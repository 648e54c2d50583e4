"""Streaming job for new and restated hospital reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.hospitals.outlook import compute_current_trends
from martwright.plans.hospitals.panel import latest_reports, open_panel_table
from martwright.sources.keyed import KeyedTable
from martwright.streaming.feeds import start_foreach_batch

TRENDS_TABLE = "hospital_trends"


def maintain_trends(
    reports: DataFrame, namespace: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the cleaned panel table and each country's trend line in ``hospital_trends``.

    A restatement replaces or retracts an earlier count, which running sums cannot undo, so the trends for the
    countries in each batch are refitted from the panel.
    """
    table = f"{namespace}.{TRENDS_TABLE}"

    def refit_trends(batch_df: DataFrame, _: int) -> None:
        panel_table = open_panel_table(batch_df, namespace)
        affected_keys = panel_table.merge(batch_df, latest_reports)
        trends_df = compute_current_trends(panel_table.read(affected_keys))
        KeyedTable.open(table, trends_df, panel_table.keys).replace(
            affected_keys, trends_df
        )

    return start_foreach_batch(reports, refit_trends, table, checkpoint, interval)
