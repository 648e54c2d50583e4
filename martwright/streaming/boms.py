"""Streaming jobs for BOM line versions and status changes.

Rows may arrive arbitrarily late, so no watermark is used. The latest versions and line states are stored in
tables and updated with the same merges as the incremental load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.joins import join_dimension
from martwright.plans.boms.lines import LINE_KEY, is_active, is_stock_item
from martwright.plans.boms.loads import (
    LATEST_LINES_TABLE,
    merge_line_versions,
    merge_status_changes,
)
from martwright.plans.boms.value import line_value
from martwright.plans.materials.prices import get_material_prices
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.plans.texts import get_material_texts
from martwright.sources.keyed import KeyedTable
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize
from martwright.sources.tables import append_batch
from martwright.streaming.feeds import start_foreach_batch

LINE_COUNTS_TABLE = "bom_line_counts"
PRICED_LINES_TABLE = "bom_priced_lines"


def maintain_latest_lines(
    lines: DataFrame, namespace: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest stock-item version of each line into ``bom_latest_lines``."""
    table = f"{namespace}.{LATEST_LINES_TABLE}"
    return start_foreach_batch(
        lines,
        lambda batch_df, _: merge_line_versions(batch_df, namespace),
        table,
        checkpoint,
        interval,
    )


def maintain_line_counts(
    status: DataFrame, namespace: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the counts of active and deleted lines per BOM alternative in ``bom_line_counts``."""
    table = f"{namespace}.{LINE_COUNTS_TABLE}"

    def update_line_counts(batch_df: DataFrame, _: int) -> None:
        state_table, affected_keys = merge_status_changes(batch_df, namespace)
        counts_df = (
            state_table.read(affected_keys)
            .groupBy("stlnr", "stlal")
            .agg(
                F.count_if(is_active()).alias("live_lines"),
                F.count_if(~is_active()).alias("deleted_lines"),
            )
        )
        KeyedTable.open(table, counts_df, state_table.keys).replace(
            affected_keys, counts_df
        )

    return start_foreach_batch(status, update_line_counts, table, checkpoint, interval)


def emit_priced_lines(
    lines: DataFrame,
    landing: Landing,
    namespace: str,
    checkpoint: str,
    interval: str | None = None,
    rules: MartRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append deduplicated stock-item versions to ``bom_priced_lines``, enriched with material text and list price.

    Texts and prices are read from ``landing`` when the query starts. Duplicates may arrive at any time, so
    every version seen stays in Spark's state store, partitioned by all selected columns.
    """
    table = f"{namespace}.{PRICED_LINES_TABLE}"
    texts_df = (
        get_material_texts(landing, rules)
        .groupBy("idnrk")
        .agg(F.min("material_text").alias("material_text"))
    )
    materials_df = materialize(
        texts_df.join(get_material_prices(landing, rules), "idnrk", "full")
    )
    deduplicated_df = (
        lines.filter(is_stock_item())
        .select(*LINE_KEY, "stpoz", "idnrk", "menge")
        .dropDuplicates()
    )

    def append_priced_lines(batch_df: DataFrame, batch_id: int) -> None:
        priced_df = join_dimension(materialize(batch_df), materials_df, "idnrk").select(
            *batch_df.columns,
            "material_text",
            "list_price",
            line_value().alias("line_value"),
        )
        append_batch(priced_df, table, batch_id)

    return start_foreach_batch(
        deduplicated_df, append_priced_lines, table, checkpoint, interval
    )
