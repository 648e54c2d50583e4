"""Helpers for reading landing files as streams and processing their micro-batches with batch jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.session import STREAMING_SETTINGS, added_settings, configure_session
from martwright.sources.schemas import LANDING_SCHEMAS
from martwright.sources.tables import table_exists


def read_landing_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the landing table's declared schema."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    table: str,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` per batch. The last batch is replayed after a crash.

    ``table`` is the handler's target table and must stay in sync with the checkpoint. If it is missing after the
    first batch, as happens with a non-persistent catalog, the query fails rather than resuming with an empty table.

    With an ``interval`` such as '5 minutes' the query keeps running; otherwise it stops once it has caught up.

    Spark runs each stream in its own session, which caches table locations separately and, for stateful
    streams, has no adaptive query execution to split skewed joins. Each batch is therefore passed through a
    global temporary view to the session that defined the stream.
    """
    spark = configure_session(stream_df.sparkSession)
    view_name = f"batch_{uuid.uuid4().hex}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not table_exists(spark, table):
            raise RuntimeError(
                f"The checkpoint {checkpoint} has earlier batches, but {table} is missing."
            )
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            handler(
                spark.table(
                    f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                ),
                batch_id,
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with added_settings(spark, STREAMING_SETTINGS):
        return writer.foreachBatch(process_batch).start()
