"""Helpers for writing a stream to a table with one commit per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltrail.schemas import Feed
from celltrail.scratch import workspace
from celltrail.settings import Settings
from celltrail.sinks.tables import Table
from celltrail.sources.feeds import stream_feed


def open_stream(spark: SparkSession, settings: Settings, feed: Feed) -> DataFrame:
    """Read a feed as a stream, using the configured number of files per micro-batch."""
    return stream_feed(spark, settings.inputs, feed, settings.files_per_batch)


def run_stream(
    stream: DataFrame,
    table: Table,
    settings: Settings,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `write_batch(batch, commit)` for every micro-batch of `stream`, until the query stops.

    The checkpoint is stored in the warehouse alongside `table`, so the two stay in sync. An
    interrupted batch is replayed with the same rows and commit name.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(table.spark):
            write_batch(batch, f"stream-{batch_id}")

    if settings.trigger_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{settings.trigger_seconds} seconds"}
    query = (
        stream.writeStream.outputMode("update")
        .queryName(table.sql_name)
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation",
            (table.warehouse.folder / f"_streams/{table.name}").path,
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
