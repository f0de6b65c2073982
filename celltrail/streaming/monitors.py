"""Streaming jobs that maintain running metrics on cells, subscribers and dropped calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.calls import is_answered, is_dropped
from celltrail.functions.events import is_activation, is_deactivation, has_cell_and_time
from celltrail.functions.phones import is_non_empty
from celltrail.functions.times import QUARTER_HOUR, floor_to
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.schemas import CALLS, EVENTS, LONG, TEXT, build_schema
from celltrail.scratch import materialise
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable
from celltrail.sources.feeds import Inputs
from celltrail.streaming.filing import (
    NUM_SHARDS,
    partition_for_time,
    shard_column_name,
    shard_for_key,
)
from celltrail.streaming.runner import open_stream, run_stream

_CELL_VISITS_SCHEMA = build_schema(
    eci=LONG,
    window_start=LONG,
    msisdn=TEXT,
    event_rows=LONG,
    activations=LONG,
    hour_start=LONG,
)
_CELL_LOAD_SCHEMA = build_schema(
    eci=LONG,
    window_start=LONG,
    event_rows=LONG,
    activations=LONG,
    subscribers=LONG,
    hour_start=LONG,
)


def _upsert_streaming_aggregate(
    settings: Settings, table_name: str, aggregate: DataFrame, key: str, shards: int
) -> PartitionedTable:
    """Upsert a streaming aggregate with one row per `key` into a sharded table.

    Each micro-batch rewrites only the shards that contain its keys.
    """
    sharded_stream = aggregate.select("*", shard_for_key(key, shards))
    warehouse = settings.open_warehouse(sharded_stream.sparkSession)
    table = PartitionedTable(
        warehouse, table_name, sharded_stream.schema, [shard_column_name(shards)]
    )

    def write_batch(updates: DataFrame, commit: str) -> None:
        # Evaluate the whole batch even if it is already committed, otherwise the state store
        # is not updated.
        updates = materialise(updates)
        partitions = table.partitions_of(updates)
        unchanged_rows = table.read(partitions).join(updates, key, "left_anti")
        table.rewrite(union_by_name(unchanged_rows, updates), partitions, commit)

    run_stream(sharded_stream, table, settings, write_batch)
    return table


def follow_cell_load(
    spark: SparkSession, settings: Settings, table_name: str = "cell_load"
) -> PartitionedTable:
    """Maintain event, activation and distinct subscriber counts per cell and 15-minute window.

    Exact distinct counts need the subscribers seen so far, which `<table>_visits` stores by hour.
    """
    warehouse = settings.open_warehouse(spark)
    table = PartitionedTable(warehouse, table_name, _CELL_LOAD_SCHEMA, ["hour_start"])
    visits_table = PartitionedTable(
        warehouse, f"{table_name}_visits", _CELL_VISITS_SCHEMA, ["hour_start"]
    )
    group_keys = ("eci", "window_start", "hour_start")

    def write_batch(batch: DataFrame, commit: str) -> None:
        counts_by_subscriber = batch.groupBy(*group_keys, "msisdn").agg(
            F.count("*").alias("event_rows"),
            F.count_if(is_activation()).alias("activations"),
        )
        partitions = visits_table.append(counts_by_subscriber, commit)
        cell_load = (
            visits_table.read(partitions)
            .groupBy(*group_keys)
            .agg(
                F.sum("event_rows").alias("event_rows"),
                F.sum("activations").alias("activations"),
                F.count_distinct("msisdn").alias("subscribers"),
            )
        )
        table.replace(cell_load, partitions)

    events = open_stream(spark, settings, EVENTS).filter(has_cell_and_time())
    windowed_events = events.select(
        "eci",
        "event_id",
        F.nullif("msisdn", F.lit("")).alias("msisdn"),
        floor_to(F.col("event_time"), QUARTER_HOUR).alias("window_start"),
        partition_for_time("event_time").alias("hour_start"),
    )
    run_stream(windowed_events, table, settings, write_batch)
    return table


def get_latest_cells(events: DataFrame) -> DataFrame:
    """Return each subscriber's latest cell and bearer state, from batch or streaming input."""
    event_time = F.col("event_time")
    latest = F.max(F.struct(event_time, "eci"))
    last_activation = F.max(F.when(is_activation(), event_time))
    last_deactivation = F.max(F.when(is_deactivation(), event_time))
    return (
        filter_not_null(events.filter(is_non_empty("msisdn")), "eci", "event_time")
        .groupBy("msisdn")
        .agg(
            latest.event_time.alias("last_seen"),
            latest.eci.alias("eci"),
            F.count("*").alias("event_rows"),
            F.coalesce(
                last_activation > last_deactivation, last_activation.isNotNull()
            ).alias("bearer_open"),
        )
    )


def follow_last_cells(
    spark: SparkSession,
    settings: Settings,
    table_name: str = "subscriber_last_cell",
    shards: int = NUM_SHARDS,
) -> PartitionedTable:
    """Maintain one row per subscriber with their last known cell and bearer state."""
    latest_cells = get_latest_cells(open_stream(spark, settings, EVENTS))
    return _upsert_streaming_aggregate(
        settings, table_name, latest_cells, "msisdn", shards
    )


def compute_windowed_drop_rates(
    calls: DataFrame,
    slide_seconds: int = 300,
    slides_per_window: int = 3,
    min_legs: int = 20,
    alert_percent: int = 20,
) -> DataFrame:
    """Compute the drop rate of answered legs per sliding window, from batch or streaming input."""
    latest_start = floor_to(F.col("end_call_ts"), slide_seconds)
    window_starts = F.array(
        *(latest_start - offset * slide_seconds for offset in range(slides_per_window))
    )
    answered = F.col("answered_legs")
    dropped = F.col("dropped_legs")
    return (
        calls.filter(is_answered() & (F.col("end_call_ts") > 0))
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("answered_legs"),
            F.count_if(is_dropped()).alias("dropped_legs"),
        )
        .withColumn("drop_rate", dropped / answered)
        .withColumn(
            "alert",
            (answered >= min_legs) & (dropped * 100 >= answered * alert_percent),
        )
    )


def follow_drop_alerts(
    spark: SparkSession, settings: Settings, table_name: str = "drop_alerts"
) -> PartitionedTable:
    """Maintain the network's drop rate per 15-minute sliding window, flagging spikes."""
    drop_rates = compute_windowed_drop_rates(open_stream(spark, settings, CALLS))
    # One shard is enough: a year has about 100,000 windows, regardless of traffic volume.
    return _upsert_streaming_aggregate(
        settings, table_name, drop_rates, "window_start", shards=1
    )


def stream_cell_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return event, activation and distinct subscriber counts per cell and 15-minute window.

    Runs `follow_cell_load` with trial settings.
    """
    return (
        follow_cell_load(spark, Settings.trial(spark, inputs)).read().drop("hour_start")
    )


def stream_subscriber_last_cell(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each subscriber's last known cell and whether they have an open bearer.

    Runs `follow_last_cells` with trial settings.
    """
    table = follow_last_cells(spark, Settings.trial(spark, inputs))
    return table.read().drop(*table.partition_by)


def stream_drop_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the network's drop rate per 15-minute sliding window, flagging spikes.

    Runs `follow_drop_alerts` with trial settings.
    """
    table = follow_drop_alerts(spark, Settings.trial(spark, inputs))
    return table.read().drop(*table.partition_by)
