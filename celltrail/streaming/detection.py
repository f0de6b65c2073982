"""Streaming jobs that match call legs with bearer events as both arrive.

A late event can narrow a window, or assign a cell to a call that was emitted without one. A
stream-stream join cannot retract such rows. Incoming rows are therefore appended to a table
partitioned by hour, and only the subscribers and hours in each micro-batch are recomputed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.events import is_activation
from celltrail.functions.phones import is_non_empty
from celltrail.jobs.detection import detection_table
from celltrail.jobs.hours import EVENT_COLUMNS
from celltrail.operators.joins import band_join
from celltrail.operators.rows import (
    filter_not_null,
    is_heavily_duplicated,
    repeat_rows,
    union_by_name,
)
from celltrail.plans.detection import (
    LEG_KEYS,
    SAME_HOUR_KEYS,
    TOLERANCE,
    Variant,
    extract_call_legs,
    detect_leg_cells,
    subscriber_events,
)
from celltrail.schemas import CALLS, EVENTS, LONG, TEXT, build_schema
from celltrail.scratch import materialise
from celltrail.settings import Settings
from celltrail.sinks.tables import Partition, PartitionedTable
from celltrail.sources.feeds import Inputs
from celltrail.streaming.filing import filed_under, is_hour_label
from celltrail.streaming.runner import open_stream, run_stream

_START_CELLS_SCHEMA = build_schema(
    call_id=LONG,
    start_ts=LONG,
    subscriber=TEXT,
    date_hour=TEXT,
    activate_time=LONG,
    eci=LONG,
    filed_under=TEXT,
)


def _get_affected_partitions(
    target_table: PartitionedTable, hours: set[Partition], arrivals: DataFrame
) -> list[Partition]:
    """Return the partitions of `target_table` affected by the `arrivals` in `hours`.

    A well-formed hour label is its own partition value, so only the remaining rows are scanned.
    """
    fallback_hours = [hour for (hour,) in hours if not is_hour_label(hour)]
    fallback_rows = arrivals.filter(F.col("filed_under").isin(fallback_hours))
    labelled_partitions = [(hour,) for (hour,) in hours if is_hour_label(hour)]
    return labelled_partitions + target_table.partitions_of(
        filter_not_null(fallback_rows, *target_table.partition_by)
    )


def _run_hourly_match_stream(
    spark: SparkSession,
    settings: Settings,
    events: DataFrame,
    target_table: PartitionedTable,
    subscriber_column: str,
    match_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Incrementally maintain `match_fn(legs, events)` over all input in the hourly `target_table`.

    `subscriber_column` names the column of `target_table` that identifies the subscriber.
    """

    def with_join_key(df: DataFrame, subscriber: Column | str) -> DataFrame:
        return df.withColumn("key", F.xxhash64(subscriber, "date_hour"))

    legs = extract_call_legs(open_stream(spark, settings, CALLS))
    labelled_events = events.filter(is_non_empty("date_hour")).select(*EVENT_COLUMNS)
    combined_stream = union_by_name(
        legs.select("*", filed_under("start_ts"), F.lit(True).alias("is_leg")),
        labelled_events.select(
            "*", filed_under("event_time"), F.lit(False).alias("is_leg")
        ),
    )
    arrivals_table = PartitionedTable(
        target_table.warehouse,
        f"{target_table.name}_arrivals",
        combined_stream.schema,
        ["filed_under"],
    )

    def write_batch(batch: DataFrame, commit: str) -> None:
        is_leg = F.col("is_leg")
        subscriber = F.coalesce("subscriber", "msisdn")
        existing_hours = set(arrivals_table.partitions())
        batch_hours = set(arrivals_table.append(batch, commit))
        # New partitions contain only this batch's rows, so they need no filtering by key. When a
        # batch is replayed after a restart, all of its partitions already exist.
        updates = batch.filter(
            F.col("filed_under").isin(
                [hour for (hour,) in batch_hours & existing_hours]
            )
        )
        affected_keys = materialise(
            with_join_key(updates, subscriber).select("key").distinct()
        )
        rows = arrivals_table.read(batch_hours - existing_hours)
        if batch_hours & existing_hours:
            existing_rows = with_join_key(
                arrivals_table.read(batch_hours & existing_hours), subscriber
            )
            rows = union_by_name(
                rows, existing_rows.join(affected_keys, "key", "left_semi")
            )
        matched = match_fn(
            rows.filter(is_leg).select(*LEG_KEYS),
            rows.filter(~is_leg).select(*EVENT_COLUMNS),
        )
        partitions = _get_affected_partitions(target_table, batch_hours, rows)
        unchanged_rows = with_join_key(
            target_table.read(partitions), subscriber_column
        ).join(affected_keys, "key", "left_anti")
        target_table.rewrite(
            union_by_name(unchanged_rows.drop("key"), matched), partitions, commit
        )

    run_stream(combined_stream, target_table, settings, write_batch)


def follow_detection(
    spark: SparkSession,
    settings: Settings,
    variant: Variant = Variant.TIGHTEST,
    table_name: str = "cell_detect_live",
) -> PartitionedTable:
    """Keep a detection table up to date as call legs and bearer events arrive."""
    table = detection_table(spark, settings, table_name)

    def detect_cells(legs: DataFrame, events: DataFrame) -> DataFrame:
        has_many_duplicates = is_heavily_duplicated(events)
        return detect_leg_cells(
            legs, events, variant, settings.tolerance, count_copies=has_many_duplicates
        )

    _run_hourly_match_stream(
        spark,
        settings,
        open_stream(spark, settings, EVENTS),
        table,
        "msisdn",
        detect_cells,
    )
    return table


def match_start_cells(
    legs: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Left join each leg to the bearer activations within `tolerance` seconds of its start.

    Duplicate activations are collapsed to counts before the join and expanded afterwards, since
    Spark cannot split a skewed partition on the right side of a left join.
    """
    activations = (
        subscriber_events(events.filter(is_activation()))
        .groupBy(*SAME_HOUR_KEYS, F.col("event_time").alias("activate_time"), "eci")
        .count()
    )
    starts = legs.select("call_id", "start_ts", *SAME_HOUR_KEYS)
    matched = band_join(
        starts,
        activations,
        SAME_HOUR_KEYS,
        "start_ts",
        "activate_time",
        tolerance,
        "left",
    )
    return repeat_rows(matched.fillna(1, ["count"]), "count")


def follow_call_starts(
    spark: SparkSession, settings: Settings, table_name: str = "call_start_cells"
) -> PartitionedTable:
    """Maintain a table of each call's start cell, null where no bearer activation matches."""
    warehouse = settings.open_warehouse(spark)
    table = PartitionedTable(
        warehouse, table_name, _START_CELLS_SCHEMA, ["filed_under"]
    )

    def detect_start_cells(legs: DataFrame, events: DataFrame) -> DataFrame:
        return match_start_cells(legs, events, settings.tolerance).select(
            "*", filed_under("start_ts")
        )

    activations = open_stream(spark, settings, EVENTS).filter(is_activation())
    _run_hourly_match_stream(
        spark, settings, activations, table, "subscriber", detect_start_cells
    )
    return table


def stream_cell_detect(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cells of all calls, detected incrementally as legs and events arrive.

    Runs `follow_detection` with trial settings.
    """
    return follow_detection(spark, Settings.trial(spark, inputs)).read()


def stream_call_start_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each streamed call's start cell, or null if no bearer activation matches.

    Runs `follow_call_starts` with trial settings.
    """
    return (
        follow_call_starts(spark, Settings.trial(spark, inputs))
        .read()
        .drop("filed_under")
    )
