"""A streaming job that groups each subscriber's events into activity sessions.

Sessions have no maximum length and a late event may merge two existing ones, so no session is ever
final. They are partitioned by the hour in which they end, and a micro-batch rewrites only the
partitions whose sessions could merge with one of its events.
"""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.phones import is_non_empty
from celltrail.functions.times import HOUR, floor_div
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import union_by_name
from celltrail.schemas import EVENTS, LONG, TEXT, build_schema
from celltrail.settings import Settings
from celltrail.sinks.tables import Partition, PartitionedTable
from celltrail.sources.feeds import Inputs
from celltrail.streaming.filing import partition_for_time
from celltrail.streaming.runner import open_stream, run_stream

_SESSION_CELLS_SCHEMA = build_schema(
    msisdn=TEXT,
    first_time=LONG,
    last_time=LONG,
    eci=LONG,
    event_rows=LONG,
    last_hour=LONG,
)
_SESSIONS_SCHEMA = build_schema(
    msisdn=TEXT,
    first_time=LONG,
    last_time=LONG,
    event_rows=LONG,
    cells=LONG,
    last_hour=LONG,
)


def merge_sessions(intervals: DataFrame, max_silence: int) -> DataFrame:
    """Merge intervals at most `max_silence` seconds apart, returning a row per session and cell.

    Intervals that start in the same `max_silence`-second bucket always share a session, so only
    buckets are sorted. A subscriber has few buckets regardless of their event volume.
    """
    bucket_keys = ["period", "msisdn"]
    intervals = intervals.withColumn(
        "period", floor_div(F.col("first_time"), max_silence)
    )
    subscriber_window = Window.partitionBy("msisdn").orderBy("period")
    gap = F.col("since") - F.max("until").over(
        subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = gap.isNull() | (gap > max_silence)
    sessions = (
        intervals.groupBy(*bucket_keys)
        .agg(F.min("first_time").alias("since"), F.max("last_time").alias("until"))
        .withColumn("first_time", F.when(is_session_start, F.col("since")))
        .withColumn("first_time", F.max("first_time").over(subscriber_window))
        .withColumn(
            "last_time", F.max("until").over(Window.partitionBy("first_time", "msisdn"))
        )
    )
    counts_by_cell = intervals.groupBy(*bucket_keys, "eci").agg(
        F.sum("event_rows").alias("event_rows")
    )
    return (
        lookup_join(counts_by_cell, sessions, bucket_keys, "inner")
        .groupBy("msisdn", "first_time", "last_time", "eci")
        .agg(F.sum("event_rows").alias("event_rows"))
    )


def _add_partition_column(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("last_hour", partition_for_time("last_time"))


def _get_affected_partitions(
    table: PartitionedTable, batch: DataFrame, max_silence: int
) -> set[Partition]:
    """Return the batch's partitions, plus those whose sessions could merge with its events."""
    partitions = set(table.partitions_of(batch))
    batch_hours = sorted(hour for (hour,) in partitions)
    if not batch_hours:
        return partitions
    margin = HOUR + max_silence
    candidates = table.read().filter(F.col("last_hour") >= batch_hours[0] - margin)
    for hour, earliest_start in (
        candidates.groupBy("last_hour").agg(F.min("first_time")).collect()
    ):
        if bisect_left(batch_hours, earliest_start - margin) < bisect_left(
            batch_hours, hour + margin
        ):
            partitions.add((hour,))
    return partitions


def follow_activity_sessions(
    spark: SparkSession,
    settings: Settings,
    table_name: str = "activity_sessions",
    max_silence: int = 300,
) -> PartitionedTable:
    """Maintain each subscriber's sessions, which end after `max_silence` seconds of inactivity.

    `<table>_cells` holds a row per session and cell, so that distinct cell counts stay exact when
    sessions merge.
    """
    if max_silence < 1:
        raise ValueError(f"max_silence must be at least one second, got {max_silence}")
    warehouse = settings.open_warehouse(spark)
    table = PartitionedTable(warehouse, table_name, _SESSIONS_SCHEMA, ["last_hour"])
    cells_table = PartitionedTable(
        warehouse, f"{table_name}_cells", _SESSION_CELLS_SCHEMA, ["last_hour"]
    )

    def write_batch(batch: DataFrame, commit: str) -> None:
        partitions = _get_affected_partitions(cells_table, batch, max_silence)
        merged = merge_sessions(
            union_by_name(batch, cells_table.read(partitions)), max_silence
        )
        rewritten_partitions = cells_table.rewrite(
            _add_partition_column(merged), partitions, commit
        )
        sessions = (
            cells_table.read(rewritten_partitions)
            .groupBy("msisdn", "first_time", "last_time", "last_hour")
            .agg(F.sum("event_rows").alias("event_rows"), F.count("eci").alias("cells"))
        )
        table.replace(sessions, rewritten_partitions)

    events = open_stream(spark, settings, EVENTS)
    intervals = events.filter(
        is_non_empty("msisdn") & (F.col("event_time") > 0)
    ).select(
        "msisdn",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        "eci",
        F.lit(1).cast(LONG).alias("event_rows"),
    )
    run_stream(_add_partition_column(intervals), table, settings, write_batch)
    return table


def stream_activity_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each subscriber's sessions, separated by more than five minutes of inactivity.

    Runs `follow_activity_sessions` with trial settings.
    """
    return (
        follow_activity_sessions(spark, Settings.trial(spark, inputs))
        .read()
        .drop("last_hour")
    )
