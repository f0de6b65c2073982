"""Streaming jobs that load, deduplicate and upsert the feeds."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.jobs.loads import BASE_COMMIT, calls_table
from celltrail.jobs.quarantine import validate_calls
from celltrail.jobs.upserts import with_initial_version
from celltrail.operators.merge import ConflictPolicy, upsert
from celltrail.operators.rows import greatest_per_key, union_by_name, find_new_rows
from celltrail.schemas import (
    CALL_PARTITION,
    CALL_UPDATES,
    CALLS,
    EVENTS,
    LATE_EVENTS,
    LONG,
    TEXT,
    extend,
    build_schema,
)
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable
from celltrail.sources.feeds import Inputs, read_calls
from celltrail.streaming.filing import (
    NUM_SHARDS,
    filed_under,
    shard_column_name,
    shard_for_key,
)
from celltrail.streaming.runner import open_stream, run_stream


def follow_calls(
    spark: SparkSession, settings: Settings, table_name: str = "sip_invite_live"
) -> PartitionedTable:
    """Append arriving call legs to a table partitioned by date and hour, each row exactly once."""
    table = calls_table(spark, settings, table_name)

    def write_batch(batch: DataFrame, commit: str) -> None:
        table.append(validate_calls(table, batch, commit), commit)

    run_stream(open_stream(spark, settings, CALLS), table, settings, write_batch)
    return table


def follow_distinct_events(
    spark: SparkSession, settings: Settings, table_name: str = "ebs_distinct"
) -> PartitionedTable:
    """Merge the live and late event feeds into a deduplicated table.

    Duplicates share an hour label and timestamp, so each batch is compared only with the
    partitions that it touches.
    """
    schema = extend(EVENTS.schema, filed_under=TEXT)
    table = PartitionedTable(
        settings.open_warehouse(spark), table_name, schema, ["filed_under"]
    )

    def write_batch(batch: DataFrame, commit: str) -> None:
        partition_column = filed_under("event_time")
        partitions = table.partitions_of(batch.select(partition_column))
        table.append(
            find_new_rows(batch, table.read(partitions)).select("*", partition_column),
            commit,
        )

    events = union_by_name(
        *(open_stream(spark, settings, feed) for feed in (EVENTS, LATE_EVENTS))
    )
    run_stream(events.select(*EVENTS.columns), table, settings, write_batch)
    return table


def follow_call_corrections(
    spark: SparkSession,
    settings: Settings,
    table_name: str = "sip_invite_current",
    shards: int = NUM_SHARDS,
) -> PartitionedTable:
    """Upsert the latest row per `call_id`, moving it when a correction changes its partition.

    `<table>_index` maps each call to the hourly partitions it has appeared in, and is hashed by id
    into `shards` partitions. A batch reads its calls' shards, then only the hours listed for them.
    """
    warehouse = settings.open_warehouse(spark)
    table = PartitionedTable(warehouse, table_name, CALL_UPDATES.schema, CALL_PARTITION)

    def build_index_entries(calls: DataFrame) -> DataFrame:
        return calls.select(
            "call_id", *CALL_PARTITION, shard_for_key("call_id", shards)
        )

    index_schema = build_schema(
        call_id=LONG,
        part_date=TEXT,
        part_hour=LONG,
        **{shard_column_name(shards): LONG},
    )
    index = PartitionedTable(
        warehouse, f"{table_name}_index", index_schema, [shard_column_name(shards)]
    )
    # Use all remaining columns as tie-breakers, so the result does not depend on arrival order.
    version_columns = [
        "ts",
        "batch_no",
        *(name for name in CALLS.columns if name != "call_id"),
    ]
    if not table.has(BASE_COMMIT):
        calls = validate_calls(
            table, with_initial_version(read_calls(spark, settings.inputs)), BASE_COMMIT
        )
        table.replace(greatest_per_key(calls, ["call_id"], version_columns))
        table.mark_done(BASE_COMMIT)
    if not index.has(BASE_COMMIT):
        index.replace(build_index_entries(table.read()))
        index.mark_done(BASE_COMMIT)

    def write_batch(batch: DataFrame, commit: str) -> None:
        batch = validate_calls(table, batch, commit)
        index_entries = index.read(
            index.append(build_index_entries(batch).distinct(), commit)
        )
        partitions = table.partitions_of(
            index_entries.join(batch, "call_id", "left_semi")
        )
        existing_rows = table.read(partitions)
        merged = upsert(
            existing_rows, batch, ["call_id"], version_columns, ConflictPolicy.NEWEST
        )
        table.rewrite(merged, partitions, commit)

    run_stream(open_stream(spark, settings, CALL_UPDATES), table, settings, write_batch)
    return table


def stream_load_call_legs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the partitioned call-leg table after an exactly-once streaming load.

    Runs `follow_calls` with trial settings.
    """
    return follow_calls(spark, Settings.trial(spark, inputs)).read()


def stream_dedupe_bearer_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the deduplicated events from the live and late feeds.

    Runs `follow_distinct_events` with trial settings.
    """
    table = follow_distinct_events(spark, Settings.trial(spark, inputs))
    return table.read().select(*EVENTS.columns)


def stream_upsert_call_legs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest row per `call_id` once the stream of corrections has been consumed.

    Runs `follow_call_corrections` with trial settings.
    """
    return follow_call_corrections(spark, Settings.trial(spark, inputs)).read()
