"""Jobs that load the raw feeds into registered tables without modifying or merging rows."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltrail.functions.calls import partition_path, subscriber
from celltrail.jobs.quarantine import validate_calls, validate_events
from celltrail.operators.rows import union_by_name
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
from celltrail.session import run_concurrently
from celltrail.settings import Settings
from celltrail.sinks.tables import BucketedTable, ExternalTable, PartitionedTable, Table
from celltrail.sources.feeds import (
    Inputs,
    count_rows_by_batch,
    read_calls,
    read_events,
    read_feed,
    resolve_source,
)
from celltrail.sources.readers import ParquetSource

logger = logging.getLogger(__name__)

#: Commit ID of a table's initial load.
BASE_COMMIT = "base"

#: Default number of subscriber buckets.
NUM_BUCKETS = 4

EVENTS_BY_HOUR = "ebs_by_hour"

_CALLS_WITH_METADATA_SCHEMA = StructType(
    build_schema(
        commit_id=TEXT, commit_seqno=LONG, record_key=TEXT, partition_path=TEXT
    ).fields
    + CALLS.schema.fields
)


def pending_deliveries(table: Table, df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield the commit ID and rows of each batch not yet committed to `table`, in order.

    Logs a warning if a committed batch's row count has changed, as its new rows are not loaded.
    """
    for batch_no, row_count in count_rows_by_batch(df).items():
        commit = f"batch-{batch_no}"
        size_marker = f"batch-{batch_no}-of-{row_count}-rows"
        if not table.has(commit):
            table.mark_done(size_marker)
            yield commit, df.filter(F.col("batch_no") == batch_no)
        elif not table.has(size_marker):
            message = "%s: delivery %d has changed to %d rows; send new rows under a new batch_no"
            logger.warning(message, table.sql_name, batch_no, row_count)


def calls_table(
    spark: SparkSession, settings: Settings, table_name: str = CALLS.name
) -> PartitionedTable:
    """Return the call-leg table, partitioned by date and hour."""
    warehouse = settings.open_warehouse(spark)
    return PartitionedTable(warehouse, table_name, CALLS.schema, CALL_PARTITION)


def load_calls(
    spark: SparkSession,
    settings: Settings,
    table_name: str = CALLS.name,
    run_id: str = "load",
) -> PartitionedTable:
    """Overwrite the call-leg table from its feed, preserving duplicate rows and keys."""
    calls = read_calls(spark, settings.inputs)
    table = calls_table(spark, settings, table_name)
    table.replace_and_record(validate_calls(table, calls, run_id), run_id)
    return table


def register_events(
    spark: SparkSession, settings: Settings, table_name: str = EVENTS.name
) -> ExternalTable:
    """Validate the event files and register them as an external table."""
    source = resolve_source(settings.inputs, EVENTS)
    if not isinstance(source, ParquetSource):
        raise ValueError(f"{EVENTS.name} must come from Parquet files to be registered")
    events = read_events(spark, settings.inputs)
    return ExternalTable(
        settings.open_warehouse(spark), table_name, events.schema, source.path
    )


def events_table(
    spark: SparkSession, settings: Settings, table_name: str = EVENTS_BY_HOUR
) -> PartitionedTable:
    """Return the event table, partitioned by hour. Late events carry their `batch_no`."""
    warehouse = settings.open_warehouse(spark)
    return PartitionedTable(warehouse, table_name, LATE_EVENTS.schema, ["date_hour"])


def load_events(
    spark: SparkSession, settings: Settings, table_name: str = EVENTS_BY_HOUR
) -> PartitionedTable:
    """Run the initial load of the hourly event table, unless it is already committed."""
    table = events_table(spark, settings, table_name)
    if not table.has(BASE_COMMIT):
        events = read_events(spark, settings.inputs).withColumn(
            "batch_no", F.lit(None).cast(LONG)
        )
        table.replace(validate_events(table, events, BASE_COMMIT))
        table.mark_done(BASE_COMMIT)
    return table


def append_events(
    spark: SparkSession, settings: Settings, table_name: str = EVENTS_BY_HOUR
) -> PartitionedTable:
    """Load the events by hour, then append each late batch once. Existing files are unchanged."""
    table = load_events(spark, settings, table_name)
    for commit, batch in pending_deliveries(
        table, read_feed(spark, settings.inputs, LATE_EVENTS)
    ):
        table.append(validate_events(table, batch, commit), commit)
    return table


def with_commit_metadata(calls: DataFrame, commit: str) -> DataFrame:
    """Add metadata columns that trace each leg to its commit. None depends on wall-clock time."""
    return calls.select(
        F.lit(commit).alias("commit_id"),
        # Assigned in read order, before any shuffle, so IDs are stable across task retries.
        F.monotonically_increasing_id().alias("commit_seqno"),
        F.col("call_id").cast("string").alias("record_key"),
        partition_path(),
        *CALLS.columns,
    )


def append_call_history(
    spark: SparkSession, settings: Settings, table_name: str = "sip_invite_history"
) -> PartitionedTable:
    """Append every version of every leg, with its commit ID, record key and partition path."""
    warehouse = settings.open_warehouse(spark)
    table = PartitionedTable(
        warehouse, table_name, _CALLS_WITH_METADATA_SCHEMA, CALL_PARTITION
    )

    def prepare_batch(calls: DataFrame, commit: str) -> DataFrame:
        return with_commit_metadata(
            validate_calls(table, calls.select(*CALLS.columns), commit), commit
        )

    if not table.has(BASE_COMMIT):
        table.replace(prepare_batch(read_calls(spark, settings.inputs), BASE_COMMIT))
        table.mark_done(BASE_COMMIT)
    for commit, batch in pending_deliveries(
        table, read_feed(spark, settings.inputs, CALL_UPDATES)
    ):
        table.append(prepare_batch(batch, commit), commit)
    return table


def subscriber_bucketed_tables(
    spark: SparkSession, settings: Settings, groups: int
) -> tuple[BucketedTable, BucketedTable]:
    """Return the event and call-leg tables, bucketed identically by subscriber."""
    warehouse = settings.open_warehouse(spark)

    def build_table(
        feed_name: str, schema: StructType, bucket_key: str
    ) -> BucketedTable:
        return BucketedTable(
            warehouse, f"{feed_name}_in_{groups}_groups", schema, bucket_key, groups
        )

    return (
        build_table(EVENTS.name, EVENTS.schema, "msisdn"),
        build_table(CALLS.name, extend(CALLS.schema, subscriber=TEXT), "subscriber"),
    )


def group_by_subscriber(
    spark: SparkSession, settings: Settings, groups: int = NUM_BUCKETS
) -> tuple[BucketedTable, BucketedTable]:
    """Write events and legs bucketed identically by subscriber, and return both tables.

    Joins and aggregations on the subscriber then need no shuffle. They run one task per bucket, so
    increase `groups` as the data grows.
    """
    events, calls = subscriber_bucketed_tables(spark, settings, groups)
    run_concurrently(
        spark,
        lambda: events.replace(read_events(spark, settings.inputs)),
        lambda: calls.replace(
            read_calls(spark, settings.inputs).select("*", subscriber())
        ),
    )
    return events, calls


def count_subscriber_rows(events: BucketedTable, calls: BucketedTable) -> DataFrame:
    """Return each subscriber's bucket number and row counts in both tables."""
    counts = union_by_name(
        events.count_keys().toDF("subscriber", "group_no", "event_rows"),
        calls.count_keys().toDF("subscriber", "group_no", "leg_rows"),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("event_rows", "leg_rows")
    )
    return counts.groupBy("subscriber", "group_no").agg(*totals)


def load_call_legs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the call legs into a table partitioned by date and hour, and read them back.

    Runs `load_calls` with trial settings.
    """
    return load_calls(spark, Settings.trial(spark, inputs)).read()


def register_bearer_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Register the bearer events as an external table and read it by name, as SQL users would.

    Runs `register_events` with trial settings.
    """
    return register_events(spark, Settings.trial(spark, inputs)).read()


def append_late_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the hourly event table after appending each late batch once.

    Runs `append_events` with trial settings.
    """
    return append_events(spark, Settings.trial(spark, inputs)).read()


def call_leg_audit_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every version of every leg with its commit metadata columns.

    Runs `append_call_history` with trial settings.
    """
    return append_call_history(spark, Settings.trial(spark, inputs)).read()


def store_by_subscriber(
    spark: SparkSession, inputs: Inputs, groups: int = NUM_BUCKETS
) -> DataFrame:
    """Bucket both feeds for repeated joins and return each subscriber's bucket and row counts.

    Runs `group_by_subscriber` with trial settings.
    """
    return count_subscriber_rows(
        *group_by_subscriber(spark, Settings.trial(spark, inputs), groups)
    )
