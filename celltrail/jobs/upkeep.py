"""Table maintenance jobs: retention, compaction and catalog recovery."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.folders import generate_unique_name
from celltrail.functions.calls import partition_path
from celltrail.functions.times import hour_start_col
from celltrail.jobs.loads import (
    EVENTS_BY_HOUR,
    append_events,
    events_table,
    load_calls,
    load_events,
)
from celltrail.operators.rows import union_by_name
from celltrail.schemas import CALLS, EVENTS, LONG, TEXT, build_schema
from celltrail.scratch import materialise, workspace
from celltrail.session import session_options
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable, Table, list_tables, open_table
from celltrail.sources.feeds import Inputs

logger = logging.getLogger(__name__)

#: Retention cutoff for trial runs: hours before 2023-10-01 12:00 UTC expire.
SAMPLE_RETENTION_CUTOFF = 1_696_161_600

_SUMMARY_SCHEMA = build_schema(
    date_hour=TEXT, eci=LONG, event_rows=LONG, subscribers=LONG
)


def summary_table(events: PartitionedTable) -> PartitionedTable:
    """Return the table of aggregates for an event table's expired hours."""
    return PartitionedTable(
        events.warehouse, f"{events.name}_summary", _SUMMARY_SCHEMA, ["date_hour"]
    )


def _summarise_events(events: DataFrame) -> DataFrame:
    subscriber_count = F.count_distinct(F.nullif("msisdn", F.lit("")))
    return (
        events.groupBy("date_hour", "eci")
        .agg(F.count("*"), subscriber_count)
        .toDF(*_SUMMARY_SCHEMA.names)
    )


def _get_partition_stats(table: PartitionedTable, file_bytes: int) -> DataFrame:
    """Return row, file and byte counts per hour. `hour_start` is null for unparseable labels."""
    unpadded_label = F.regexp_replace("date_hour", r"-0([0-9])\z", "-$1")
    return materialise(
        table.files()
        .groupBy("date_hour", hour_start_col(unpadded_label).alias("hour_start"))
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("files"),
            F.count_if(F.col("bytes") < file_bytes / 2).alias("small_files"),
            F.sum("bytes").alias("bytes"),
            F.bit_xor(F.xxhash64("path")).alias("fingerprint"),
        )
    )


def _derive_commit_id(step: str, stats: DataFrame) -> str:
    """Derive a commit ID from file fingerprints, stable across restarts while files are unchanged."""
    return f"{step}-{stats.agg(F.bit_xor('fingerprint')).first()[0]}"


def _expire(table: PartitionedTable, stats: DataFrame) -> None:
    if partitions := table.partitions_of(stats):
        commit = _derive_commit_id("expire", stats)
        events = table.read(partitions)
        summary_table(table).append(_summarise_events(events), commit)
        table.rewrite(events.limit(0), partitions, commit)


def _compact(table: PartitionedTable, stats: DataFrame, file_bytes: int) -> None:
    if partitions := table.partitions_of(stats):
        n_rows, n_bytes = stats.agg(F.sum("rows"), F.sum("bytes")).first()
        # Rows are larger in a shuffle than in storage. Each write task gets several files' worth.
        size_options = {
            "spark.sql.files.maxRecordsPerFile": str(
                max(1, file_bytes * n_rows // n_bytes)
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * file_bytes),
        }
        with session_options(table.spark, size_options):
            table.rewrite(
                table.read(partitions), partitions, _derive_commit_id("compact", stats)
            )


def maintain_events(
    spark: SparkSession,
    settings: Settings,
    cutoff: int,
    table_name: str = EVENTS_BY_HOUR,
    file_bytes: int = 2**27,
) -> PartitionedTable:
    """Roll up hours before `cutoff` into `<table>_summary` and compact small files in the rest.

    Expiry is based on the hour label, and unparseable labels never expire. Late events for an
    expired hour become separate summary rows. `<table>_upkeep` logs each hour's stats before and
    after the run.
    """
    table = events_table(spark, settings, table_name)
    is_expired = F.coalesce(F.col("hour_start") < cutoff, F.lit(False))
    # Each write task leaves one small file, which should not trigger another compaction.
    needs_compaction = F.col("small_files") > 1 + F.col("bytes") / file_bytes
    with workspace(spark):
        stats_before = _get_partition_stats(table, file_bytes)
        run_id = _derive_commit_id(f"until-{cutoff}", stats_before)
        table.log("upkeep", f"{run_id}-before", stats_before)
        _expire(table, stats_before.filter(is_expired))
        _compact(table, stats_before.filter(needs_compaction & ~is_expired), file_bytes)
        table.log("upkeep", f"{run_id}-after", _get_partition_stats(table, file_bytes))
    return table


def restore_tables(spark: SparkSession, settings: Settings) -> list[Table]:
    """Register every table and its partitions using only the files in the warehouse.

    Updates a stale catalog without modifying data files. Logs a warning for each directory that
    does not contain a complete table.
    """
    warehouse = settings.open_warehouse(spark)
    table_names = [
        name
        for name in list_tables(warehouse)
        if not warehouse.folder.exists(f"{name}/_temporary")
    ]
    for name in sorted({*warehouse.folder.names_in("")} - {*table_names}):
        logger.warning("%s holds no complete table", (warehouse.folder / name).path)
    return [open_table(warehouse, name) for name in table_names]


def maintain_event_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count events and subscribers per hour and cell in the summary and raw tiers.

    Runs `append_events` and `maintain_events` with trial settings first.
    """
    settings = Settings.trial(spark, inputs)
    append_events(spark, settings)
    table = maintain_events(spark, settings, SAMPLE_RETENTION_CUTOFF)
    tiers = {
        "summary": summary_table(table).read(),
        "raw": _summarise_events(table.read()),
    }
    combined = union_by_name(
        *(df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items())
    )
    return combined.select("date_hour", "eci", "tier", "event_rows", "subscribers")


def restore_catalog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Restore both feed tables into a new database and summarise their partitions.

    Runs `load_calls`, `load_events` and `restore_tables` with trial settings.
    """
    settings = Settings.trial(spark, inputs)
    load_calls(spark, settings)
    load_events(spark, settings, EVENTS.name)
    restored = restore_tables(spark, replace(settings, database=generate_unique_name()))
    tables = {table.name: table for table in restored}

    def summarise_partitions(
        table_name: str, path_col: Column, time_col: str
    ) -> DataFrame:
        grouped = tables[table_name].read().groupBy(F.lit(table_name), path_col)
        return grouped.agg(F.count("*"), F.min(time_col), F.max(time_col))

    return (
        summarise_partitions(CALLS.name, partition_path(), "start_ts")
        .union(summarise_partitions(EVENTS.name, F.col("date_hour"), "event_time"))
        .toDF("table_name", "partition_path", "stored_rows", "first_time", "last_time")
    )
