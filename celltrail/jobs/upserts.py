"""Jobs that upsert batches of users and call legs into keyed tables, one commit per batch."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.calls import partition_path
from celltrail.jobs.loads import BASE_COMMIT, pending_deliveries
from celltrail.jobs.quarantine import validate_calls
from celltrail.operators.merge import ConflictPolicy, upsert
from celltrail.operators.rows import greatest_per_key, union_by_name
from celltrail.schemas import (
    CALL_PARTITION,
    CALL_UPDATES,
    CALLS,
    LONG,
    TEXT,
    USER_UPDATES,
    USERS,
    SchemaError,
    conform_to_schema,
    extend,
    build_schema,
)
from celltrail.scratch import materialise
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable, SnapshotTable
from celltrail.sources.feeds import Inputs, read_calls, read_feed

#: Record key of a stored leg. The same `call_id` in a different hour is a separate record.
CALL_RECORD_KEY = ("call_id", *CALL_PARTITION)

_VERSIONED_CALLS_SCHEMA = extend(CALLS.schema, ts=LONG)
_COMMIT_STATS_SCHEMA = build_schema(
    batch_no=LONG,
    partition_path=TEXT,
    rows_received=LONG,
    num_inserts=LONG,
    num_updates=LONG,
    rows_after=LONG,
)


@contextmanager
def _require_user_keys(rows: DataFrame, commit: str) -> Iterator[DataFrame]:
    """Yield `rows` with a check that fails the write on a null `user_id`, without an extra scan."""
    message = f"user batch {commit} has rows without a user_id"
    checked_key = F.coalesce("user_id", F.raise_error(F.lit(message)))
    try:
        yield conform_to_schema(rows, USERS.schema, f"user batch {commit}").withColumn(
            "user_id", checked_key
        )
    except SparkRuntimeException as error:
        if message in str(error):
            raise SchemaError(message) from None
        raise


def merge_user_batch(
    table: SnapshotTable,
    batch: DataFrame,
    commit: str,
    policy: ConflictPolicy = ConflictPolicy.INCOMING,
) -> None:
    """Upsert one batch of user rows, read from files or built with `createDataFrame`."""
    with _require_user_keys(batch, commit) as users:
        merged = upsert(
            table.read(), users, ["user_id"], ["ts"], policy, measure_batch=True
        )
        table.rewrite(merged, commit)


def merge_users(
    spark: SparkSession,
    settings: Settings,
    policy: ConflictPolicy = ConflictPolicy.INCOMING,
    table_name: str = "users",
) -> SnapshotTable:
    """Initialise the user table from the profiles if needed, then upsert each pending batch."""
    table = SnapshotTable(settings.open_warehouse(spark), table_name, USERS.schema)
    if not table.has(BASE_COMMIT):
        with _require_user_keys(
            read_feed(spark, settings.inputs, USERS), BASE_COMMIT
        ) as profiles:
            table.rewrite(greatest_per_key(profiles, ["user_id"], ["ts"]), BASE_COMMIT)
    for commit, batch in pending_deliveries(
        table, read_feed(spark, settings.inputs, USER_UPDATES)
    ):
        merge_user_batch(table, batch, commit, policy)
    return table


def with_initial_version(calls: DataFrame) -> DataFrame:
    """Add null `ts` and `batch_no` columns so that initial legs sort before any correction."""
    return calls.withColumns(
        {name: F.lit(None).cast(LONG) for name in ("ts", "batch_no")}
    )


def _compute_commit_stats(merged: DataFrame) -> DataFrame:
    """Compute per-partition write stats from the tracking columns added by `merge_call_batch`."""
    stats = merged.groupBy(partition_path()).agg(
        F.max("batch_no").alias("batch_no"),
        F.sum("versions").alias("rows_received"),
        (F.count("versions") - F.count("was_stored")).alias("num_inserts"),
        F.count("was_stored").alias("num_updates"),
        F.count("*").alias("rows_after"),
    )
    return stats.select(*_COMMIT_STATS_SCHEMA.fieldNames())


def merge_call_batch(table: PartitionedTable, batch: DataFrame, commit: str) -> None:
    """Upsert one batch of legs, reading and rewriting only the affected partitions."""
    batch = validate_calls(
        table,
        conform_to_schema(batch, CALL_UPDATES.schema, f"call batch {commit}"),
        commit,
    )
    latest = materialise(
        greatest_per_key(batch, CALL_RECORD_KEY, ["ts"], count_as="versions")
    )
    partitions = table.partitions_of(latest)
    existing = table.read(partitions)
    join_keys = list(CALL_RECORD_KEY)

    matched_keys = (
        existing.join(latest, join_keys, "left_semi").select(*join_keys).distinct()
    )
    upserts = latest.join(
        matched_keys.withColumn("was_stored", F.lit(True)), join_keys, "left"
    )
    table.rewrite(
        union_by_name(upserts, existing.join(latest, join_keys, "left_anti")),
        partitions,
        commit,
    )


def merge_calls(
    spark: SparkSession, settings: Settings, table_name: str = "sip_invite_merged"
) -> PartitionedTable:
    """Initialise the merged leg table if needed, then upsert each pending batch of corrections."""
    table = PartitionedTable(
        settings.open_warehouse(spark),
        table_name,
        _VERSIONED_CALLS_SCHEMA,
        CALL_PARTITION,
        _compute_commit_stats,
    )
    if not table.has(BASE_COMMIT):
        calls = with_initial_version(read_calls(spark, settings.inputs))
        table.replace(validate_calls(table, calls, BASE_COMMIT))
        table.mark_done(BASE_COMMIT)
    for commit, batch in pending_deliveries(
        table, read_feed(spark, settings.inputs, CALL_UPDATES)
    ):
        merge_call_batch(table, batch, commit)
    return table


def commit_history(table: PartitionedTable) -> DataFrame:
    """Return the audit rows of `merge_calls`, each with its partition's previous batch number."""
    window = Window.partitionBy("partition_path").orderBy("batch_no")
    audit = table.side_table("audit", _COMMIT_STATS_SCHEMA).read().drop("commit_id")
    return audit.withColumn("previous_batch_no", F.lag("batch_no").over(window))


def upsert_users(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the user table after all batches, with incoming rows replacing existing ones.

    Runs `merge_users` with trial settings.
    """
    return merge_users(
        spark, Settings.trial(spark, inputs), ConflictPolicy.INCOMING
    ).read()


def upsert_users_newest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the user table after all batches, with stale rows never overwriting newer ones.

    Runs `merge_users` with trial settings.
    """
    return merge_users(
        spark, Settings.trial(spark, inputs), ConflictPolicy.NEWEST
    ).read()


def upsert_call_legs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the call-leg table after all corrections, rewriting only the affected hours.

    Runs `merge_calls` with trial settings.
    """
    return merge_calls(spark, Settings.trial(spark, inputs)).read()


def call_leg_write_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return insert, update and resulting row counts per correction batch and partition.

    Runs `merge_calls` with trial settings.
    """
    return commit_history(merge_calls(spark, Settings.trial(spark, inputs)))
