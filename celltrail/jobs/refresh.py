"""Incrementally refresh a detection table with late events and corrected legs.

Only hours affected by new batches are recomputed, along with refreshed hours that another job has
since overwritten from the raw feeds. Recomputation uses every batch received so far, so a later
refresh never reverts an earlier one.
"""

import logging
from collections.abc import Collection, Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.calls import date_hour
from celltrail.jobs.detection import (
    detect_all,
    detection_table,
    replace_hours,
    pending_refresh_markers,
)
from celltrail.jobs.hours import (
    read_events_for_hours,
    in_hours,
    collect_hour_labels,
    read_legs_for_hours,
)
from celltrail.operators.rows import filter_not_null, greatest_per_key, union_by_name
from celltrail.plans.detection import Variant, extract_call_legs, detect_leg_cells
from celltrail.schemas import (
    CALL_PARTITION,
    CALL_UPDATES,
    CALLS,
    LATE_EVENTS,
    TEXT,
    build_schema,
)
from celltrail.scratch import materialise
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable
from celltrail.sources.feeds import Inputs, count_rows_by_batch, read_feed

logger = logging.getLogger(__name__)


class ChangeSources(StrEnum):
    """The change feeds that a refresh applies. Always use the same value for a given table."""

    LATE_EVENTS = "late-events"
    CORRECTIONS = "corrections"
    BOTH = "both"


class _PendingDeliveries(NamedTuple):
    """The batches of a feed that are new or have changed size since they were applied."""

    numbers: list[int]
    #: The subset of `numbers` that has already been partially applied.
    grown: list[int]
    commits: list[str]


def _find_pending_deliveries(
    table: PartitionedTable, df: DataFrame, prefix: str
) -> _PendingDeliveries:
    pending = _PendingDeliveries([], [], [])
    for batch_no, row_count in count_rows_by_batch(df).items():
        commit = f"{prefix}-{batch_no}"
        size_marker = f"{prefix}-{batch_no}-of-{row_count}-rows"
        if not table.has(size_marker):
            pending.numbers.append(batch_no)
            pending.commits.extend([commit, size_marker])
            if table.has(commit):
                logger.warning(
                    "%s: %s has changed to %d rows", table.sql_name, commit, row_count
                )
                pending.grown.append(batch_no)
    return pending


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return greatest_per_key(updates, ["call_id"], ["ts", "batch_no"])


def _filter_by_call_ids(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df.select("call_id"), "call_id", "left_semi")


def _corrected_hours(
    inputs: Inputs, updates: DataFrame, pending: _PendingDeliveries
) -> set[str]:
    """Return the old and new hours of the calls changed by pending corrections."""
    batch_no = F.col("batch_no")
    is_new = batch_no.isin(pending.numbers)
    versions = materialise(_filter_by_call_ids(updates, updates.filter(is_new)))
    # When IDs increase over time, this range filter skips most of the history.
    in_range = F.col("call_id").between(
        *versions.agg(F.min("call_id"), F.max("call_id")).first()
    )
    base_calls = read_feed(
        updates.sparkSession, inputs, CALLS, in_range, ("call_id", *CALL_PARTITION)
    )
    partly_applied = versions.filter(batch_no.isin(pending.grown))
    before = union_by_name(
        base_calls, _get_latest_updates(versions.filter(~is_new)), partly_applied
    )
    after = _get_latest_updates(versions).filter(is_new)
    return collect_hour_labels(
        union_by_name(_filter_by_call_ids(before, after), after).select(date_hour())
    )


def _corrected_legs(
    legs: DataFrame, updates: DataFrame, hours: Collection[str]
) -> DataFrame:
    """Apply all corrections to the legs in `hours`, deduplicating only calls updated in them."""
    candidates = extract_call_legs(updates).filter(in_hours(hours))
    corrected = extract_call_legs(
        _get_latest_updates(_filter_by_call_ids(updates, candidates))
    ).filter(in_hours(hours))
    return union_by_name(legs.join(updates, "call_id", "left_anti"), corrected)


def get_rerun_hours(
    table: PartitionedTable, commits: Sequence[str] | None = None
) -> set[str]:
    """Return the hours whose refresh was started under `commits` (default: any commit)."""
    partitions = None if commits is None else [(commit,) for commit in commits]
    return collect_hour_labels(
        table.side_table("reruns", build_schema(date_hour=TEXT)).read(partitions)
    )


def _overwritten_hours(table: PartitionedTable, markers: Sequence[str]) -> set[str]:
    """Return the refreshed hours that were later overwritten by detection on the raw feeds."""
    refreshed = get_rerun_hours(table) if markers else set()
    overwritten = set()
    for marker in markers:
        hours = pending_refresh_markers(table).read_note(marker)["hours"]
        overwritten |= refreshed if hours is None else refreshed.intersection(hours)
    return overwritten


def _write_refreshed_hours(
    table: PartitionedTable, cells: DataFrame, hours: set[str], commits: Sequence[str]
) -> None:
    """Log `hours` as reruns, then overwrite them in a single write under the first commit ID."""
    first_commit, *other_commits = commits
    hour_col = F.explode(F.lit(sorted(hours)).cast("array<string>")).alias("date_hour")
    table.log("reruns", first_commit, table.spark.range(1).select(hour_col))
    replace_hours(table, cells, hours, first_commit)
    for commit in other_commits:
        table.mark_done(commit)


def refresh_hours(
    spark: SparkSession,
    settings: Settings,
    changes: ChangeSources = ChangeSources.BOTH,
    variant: Variant = Variant.TIGHTEST,
    run_id: str = "refresh",
) -> PartitionedTable:
    """Rerun detection for the hours affected by new late events or new corrections.

    The latest correction of a `call_id` replaces all its legs, across partitions. Refreshed hours
    are logged in `<table>_reruns`, including those left empty. A batch that has grown since
    `run_id` applied it is reprocessed with a warning.
    """
    table = detection_table(spark, settings, settings.result_table(variant))
    markers = pending_refresh_markers(table).note_names()
    hours = _overwritten_hours(table, markers)
    commits = []
    late_events = None
    updates = None
    if changes in (ChangeSources.LATE_EVENTS, ChangeSources.BOTH):
        late_events = read_feed(spark, settings.inputs, LATE_EVENTS)
        if (
            pending := _find_pending_deliveries(table, late_events, f"{run_id}-late")
        ).numbers:
            hours |= collect_hour_labels(
                late_events.filter(F.col("batch_no").isin(pending.numbers))
            )
            commits += pending.commits
    if changes in (ChangeSources.CORRECTIONS, ChangeSources.BOTH):
        raw_updates = read_feed(spark, settings.inputs, CALL_UPDATES)
        updates = filter_not_null(raw_updates, "call_id")
        if (
            pending := _find_pending_deliveries(
                table, raw_updates, f"{run_id}-corrections"
            )
        ).numbers:
            hours |= _corrected_hours(settings.inputs, updates, pending)
            commits += pending.commits

    if hours or commits:
        commits += (f"{run_id}-after-{marker}" for marker in markers)
        # An interrupted attempt may have written a leg to an hour it no longer belongs to.
        hours |= get_rerun_hours(table, commits)
        events = read_events_for_hours(spark, settings.inputs, hours)
        if late_events is not None:
            events = union_by_name(events, late_events.filter(in_hours(hours)))
        legs = read_legs_for_hours(spark, settings.inputs, hours)
        if updates is not None:
            legs = _corrected_legs(legs, updates, hours)
        _write_refreshed_hours(
            table,
            detect_leg_cells(legs, events, variant, settings.tolerance),
            hours,
            commits,
        )
    for marker in markers:
        pending_refresh_markers(table).move_note(
            marker, pending_refresh_markers(table) / "done", marker
        )
    return table


def _detect_and_refresh(
    spark: SparkSession, inputs: Inputs, changes: ChangeSources
) -> PartitionedTable:
    settings = Settings.trial(spark, inputs)
    detect_all(spark, settings)
    return refresh_hours(spark, settings, changes)


def cell_detect_late_rerun(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the detection table after applying late events; `rerun` flags the refreshed hours.

    Runs `detect_all` and then `refresh_hours` with trial settings.
    """
    table = _detect_and_refresh(spark, inputs, ChangeSources.LATE_EVENTS)
    return table.read().withColumn("rerun", in_hours(get_rerun_hours(table)))


def cell_detect_after_corrections(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the detection table after applying leg corrections, including moves between hours.

    Runs `detect_all` and then `refresh_hours` with trial settings.
    """
    return _detect_and_refresh(spark, inputs, ChangeSources.CORRECTIONS).read()


def cell_detect_refreshed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the detection table after applying both late events and leg corrections.

    Runs `detect_all` and then `refresh_hours` with trial settings.
    """
    return _detect_and_refresh(spark, inputs, ChangeSources.BOTH).read()
