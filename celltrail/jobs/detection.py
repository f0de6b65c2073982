"""Jobs that detect the cells used by calls and write them to hourly partitions.

Hours are independent of each other, so every job selects a set of hours, processes them in one
Spark job and overwrites exactly those partitions.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.folders import Folder, generate_unique_name
from celltrail.functions.calls import date_hour
from celltrail.functions.times import hour_start
from celltrail.jobs.hours import (
    SAMPLE_DATE,
    SAMPLE_HOUR,
    read_events_for_hours,
    in_hours,
    read_legs_for_hours,
)
from celltrail.jobs.ingest import ingest_calls, ingest_events
from celltrail.jobs.loads import calls_table, load_calls, register_events
from celltrail.operators.rows import union_by_name
from celltrail.plans.detection import (
    Variant,
    extract_call_legs,
    cells_in_windows,
    detect_cells,
    detect_cells_by_number,
    detect_leg_cells,
    collect_edges_per_leg,
    build_windows,
)
from celltrail.schemas import CALL_PARTITION, CALLS, DETECTED_CELLS, EVENTS
from celltrail.scratch import materialise, workspace
from celltrail.session import run_concurrently
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable
from celltrail.sources.feeds import Inputs, read_calls, read_events, read_feed
from celltrail.sources.readers import TableSource

logger = logging.getLogger(__name__)


def detection_table(
    spark: SparkSession, settings: Settings, name: str
) -> PartitionedTable:
    """Return a table of detected cells. Each has its own folder, so none overwrites another."""
    return PartitionedTable(
        settings.open_warehouse(spark), name, DETECTED_CELLS, ["date_hour"]
    )


def replace_hours(
    table: PartitionedTable,
    cells: DataFrame,
    labels: Collection[str] | None,
    commit_id: str,
) -> None:
    """Overwrite the given hours (all if None) with `cells`, clearing those with no new rows."""
    partitions = None if labels is None else [(label,) for label in labels]
    table.replace_and_record(cells, commit_id, partitions)


def pending_refresh_markers(table: PartitionedTable) -> Folder:
    """Return the marker folder for `hours` computed from the raw feeds since the last refresh."""
    return table.warehouse.folder / f"_unrefreshed/{table.name}"


def _write_raw_detections(
    table: PartitionedTable,
    cells: DataFrame,
    labels: Collection[str] | None,
    commit_id: str,
) -> None:
    """Mark hours so the next refresh reapplies late events and corrections, then overwrite them."""
    hours = None if labels is None else sorted(labels)
    pending_refresh_markers(table).add_note(generate_unique_name(), {"hours": hours})
    replace_hours(table, cells, labels, commit_id)


def _needs_detection(table: PartitionedTable, commit_id: str) -> bool:
    if table.has(commit_id):
        logger.info(
            "%s: skipping %s, which is already stored", table.sql_name, commit_id
        )
        return False
    return True


def _known_hours(
    settings: Settings,
    table: PartitionedTable,
    first_day: str | None = None,
    last_day: str | None = None,
) -> dict[str, str]:
    """Map hour labels to days, for hours with legs or with existing rows that may need clearing."""
    predicate = F.col("part_hour").isNotNull() & (
        F.col("part_date") >= (first_day or "")
    )
    if last_day is not None:
        predicate &= F.col("part_date") <= last_day
    call_partitions = read_feed(
        table.spark, settings.inputs, CALLS, predicate, CALL_PARTITION
    ).distinct()
    days = {label: label.rpartition("-")[0] for (label,) in table.partitions()}
    days.update(call_partitions.select(date_hour(), "part_date").collect())
    return {
        label: day
        for label, day in days.items()
        if (first_day or day) <= day <= (last_day or day)
    }


def _detect_hours(
    spark: SparkSession, settings: Settings, labels: Collection[str], variant: Variant
) -> DataFrame:
    legs = read_legs_for_hours(spark, settings.inputs, labels)
    events = read_events_for_hours(spark, settings.inputs, labels)
    return detect_leg_cells(legs, events, variant, settings.tolerance)


def detect_hour(
    spark: SparkSession, settings: Settings, variant: Variant = Variant.TIGHTEST
) -> PartitionedTable:
    """Run detection for the configured hour and overwrite the entire result table."""
    if settings.date is None or settings.hour is None:
        raise ValueError("the hourly job needs the settings date and hour")
    label = f"{settings.date}-{settings.hour}"
    cells = _detect_hours(spark, settings, [label], variant)
    table = detection_table(spark, settings, settings.result_table(variant))
    pending_refresh_markers(table).add_note(generate_unique_name(), {"hours": [label]})
    table.replace_and_record(cells, f"hourly-{label}")
    return table


def detect_all(
    spark: SparkSession,
    settings: Settings,
    variant: Variant = Variant.TIGHTEST,
    run_id: str = "all",
) -> PartitionedTable:
    """Run detection for every hour in the feeds and overwrite the entire result table."""
    calls = read_calls(spark, settings.inputs)
    events = read_events(spark, settings.inputs)
    table = detection_table(spark, settings, settings.result_table(variant))
    _write_raw_detections(
        table, detect_cells(calls, events, variant, settings.tolerance), None, run_id
    )
    return table


def detect_days(
    spark: SparkSession,
    settings: Settings,
    first_day: str | None = None,
    last_day: str | None = None,
    variant: Variant = Variant.TIGHTEST,
    run_id: str = "daily",
    days_per_scan: int = 31,
) -> PartitionedTable:
    """Run detection for a date range with one commit per day, leaving other days unchanged.

    Days already committed under `run_id` are skipped, so an interrupted run can resume. Pass a new
    `run_id` to reprocess them. The feeds are scanned once per batch of `days_per_scan` days.
    """
    table = detection_table(spark, settings, settings.result_table(variant))
    labels_by_day = defaultdict(set)
    for label, day in _known_hours(settings, table, first_day, last_day).items():
        labels_by_day[day].add(label)

    pending_days = [
        day
        for day in sorted(labels_by_day)
        if _needs_detection(table, f"{run_id}-{day}")
    ]
    for start in range(0, len(pending_days), days_per_scan):
        batch = {
            day: labels_by_day[day]
            for day in pending_days[start : start + days_per_scan]
        }
        cells = _detect_hours(spark, settings, set().union(*batch.values()), variant)
        with workspace(spark):
            if len(batch) > 1:
                # Sort by hour so that reading one day can skip the data of other days.
                cells = materialise(cells.sortWithinPartitions("date_hour"))
            for day, labels in batch.items():
                _write_raw_detections(
                    table, cells.filter(in_hours(labels)), labels, f"{run_id}-{day}"
                )
    return table


def _epoch_to_date(seconds: float, days_later: int = 0) -> str | None:
    if math.isinf(seconds):
        return None
    return str(date(1970, 1, 1) + timedelta(days=days_later, seconds=seconds))


def backfill(
    spark: SparkSession,
    settings: Settings,
    first_hour: str | None = None,
    last_hour: str | None = None,
    variant: Variant = Variant.PAIRS,
    run_id: str = "backfill",
) -> PartitionedTable:
    """Backfill a range of hours (all by default) in one run, leaving other hours unchanged.

    Bounds are inclusive labels such as 2023-10-01-5, compared chronologically: 9 comes before 10.
    """
    if first_hour is None and last_hour is None:
        return detect_all(spark, settings, variant, run_id)
    first_ts = -math.inf if first_hour is None else hour_start(first_hour)
    last_ts = math.inf if last_hour is None else hour_start(last_hour)

    def in_range(label: str) -> bool:
        try:
            return first_ts <= hour_start(label) <= last_ts
        except ValueError:
            return False

    table = detection_table(spark, settings, settings.result_table(variant))
    # Include the previous day, since its hour 24 is hour 0 of the first day.
    known_hours = _known_hours(
        settings,
        table,
        _epoch_to_date(first_ts, days_later=-1),
        _epoch_to_date(last_ts),
    )
    labels = list(filter(in_range, known_hours))
    _write_raw_detections(
        table, _detect_hours(spark, settings, labels, variant), labels, run_id
    )
    return table


def detect_from_exports(
    spark: SparkSession, settings: Settings, table_name: str = "cell_detect_from_csv"
) -> PartitionedTable:
    """Ingest both CSV exports and detect cells, matching on normalised phone numbers."""
    calls = ingest_calls(spark, settings).read()
    events = ingest_events(spark, settings).read()
    table = detection_table(spark, settings, table_name)
    table.replace_and_record(
        detect_cells_by_number(calls, events, settings.tolerance), "exports"
    )
    return table


def load_and_detect(
    spark: SparkSession, settings: Settings, run_id: str = "flow"
) -> list[PartitionedTable]:
    """Load the legs, register the events and run both variants on those two tables.

    Tables already committed under `run_id` are skipped, so an interrupted run can resume.
    """
    calls = calls_table(spark, settings)
    if _needs_detection(calls, run_id):
        load_calls(spark, settings, run_id=run_id)
    sources = {
        CALLS.name: TableSource(calls.sql_name),
        EVENTS.name: TableSource(register_events(spark, settings).sql_name),
    }
    tables = {
        variant: detection_table(spark, settings, settings.result_table(variant))
        for variant in Variant
    }
    pending_variants = [
        variant for variant, table in tables.items() if _needs_detection(table, run_id)
    ]
    legs = extract_call_legs(read_calls(spark, sources))
    events = read_events(spark, sources)

    def write_variant(leg_edges: DataFrame, variant: Variant) -> None:
        _write_raw_detections(
            tables[variant],
            cells_in_windows(build_windows(leg_edges, variant), events),
            None,
            run_id,
        )

    if pending_variants:
        with workspace(spark):
            leg_edges = materialise(
                collect_edges_per_leg(legs, events, settings.tolerance)
            )
            run_concurrently(
                spark,
                *(
                    partial(write_variant, leg_edges, variant)
                    for variant in pending_variants
                ),
            )
    return list(tables.values())


def hourly_summary(table: PartitionedTable) -> DataFrame:
    """Count the rows, distinct calls and distinct cells per hour of a detection table."""
    return (
        table.read()
        .groupBy(F.lit(table.name).alias("table_name"), "date_hour")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("call_id").alias("calls"),
            F.count_distinct("eci").alias("cells"),
        )
    )


def cell_detect_hour_tightest(
    spark: SparkSession,
    inputs: Inputs,
    date: str = SAMPLE_DATE,
    hour: int = SAMPLE_HOUR,
) -> DataFrame:
    """Return the cells each call used within its tightest bearer window, for one hour.

    A trial run of `detect_hour`, which writes them to `cell_detect_01`.
    """
    settings = Settings.trial(spark, inputs, date=date, hour=hour)
    return detect_hour(spark, settings, Variant.TIGHTEST).read()


def cell_detect_hour_pairs(
    spark: SparkSession,
    inputs: Inputs,
    date: str = SAMPLE_DATE,
    hour: int = SAMPLE_HOUR,
) -> DataFrame:
    """Return the cells each call used between every pair of its bearer edges, for one hour.

    A trial run of `detect_hour`, which writes them to `cell_detect_02`.
    """
    settings = Settings.trial(spark, inputs, date=date, hour=hour)
    return detect_hour(spark, settings, Variant.PAIRS).read()


def cell_detect_daily_runs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the detection table after running the daily job for every day in the feeds.

    A trial run of `detect_days`.
    """
    return detect_days(spark, Settings.trial(spark, inputs)).read()


def cell_detect_backfill_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the all-pairs detection table after backfilling all hours in one run.

    A trial run of `backfill`.
    """
    return backfill(spark, Settings.trial(spark, inputs)).read()


def cell_detect_from_csv(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cells detected from the two raw CSV exports, whose phone number formats differ.

    A trial run of `detect_from_exports`.
    """
    return detect_from_exports(spark, Settings.trial(spark, inputs)).read()


def load_and_detect_both_variants(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return hourly row, call and cell counts for both detection tables as an end-to-end check.

    A trial run of `load_and_detect`.
    """
    return union_by_name(
        *map(hourly_summary, load_and_detect(spark, Settings.trial(spark, inputs)))
    )
