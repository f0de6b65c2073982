"""Cell detection: identify the radio cells that served each call.

A handset activates a bearer when a call starts and deactivates it when the call ends. Matching
these two edges to a call leg, within a tolerance for clock drift, gives the leg's bearer window.
Each of the subscriber's events within that window identifies a cell that served the call.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from celltrail.functions.calls import date_hour, subscriber
from celltrail.functions.events import is_activation, is_bearer_boundary
from celltrail.functions.phones import normalise_phone
from celltrail.operators.joins import band_join, interval_join
from celltrail.operators.rows import repeat_rows, union_by_name
from celltrail.schemas import DETECTED_CELLS
from celltrail.sources.feeds import Inputs, read_calls, read_events

#: Maximum difference in seconds between a bearer edge and the start or end of its call.
TOLERANCE = 3

#: Join keys for matching legs to events, either within the same hourly partition or across
#: partitions.
SAME_HOUR_KEYS = ("subscriber", "date_hour")
ANY_HOUR_KEYS = ("subscriber",)

CALL_KEYS = ("call_id", "start_ts", "end_call_ts")
LEG_KEYS = (*CALL_KEYS, *SAME_HOUR_KEYS)


class Variant(StrEnum):
    """Strategy for building windows when a leg matches multiple activations or deactivations."""

    #: One window per distinct leg: from its latest activation to its earliest deactivation.
    TIGHTEST = "tightest"
    #: One window per combination of leg row, activation and deactivation.
    PAIRS = "pairs"


def extract_call_legs(calls: DataFrame) -> DataFrame:
    """Select the leg key columns from each call row, preserving duplicates."""
    return calls.select(*CALL_KEYS, subscriber(), date_hour())


def subscriber_events(events: DataFrame) -> DataFrame:
    """Rename `msisdn` to `subscriber` to match the join key of call legs."""
    return events.withColumnRenamed("msisdn", "subscriber")


def explode_leg_endpoints(legs: DataFrame) -> DataFrame:
    """Explode each leg into two rows: `leg_time` is its start if `opens` is true, else its end."""
    return legs.withColumn("opens", F.explode(F.lit([True, False]))).withColumn(
        "leg_time",
        F.when(F.col("opens"), F.col("start_ts")).otherwise(F.col("end_call_ts")),
    )


def extract_bearer_edges(events: DataFrame) -> DataFrame:
    """Return bearer activations (`opens` is true) and deactivations (`opens` is false)."""
    return (
        subscriber_events(events)
        .filter(is_bearer_boundary())
        .withColumn("opens", is_activation())
    )


def match_edges(
    legs: DataFrame,
    edges: DataFrame,
    tolerance: int,
    keys: Sequence[str] = SAME_HOUR_KEYS,
    how: str = "inner",
) -> DataFrame:
    """Join leg starts to activations and leg ends to deactivations, within `tolerance` seconds."""
    return band_join(
        explode_leg_endpoints(legs),
        edges,
        [*keys, "opens"],
        "leg_time",
        "event_time",
        tolerance,
        how,
    )


def distinct_edge_times(
    events: DataFrame, keys: Sequence[str] = SAME_HOUR_KEYS
) -> DataFrame:
    """Return the distinct bearer activation and deactivation times for each subscriber."""
    return extract_bearer_edges(events).select(*keys, "opens", "event_time").distinct()


def find_edge_matches(
    legs: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return each matching edge event with its offset in seconds from the leg's start or end."""
    return match_edges(legs, extract_bearer_edges(events), tolerance).select(
        *CALL_KEYS,
        F.col("subscriber").alias("msisdn"),
        "date_hour",
        "event_id",
        "event_time",
        "eci",
        (F.col("event_time") - F.col("leg_time")).alias("offset_seconds"),
    )


def tightest_windows(
    legs: DataFrame,
    events: DataFrame,
    tolerance: int = TOLERANCE,
    keys: Sequence[str] = SAME_HOUR_KEYS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return each distinct leg with its latest matching activation and earliest deactivation.

    Missing edges are null, and a window may end before it starts. Legs with no matching edges are
    dropped unless `keep_unmatched` is set.
    """
    how = "left" if keep_unmatched else "inner"
    opens = F.col("opens")
    event_time = F.col("event_time")
    return (
        match_edges(legs, distinct_edge_times(events, keys), tolerance, keys, how)
        .groupBy(*legs.columns)
        .agg(
            F.max(F.when(opens, event_time)).alias("activate_time"),
            F.min(F.when(~opens, event_time)).alias("deactivate_time"),
        )
    )


def collect_edges_per_leg(
    legs: DataFrame,
    events: DataFrame,
    tolerance: int = TOLERANCE,
    keys: Sequence[str] = SAME_HOUR_KEYS,
) -> DataFrame:
    """Return each distinct matched leg with its `leg_rows`, `activations` and `deactivations`.

    Edges are pre-aggregated to per-second counts before the join, which bounds the size of both
    arrays. `build_windows` derives the windows of either variant from the result.
    """
    edge_counts = (
        extract_bearer_edges(events).groupBy(*keys, "opens", "event_time").count()
    )

    def collect_edges(condition: Column) -> Column:
        return F.collect_set(F.when(condition, F.struct("event_time", "count")))

    activations = collect_edges(F.col("opens"))
    deactivations = collect_edges(~F.col("opens"))
    leg_rows = F.call_function(
        "div", F.count("*"), F.size(activations) + F.size(deactivations)
    )
    return (
        match_edges(legs, edge_counts, tolerance, keys)
        .groupBy(*legs.columns)
        .agg(leg_rows, activations, deactivations)
        .toDF(*legs.columns, "leg_rows", "activations", "deactivations")
    )


def build_windows(leg_edges: DataFrame, variant: Variant) -> DataFrame:
    """Build the bearer windows for `variant` from the output of `collect_edges_per_leg`."""
    leg_cols = leg_edges.drop("leg_rows", "activations", "deactivations").columns
    if Variant(variant) == Variant.TIGHTEST:
        latest_activation = F.array_max("activations.event_time").alias("activate_time")
        earliest_deactivation = F.array_min("deactivations.event_time").alias(
            "deactivate_time"
        )
        return leg_edges.select(*leg_cols, latest_activation, earliest_deactivation)
    activations = leg_edges.select(
        "*", F.inline("activations").alias("activate_time", "opened")
    )
    pairs = activations.select(
        "*", F.inline("deactivations").alias("deactivate_time", "closed")
    )
    count = (F.col("leg_rows") * F.col("opened") * F.col("closed")).alias("pairs")
    return repeat_rows(
        pairs.select(*leg_cols, "activate_time", "deactivate_time", count), "pairs"
    )


def pair_windows(
    legs: DataFrame,
    events: DataFrame,
    tolerance: int = TOLERANCE,
    keys: Sequence[str] = SAME_HOUR_KEYS,
) -> DataFrame:
    """Return a window for every matching activation/deactivation pair of each row in `legs`."""
    return build_windows(
        collect_edges_per_leg(legs, events, tolerance, keys), Variant.PAIRS
    )


def events_in_windows(
    windows: DataFrame, events: DataFrame, keys: Sequence[str] = SAME_HOUR_KEYS
) -> DataFrame:
    """Join each window to the events within it. Incomplete and reversed windows produce no rows."""
    cols = "activate_time", "deactivate_time", "event_time"
    by_hour = "date_hour" in keys
    return interval_join(
        windows, subscriber_events(events), keys, *cols, short_history=by_hour
    )


def cells_in_windows(
    windows: DataFrame,
    events: DataFrame,
    keys: Sequence[str] = SAME_HOUR_KEYS,
    count_copies: bool | Column = False,
) -> DataFrame:
    """Return the detection rows for the given bearer windows.

    `count_copies` deduplicates events before the join and restores the duplicates afterwards. The
    two extra shuffles pay off for stored tables, where duplicates are co-located and read by a
    single task. Pass a non-null boolean Column to limit this cost to the events that match it.
    """
    if isinstance(count_copies, Column):
        return union_by_name(
            cells_in_windows(windows, events.filter(~count_copies), keys),
            cells_in_windows(
                windows, events.filter(count_copies), keys, count_copies=True
            ),
        )
    if count_copies:
        counts = events.groupBy(
            "event_id", "eci", "msisdn", "event_time", "date_hour"
        ).count()
        cells = repeat_rows(events_in_windows(windows, counts, keys), "count")
    else:
        cells = events_in_windows(windows, events, keys)
    return cells.withColumnRenamed("subscriber", "msisdn").select(
        *DETECTED_CELLS.fieldNames()
    )


def detect_cells(
    calls: DataFrame,
    events: DataFrame,
    variant: Variant = Variant.TIGHTEST,
    tolerance: int = TOLERANCE,
    keys: Sequence[str] = SAME_HOUR_KEYS,
) -> DataFrame:
    """Return one row per call leg, bearer window and event within that window.

    With the default `keys`, legs only match events in the same hourly partition, so processing
    hours together or separately gives the same result. `ANY_HOUR_KEYS` matches across partitions.
    """
    return detect_leg_cells(extract_call_legs(calls), events, variant, tolerance, keys)


def detect_leg_cells(
    legs: DataFrame,
    events: DataFrame,
    variant: Variant = Variant.TIGHTEST,
    tolerance: int = TOLERANCE,
    keys: Sequence[str] = SAME_HOUR_KEYS,
    count_copies: bool | Column = False,
) -> DataFrame:
    """Detect cells as `detect_cells` does, starting from the output of `extract_call_legs`."""
    find_windows = (
        pair_windows if Variant(variant) == Variant.PAIRS else tightest_windows
    )
    legs = legs.select(*CALL_KEYS, *keys)
    if count_copies is not False and find_windows is tightest_windows:
        legs = legs.distinct()
    return cells_in_windows(
        find_windows(legs, events, tolerance, keys), events, keys, count_copies
    )


def detect_cells_by_number(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Run tightest-window detection on normalised phone numbers."""
    legs = extract_call_legs(calls).withColumn(
        "subscriber", normalise_phone("subscriber")
    )
    events = events.withColumn("msisdn", normalise_phone("msisdn"))
    return detect_leg_cells(legs, events, tolerance=tolerance)


def first_detections(
    calls: DataFrame,
    events: DataFrame,
    rows_per_hour: int = 5,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Return the earliest `rows_per_hour` detection rows of each hour, numbered from 1.

    A window's first row is its own activation, so only the earliest windows can contain an hour's
    first rows. The remaining windows are pruned before the join to events.
    """

    def hour_window(*order_by: str) -> WindowSpec:
        return Window.partitionBy("date_hour").orderBy(*map(F.asc_nulls_last, order_by))

    earliest_windows = (
        tightest_windows(extract_call_legs(calls), events, tolerance)
        .filter(F.col("activate_time") <= F.col("deactivate_time"))
        .withColumn("place", F.rank().over(hour_window("activate_time", "call_id")))
        .filter(F.col("place") <= rows_per_hour)
    )
    columns = ("event_time", "call_id", "eci", "msisdn")
    return (
        events_in_windows(earliest_windows, events)
        .withColumnRenamed("subscriber", "msisdn")
        .select(
            "date_hour",
            F.row_number().over(hour_window(*columns)).alias("row_no"),
            *columns,
        )
        .filter(F.col("row_no") <= rows_per_hour)
    )


def bearer_edge_matches(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report every activation near a call's start and every deactivation near its end."""
    legs = extract_call_legs(read_calls(spark, inputs))
    return find_edge_matches(legs, read_events(spark, inputs), tolerance)


def bearer_windows_tightest(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report each leg's tightest bearer window, including incomplete and reversed windows."""
    legs = extract_call_legs(read_calls(spark, inputs))
    return tightest_windows(legs, read_events(spark, inputs), tolerance)


def bearer_windows_pairs(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report all candidate bearer windows for each leg."""
    legs = extract_call_legs(read_calls(spark, inputs))
    return pair_windows(legs, read_events(spark, inputs), tolerance)


def cell_detect_cross_hour(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Detect cells across hourly partitions, to include long calls and mispartitioned rows."""
    calls = read_calls(spark, inputs)
    events = read_events(spark, inputs)
    return detect_cells(calls, events, tolerance=tolerance, keys=ANY_HOUR_KEYS)


def cell_detect_normalised(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Detect cells, including for calls whose phone number format differs between the feeds."""
    return detect_cells_by_number(
        read_calls(spark, inputs), read_events(spark, inputs), tolerance
    )


def preview_detected_cells(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Preview a run by returning the first five detection rows of each hour."""
    calls = read_calls(spark, inputs)
    events = read_events(spark, inputs)
    return first_detections(calls, events, tolerance=tolerance)
