"""Detection diagnostics: unlocated calls, ambiguous windows and orphan bearer edges.

None of these reports joins a leg to the events inside its window. They use edges aggregated to
one row per second, so their cost stays linear even for high-volume subscribers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.calls import subscriber
from celltrail.functions.events import is_activation, is_deactivation
from celltrail.operators.joins import band_join, lookup_join
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.operators.sequences import asof_join, compute_running_counts
from celltrail.plans.detection import (
    LEG_KEYS,
    SAME_HOUR_KEYS,
    TOLERANCE,
    extract_bearer_edges,
    extract_call_legs,
    distinct_edge_times,
    explode_leg_endpoints,
    match_edges,
    subscriber_events,
    tightest_windows,
)
from celltrail.sources.feeds import Inputs, read_calls, read_events


def _array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum `value_fn` over the elements of an array column."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def _compute_edge_positions(events: DataFrame) -> DataFrame:
    """Count edges per second and add their `position` among the subscriber's events in that hour.

    An activation's position counts the events before its second. A deactivation's also includes
    its own second, so the difference between them is the number of events in the window.
    """
    running_counts = compute_running_counts(
        filter_not_null(subscriber_events(events), *SAME_HOUR_KEYS, "event_time"),
        SAME_HOUR_KEYS,
        "event_time",
        events=F.lit(True),
        activations=is_activation(),
        deactivations=is_deactivation(),
    )

    def build_edge(opens: bool, count_col: str, position: Column) -> Column:
        return F.struct(
            F.lit(opens).alias("opens"),
            F.col(count_col).alias("rows"),
            position.alias("position"),
        )

    edges = F.array(
        build_edge(True, "activations", F.col("events_so_far") - F.col("events")),
        build_edge(False, "deactivations", F.col("events_so_far")),
    )
    return running_counts.select(*SAME_HOUR_KEYS, "event_time", F.inline(edges)).filter(
        F.col("rows") > 0
    )


def find_variant_differences(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Find legs for which all-pairs detection returns more rows than tightest-window detection."""
    legs = extract_call_legs(calls).groupBy(*LEG_KEYS).agg(F.count("*").alias("copies"))
    opens = F.col("opens")
    edge = F.struct("rows", "position")
    matched_legs = (
        match_edges(legs, _compute_edge_positions(events), tolerance)
        .groupBy(*LEG_KEYS, "copies")
        .agg(
            # Each list has at most 2 * tolerance + 1 entries.
            F.collect_list(F.when(opens, edge)).alias("starts"),
            F.collect_list(F.when(~opens, edge)).alias("ends"),
        )
    )
    starts, ends = F.col("starts"), F.col("ends")

    def count_between(start_pos: Column, end_pos: Column) -> Column:
        return F.greatest(end_pos - start_pos, F.lit(0))

    def count_pair_rows(start: Column) -> Column:
        return start.rows * _array_sum(
            ends, lambda end: end.rows * count_between(start.position, end.position)
        )

    return matched_legs.select(
        *LEG_KEYS,
        "copies",
        _array_sum(starts, lambda start: start.rows).alias("activations"),
        _array_sum(ends, lambda end: end.rows).alias("deactivations"),
        count_between(F.array_max(starts.position), F.array_min(ends.position)).alias(
            "tightest_rows"
        ),
        (F.col("copies") * _array_sum(starts, count_pair_rows)).alias("pair_rows"),
    ).filter(F.col("pair_rows") != F.col("tightest_rows"))


def find_unlocated_legs(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Find distinct legs that tightest-window detection misses, with the first matching reason."""
    activated_at = F.col("activate_time")
    deactivated_at = F.col("deactivate_time")
    windows = tightest_windows(
        extract_call_legs(calls), events, tolerance, keep_unmatched=True
    )
    unlocated_legs = windows.filter(
        activated_at.isNull()
        | deactivated_at.isNull()
        | (activated_at > deactivated_at)
    )
    event_keys = (
        subscriber_events(events)
        .select(*SAME_HOUR_KEYS)
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    is_incomplete = (
        F.isnull("subscriber")
        | F.isnull("date_hour")
        | F.isnull("start_ts")
        | F.isnull("end_call_ts")
    )
    reason = (
        F.when(is_incomplete, "incomplete_leg")
        .when(F.isnull("seen"), "no_events")
        .when(activated_at.isNull() & deactivated_at.isNull(), "no_edges")
        .when(activated_at.isNull(), "no_activation")
        .when(deactivated_at.isNull(), "no_deactivation")
        .otherwise("reversed")
    )
    return lookup_join(unlocated_legs, event_keys, SAME_HOUR_KEYS).select(
        *LEG_KEYS, reason.alias("reason")
    )


def count_outcomes_by_tolerance(
    calls: DataFrame, events: DataFrame, max_tolerance: int = 10
) -> DataFrame:
    """Count located, reversed and ambiguous legs for each tolerance from 0 to `max_tolerance`.

    The feeds are joined once, at the maximum tolerance. Legs with the same edge offsets and
    duration have the same outcome, so only the distinct patterns are evaluated per tolerance.
    """
    opens = F.col("opens")
    offset = F.col("event_time") - F.col("leg_time")
    # Beyond twice the tolerance, the duration alone determines whether a window is reversed.
    duration_cap = 2 * max_tolerance + 1
    duration = F.col("end_call_ts").cast("decimal(20)") - F.col("start_ts")
    patterns = (
        match_edges(
            extract_call_legs(calls),
            distinct_edge_times(events),
            max_tolerance,
            how="left",
        )
        .groupBy(*LEG_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.when(opens, offset))).alias("starts"),
            F.sort_array(F.collect_set(F.when(~opens, offset))).alias("ends"),
        )
        .withColumn(
            "duration",
            F.greatest(F.lit(-duration_cap), F.least(duration, F.lit(duration_cap))),
        )
        .groupBy("starts", "ends", "duration")
        .agg(F.count("*").alias("legs"))
    )
    # Add a zero-count placeholder so every tolerance appears even when there are no calls.
    patterns = union_by_name(patterns, calls.sparkSession.range(1).toDF("legs"))

    tolerance = F.col("tolerance_seconds")
    starts = F.filter("starts", lambda offset: F.abs(offset) <= tolerance)
    ends = F.filter("ends", lambda offset: F.abs(offset) <= tolerance)
    is_ordered = F.array_max(starts) <= F.col("duration") + F.array_min(ends)

    def count_legs_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("legs")).otherwise(0))

    return (
        patterns.withColumn(
            "tolerance_seconds", F.explode(F.sequence(F.lit(0), F.lit(max_tolerance)))
        )
        .groupBy("tolerance_seconds")
        .agg(
            F.sum("legs").alias("legs"),
            count_legs_if(is_ordered).alias("located_legs"),
            count_legs_if(~is_ordered).alias("reversed_legs"),
            count_legs_if(F.array_size(starts) * F.array_size(ends) > 1).alias(
                "ambiguous_legs"
            ),
        )
    )


def with_last_cell(df: DataFrame, events: DataFrame, time_col: str) -> DataFrame:
    """Add the subscriber's last known `eci` and its `event_time`, as of `time_col`."""
    return asof_join(
        df, subscriber_events(events), ["subscriber"], time_col, "event_time", "eci"
    )


def find_last_known_cells(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Find the subscriber's last known cell at or before the start of each call."""
    call_starts = calls.select("call_id", "start_ts", subscriber()).distinct()
    return with_last_cell(call_starts, events, "start_ts").select(
        *call_starts.columns,
        "eci",
        "event_time",
        F.try_subtract("start_ts", "event_time").alias("age_seconds"),
    )


def count_orphan_edges(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Count all bearer edges per cell, and those with no matching call start or end."""
    join_keys = [*SAME_HOUR_KEYS, "opens"]
    edges = extract_bearer_edges(events)
    endpoints = (
        explode_leg_endpoints(extract_call_legs(calls))
        .select(*join_keys, "leg_time")
        .distinct()
    )
    orphans = band_join(
        edges, endpoints, join_keys, "event_time", "leg_time", tolerance, "left_anti"
    )
    opens, is_orphan = F.col("opens"), F.col("orphan")
    return (
        union_by_name(
            edges.withColumn("orphan", F.lit(False)),
            orphans.withColumn("orphan", F.lit(True)),
        )
        .groupBy("eci")
        .agg(
            F.count_if(opens & ~is_orphan).alias("activations"),
            F.count_if(opens & is_orphan).alias("orphan_activations"),
            F.count_if(~opens & ~is_orphan).alias("deactivations"),
            F.count_if(~opens & is_orphan).alias("orphan_deactivations"),
        )
    )


def compare_detection_variants(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report calls on which the two detection variants differ, with the row count of each."""
    return find_variant_differences(
        read_calls(spark, inputs), read_events(spark, inputs), tolerance
    )


def unlocated_call_reasons(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report why detection found no cells for each unlocated leg."""
    return find_unlocated_legs(
        read_calls(spark, inputs), read_events(spark, inputs), tolerance
    )


def tolerance_sweep(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the trade-off between located calls and ambiguous or reversed windows by tolerance."""
    return count_outcomes_by_tolerance(
        read_calls(spark, inputs), read_events(spark, inputs)
    )


def call_last_known_cell(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the subscriber's last known cell as a fallback location for each call."""
    return find_last_known_cells(read_calls(spark, inputs), read_events(spark, inputs))


def orphan_bearer_edges(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report unmatched bearer edges per cell, which indicate data usage or missing call records."""
    return count_orphan_edges(
        read_calls(spark, inputs), read_events(spark, inputs), tolerance
    )
