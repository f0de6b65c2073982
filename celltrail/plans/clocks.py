"""Clock offset estimation for radio sites, and cell detection on corrected timestamps.

Call legs share one clock, while events use their site's clock. When a site's offset exceeds the
tolerance, almost none of its calls match. Raising the tolerance would reduce precision everywhere.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.events import is_activation, site_id
from celltrail.functions.times import HOUR, floor_div
from celltrail.operators.joins import band_join
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.plans.detection import (
    LEG_KEYS,
    SAME_HOUR_KEYS,
    TOLERANCE,
    extract_call_legs,
    detect_cells,
    distinct_edge_times,
    subscriber_events,
)
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_calls, read_events

logger = logging.getLogger(__name__)

#: Initial search radius for an activation around a call's start, in seconds.
SEARCH_RADIUS_SECONDS = 15
#: Offsets supported by fewer legs are treated as coincidence, and those of fewer seconds as jitter.
MIN_LEGS = 5
MIN_OFFSET = 2


def estimate_clock_offsets(
    legs: DataFrame,
    events: DataFrame,
    tolerance: int = TOLERANCE,
    reach: int = SEARCH_RADIUS_SECONDS,
) -> DataFrame:
    """Compute each site's median offset from leg start to the nearest activation within `reach`.

    `agreeing` counts the legs within `tolerance` of the median. Offsets are whole seconds in a
    bounded range, so the exact median is computed from a histogram.
    """
    activations = (
        filter_not_null(subscriber_events(events).filter(is_activation()), "eci")
        .groupBy(*SAME_HOUR_KEYS, "event_time")
        .agg(F.min("eci").alias("eci"))
    )
    offset = F.col("event_time") - F.col("start_ts")
    histogram = (
        band_join(legs, activations, SAME_HOUR_KEYS, "start_ts", "event_time", reach)
        .groupBy(*LEG_KEYS)
        .agg(
            F.min(F.struct(F.abs(offset), offset.alias("offset"), "eci")).alias(
                "nearest"
            )
        )
        .groupBy(site_id("nearest.eci"), F.col("nearest.offset").alias("offset"))
        .agg(F.count("*").alias("legs"))
    )
    window = Window.partitionBy("site_id")
    midpoint = floor_div(F.sum("legs").over(window) + 1, 2)
    median = F.min(F.when(F.col("upper_half"), F.col("offset"))).over(window)

    def count_legs_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("legs")).otherwise(0))

    return (
        histogram.withColumn(
            "upper_half", F.sum("legs").over(window.orderBy("offset")) >= midpoint
        )
        .withColumn("median", median)
        .groupBy("site_id")
        .agg(
            F.sum("legs").alias("legs"),
            F.min("median").alias("median_offset"),
            count_legs_if(F.abs("offset") > tolerance).alias("outside_tolerance"),
            count_legs_if(F.abs(F.col("offset") - F.col("median")) <= tolerance).alias(
                "agreeing"
            ),
        )
    )


def compute_clock_corrections(
    calls: DataFrame,
    events: DataFrame,
    reach: int = SEARCH_RADIUS_SECONDS,
    wide_reach: int = HOUR,
    min_legs: int = MIN_LEGS,
    min_offset: int = MIN_OFFSET,
) -> DataFrame:
    """Return each site's `median_offset` and `status` (`corrected`, `on_time` or `unknown`).

    An offset is reliable if at least `min_legs` legs, and at least half of those measured, agree on
    it. Sites with no reliable offset within `reach` are re-estimated within `wide_reach`, using
    only the legs that have no matching activation.
    """
    legs = extract_call_legs(calls)
    n_agreeing = F.col("agreeing")
    is_reliable = (n_agreeing >= min_legs) & (2 * n_agreeing >= F.col("legs"))
    narrow = materialise(
        estimate_clock_offsets(legs, events, reach=reach).filter(is_reliable)
    )

    activations = distinct_edge_times(events.filter(is_activation()))
    unmatched = band_join(
        legs,
        activations,
        SAME_HOUR_KEYS,
        "start_ts",
        "event_time",
        TOLERANCE,
        "left_anti",
    )
    site_events = filter_not_null(events, "eci").select("*", site_id())
    wide = estimate_clock_offsets(
        unmatched, site_events.join(narrow, "site_id", "left_anti"), reach=wide_reach
    )

    status = (
        F.when(F.isnull("median_offset"), "unknown")
        .when(F.abs("median_offset") >= min_offset, "corrected")
        .otherwise("on_time")
    )
    sites = site_events.select("site_id").distinct()
    site_offsets = sites.join(
        union_by_name(narrow, wide.filter(is_reliable)), "site_id", "left"
    )
    return site_offsets.select("site_id", "median_offset", status.alias("status"))


def apply_clock_corrections(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """Subtract the site's clock offset from `event_time` for sites with status `corrected`."""
    corrections = materialise(corrections)
    status = F.col("status")
    if n_unknown := corrections.filter(status == "unknown").count():
        logger.warning(
            "%d sites stay uncorrected; site_clock_corrections lists them", n_unknown
        )
    corrected_time = F.try_subtract("event_time", F.coalesce("median_offset", F.lit(0)))
    return (
        events.select("*", site_id())
        .join(corrections.filter(status == "corrected"), "site_id", "left")
        .withColumn("event_time", corrected_time)
        .select(*events.columns)
    )


def site_clock_offsets(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report each site's clock offset relative to the call records."""
    legs = extract_call_legs(read_calls(spark, inputs))
    return estimate_clock_offsets(legs, read_events(spark, inputs), tolerance).drop(
        "agreeing"
    )


def site_clock_corrections(
    spark: SparkSession,
    inputs: Inputs,
    reach: int = SEARCH_RADIUS_SECONDS,
    wide_reach: int = HOUR,
    min_legs: int = MIN_LEGS,
    min_offset: int = MIN_OFFSET,
) -> DataFrame:
    """Report each site's clock correction, flagging sites whose offset cannot be estimated."""
    feeds = read_calls(spark, inputs), read_events(spark, inputs)
    return compute_clock_corrections(*feeds, reach, wide_reach, min_legs, min_offset)


def cell_detect_clock_corrected(
    spark: SparkSession,
    inputs: Inputs,
    tolerance: int = TOLERANCE,
    reach: int = SEARCH_RADIUS_SECONDS,
    wide_reach: int = HOUR,
    min_legs: int = MIN_LEGS,
    min_offset: int = MIN_OFFSET,
) -> DataFrame:
    """Detect cells using corrected event times, to include calls at sites with clock skew."""
    calls = read_calls(spark, inputs)
    events = read_events(spark, inputs)
    corrections = compute_clock_corrections(
        calls, events, reach, wide_reach, min_legs, min_offset
    )
    return detect_cells(
        calls, apply_clock_corrections(events, corrections), tolerance=tolerance
    )
