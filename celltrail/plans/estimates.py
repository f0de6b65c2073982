"""Estimates from bounded-size sketches, which shuffle a few kilobytes per group and task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.events import site_id
from celltrail.functions.phones import is_non_empty
from celltrail.functions.times import elapsed_seconds
from celltrail.operators.rows import filter_not_null, find_heavy_hitters, union_by_name
from celltrail.plans.detection import (
    SAME_HOUR_KEYS,
    extract_call_legs,
    subscriber_events,
)
from celltrail.schemas import CALL_PARTITION
from celltrail.sources.feeds import Inputs, read_calls, read_events

# Distinct-count sketches keep 2 ** 14 entries, for a standard error of 0.8%.
_SKETCH_BITS = 14

# A quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096

_CALL_PHASES = {
    "setup": ("start_ts", "ringing_ts"),
    "ringing": ("ringing_ts", "answer_ts"),
    "talk": ("answer_ts", "end_call_ts"),
}
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_subscriber_sketches(events: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of MSISDNs per cell and `date_hour`."""
    return (
        filter_not_null(events.filter(is_non_empty("msisdn")), "eci")
        .groupBy("eci", "date_hour")
        .agg(
            F.count("*").alias("event_rows"),
            F.hll_sketch_agg("msisdn", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_area_subscribers(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into event counts and distinct MSISDN estimates by cell, site and overall."""

    def merge_sketches(df: DataFrame, grain: str, area_id: Column) -> DataFrame:
        return df.groupBy(
            F.lit(grain).alias("grain"), area_id.cast("long").alias("area_id")
        ).agg(
            F.sum("event_rows").alias("event_rows"),
            F.hll_union_agg("sketch").alias("sketch"),
        )

    cells = merge_sketches(sketches, "cell", F.col("eci"))
    sites = merge_sketches(cells, "site", site_id("area_id"))
    return union_by_name(cells, sites, merge_sketches(cells, "all", F.lit(0))).select(
        "grain",
        "area_id",
        "event_rows",
        F.hll_sketch_estimate("sketch").alias("subscribers"),
    )


def estimate_call_time_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate hourly p50, p95 and p99 durations per call phase. Each is an observed value."""
    durations = calls.select(
        *CALL_PARTITION,
        *(
            elapsed_seconds(*time_cols).alias(phase)
            for phase, time_cols in _CALL_PHASES.items()
        ),
    ).unpivot(list(CALL_PARTITION), list(_CALL_PHASES), "metric", "seconds")
    sketch = F.kll_sketch_agg_bigint("seconds", _QUANTILE_SKETCH_SIZE)
    quantiles = (
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    )
    return (
        filter_not_null(durations, "seconds")
        .groupBy(*CALL_PARTITION, "metric")
        .agg(F.count("*").alias("value_count"), *quantiles)
    )


def find_heavy_subscribers(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find MSISDNs with at least `min_share` of an hour's events.

    The result may include false positives close to the threshold.
    """
    heavy_hitters = find_heavy_hitters(
        filter_not_null(events, "date_hour"), "msisdn", min_share, ["date_hour"]
    )
    return heavy_hitters.withColumnRenamed("total_rows", "hour_rows")


def estimate_subscriber_overlap(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per hour in the calls, in the events and in both.

    Theta sketches, unlike HyperLogLog, support intersection. Phone numbers are hashed first
    because the sketches ignore empty strings.
    """

    def hash_subscribers(df: DataFrame, name: str) -> DataFrame:
        return filter_not_null(df, *SAME_HOUR_KEYS).select(
            "date_hour", F.xxhash64("subscriber").alias(name)
        )

    call_sketch, event_sketch = (
        F.theta_sketch_agg(name, _SKETCH_BITS) for name in ("caller", "seen")
    )
    overlap_sketch = F.theta_intersection(call_sketch, event_sketch)
    return (
        union_by_name(
            hash_subscribers(extract_call_legs(calls), "caller"),
            hash_subscribers(subscriber_events(events), "seen"),
        )
        .groupBy("date_hour")
        .agg(
            F.theta_sketch_estimate(call_sketch).alias("call_subscribers"),
            F.theta_sketch_estimate(event_sketch).alias("event_subscribers"),
            F.theta_sketch_estimate(overlap_sketch).alias("shared_subscribers"),
        )
    )


def approx_call_time_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report approximate p50, p95 and p99 setup, ringing and talk times per hour."""
    return estimate_call_time_quantiles(read_calls(spark, inputs))


def approx_heavy_subscribers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report hourly heavy hitters to identify signalling storms and data skew before detection."""
    return find_heavy_subscribers(read_events(spark, inputs))


def approx_subscriber_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report subscriber overlap between feeds to catch a missing feed or a number format change."""
    return estimate_subscriber_overlap(
        read_calls(spark, inputs), read_events(spark, inputs)
    )
