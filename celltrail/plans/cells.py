"""Cell load reports: busy hours and gaps in activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.events import has_cell_and_time, site_id
from celltrail.functions.times import DAY, HOUR, QUARTER_HOUR, floor_div, floor_to
from celltrail.operators.joins import interval_join
from celltrail.sources.feeds import Inputs, read_events


def find_silence_gaps(events: DataFrame, min_gap: int = 3 * HOUR) -> DataFrame:
    """Find gaps of at least `min_gap` seconds between consecutive events of a cell.

    `events_before` counts the cell's events in the hour before the gap, and `site_events` counts
    those of the site's other cells during it. Both are high for an outage and low off-peak.
    """
    cell_events = events.filter(has_cell_and_time()).select("eci", "event_time")
    time = F.col("event_time")
    # A gap cannot fit inside a `min_gap` bucket, so each bucket's min and max times are sufficient.
    buckets = cell_events.groupBy("eci", floor_div(time, min_gap).alias("period")).agg(
        F.min(time).alias("silent_until"), F.max(time).alias("last_time")
    )
    previous_time = F.lag("last_time").over(Window.partitionBy("eci").orderBy("period"))
    gaps = buckets.select(
        "eci", previous_time.alias("silent_from"), "silent_until"
    ).filter(F.col("silent_until") - F.col("silent_from") >= min_gap)
    # A site has at most 256 cells, which bounds the join fan-out per event.
    gap_events = interval_join(
        gaps.select(
            "*", site_id(), (F.col("silent_from") - (HOUR - 1)).alias("hour_before")
        ),
        cell_events.select(site_id(), F.col("eci").alias("seen_eci"), time),
        ["site_id"],
        "hour_before",
        "silent_until",
        "event_time",
        slot_bits=min_gap.bit_length(),
    )
    return gap_events.groupBy("eci", "silent_from", "silent_until").agg(
        F.count_if(
            (F.col("seen_eci") == F.col("eci")) & (time <= F.col("silent_from"))
        ).alias("events_before"),
        F.count_if(
            (time > F.col("silent_from")) & (time < F.col("silent_until"))
        ).alias("site_events"),
    )


def find_busy_hours(events: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per cell and UTC day, sliding in 15-minute steps."""
    quarter_hour_counts = (
        events.filter(has_cell_and_time())
        .groupBy("eci", floor_to(F.col("event_time"), QUARTER_HOUR).alias("quarter"))
        .agg(F.count("*").alias("events"))
    )
    # Each quarter hour belongs to up to four sliding windows within the same day.
    second_of_day = F.col("quarter") % DAY
    first_start = F.greatest(second_of_day - (HOUR - QUARTER_HOUR), F.lit(0))
    last_start = F.least(second_of_day, F.lit(DAY - HOUR))
    window_counts = (
        quarter_hour_counts.withColumn("day_start", floor_to(F.col("quarter"), DAY))
        .repartition("eci", "day_start")
        .withColumn(
            "period",
            F.explode(F.sequence(first_start, last_start, F.lit(QUARTER_HOUR))),
        )
        .groupBy("eci", "day_start", "period")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.when(F.col("period") == last_start, F.col("events"))).alias(
                "counted_once"
            ),
        )
    )
    peak_sort_key = F.col("events") * DAY - F.col("period")
    return (
        window_counts.groupBy("eci", "day_start")
        .agg(
            (F.col("day_start") + F.max_by("period", peak_sort_key)).alias(
                "busy_start"
            ),
            F.max("events").alias("busy_events"),
            F.sum("counted_once").alias("day_events"),
        )
        .withColumn("busy_share", F.col("busy_events") / F.col("day_events"))
    )


def cell_silence_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report cells inactive for hours, with counts that distinguish outages from low traffic."""
    return find_silence_gaps(read_events(spark, inputs))


def cell_busy_hours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each cell's daily busy hour for capacity planning."""
    return find_busy_hours(read_events(spark, inputs))
