"""Cell-level reports on located calls: paths, voice traffic, drop rates and call flows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.calls import (
    OUTGOING,
    date_hour,
    is_answered,
    is_dropped,
    subscriber,
)
from celltrail.functions.events import is_activation, is_deactivation
from celltrail.functions.times import HOUR
from celltrail.operators.joins import band_join, lookup_join
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.operators.sequences import (
    asof_join,
    with_adjacent_rows,
    with_running_aggregates,
    time_block,
)
from celltrail.plans.detection import (
    CALL_KEYS,
    LEG_KEYS,
    SAME_HOUR_KEYS,
    TOLERANCE,
    extract_call_legs,
    events_in_windows,
    subscriber_events,
    tightest_windows,
)
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_calls, read_events

# Observations are filtered in 256-second buckets. Bucket IDs wrap modulo _RING_BUCKETS, which
# limits row explosion when a malformed window spans years.
_BUCKET_BITS = 8
_RING_BUCKETS = 1_024


def _located_legs(calls: DataFrame, events: DataFrame, tolerance: int) -> DataFrame:
    windows = tightest_windows(extract_call_legs(calls), events, tolerance)
    return materialise(
        windows.filter(F.col("activate_time") <= F.col("deactivate_time"))
    )


def select_relevant_observations(legs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each subscriber's distinct (time, cell) observations that may be relevant to `legs`.

    Most events fall outside every window, or repeat the previous observation's cell in every
    window that contains them. A single shuffle prunes these per bucket, keeping uncertain cases.
    """
    start_bucket, end_bucket, event_bucket = (
        F.shiftright(time_col, _BUCKET_BITS)
        for time_col in ("activate_time", "deactivate_time", "event_time")
    )
    window_bucket = F.explode(
        F.sequence(start_bucket, F.least(end_bucket, start_bucket + _RING_BUCKETS - 1))
    )
    windows = legs.select(
        *SAME_HOUR_KEYS, window_bucket.alias("slot"), "activate_time", "deactivate_time"
    )
    observations = filter_not_null(
        subscriber_events(events), *SAME_HOUR_KEYS, "event_time", "eci"
    ).select(
        *SAME_HOUR_KEYS,
        event_bucket.alias("slot"),
        F.struct("event_time", "eci").alias("seen"),
    )

    def is_relevant(observation: Column, index: Column) -> Column:
        event_time = observation.event_time
        previous = F.get("seen", index - 1)
        is_redundant = (
            (previous.eci == observation.eci)
            & (previous.event_time >= F.col("all_open"))
            & (
                F.shiftright(previous.event_time, _BUCKET_BITS)
                == F.shiftright(event_time, _BUCKET_BITS)
            )
        )
        return event_time.between(F.col("since"), F.col("until")) & (
            (index == 0) | ~is_redundant
        )

    return (
        union_by_name(observations, windows)
        .groupBy(F.pmod("slot", F.lit(_RING_BUCKETS)), *SAME_HOUR_KEYS)
        .agg(
            F.sort_array(F.collect_set("seen")).alias("seen"),
            F.min("activate_time").alias("since"),
            F.max("activate_time").alias("all_open"),
            F.max("deactivate_time").alias("until"),
        )
        .filter(F.isnotnull("since"))
        .select(*SAME_HOUR_KEYS, F.inline(F.filter("seen", is_relevant)))
    )


def cell_paths(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return the ordered sequence of cells for each located leg.

    A leg is joined only to its first observation and cell changes, so path length bounds fan-out.
    """
    legs = _located_legs(calls, events, tolerance)
    observations = materialise(select_relevant_observations(legs, events))
    adjacent_rows = with_adjacent_rows(
        observations, SAME_HOUR_KEYS, ["event_time", "eci"], time_block("event_time")
    )
    cell_changes = adjacent_rows.filter(~F.col("eci").eqNullSafe(F.col("previous.eci")))

    def invert_order(df: DataFrame, *col_names: str) -> DataFrame:
        return df.withColumns({name: F.bitwise_not(name) for name in col_names})

    # Bitwise NOT reverses the sort order, turning the backward as-of join into a forward one.
    inverted_legs = invert_order(legs, "activate_time")
    inverted_observations = invert_order(observations, "event_time", "eci")
    matches = asof_join(
        inverted_legs,
        inverted_observations,
        SAME_HOUR_KEYS,
        "activate_time",
        "event_time",
        "eci",
    )
    first_observations = invert_order(matches, "event_time", "eci").filter(
        "event_time <= deactivate_time"
    )

    steps = union_by_name(
        first_observations,
        events_in_windows(legs, cell_changes.select(*observations.columns)),
    )
    path = F.col("cell_path")
    return (
        steps.groupBy(*LEG_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.struct("event_time", "eci"))).eci.alias(
                "cell_path"
            )
        )
        .select(
            *LEG_KEYS,
            path,
            F.element_at(path, 1).alias("first_eci"),
            F.element_at(path, -1).alias("last_eci"),
            (F.size(path) - 1).cast("long").alias("handovers"),
            F.size(F.array_distinct(path)).cast("long").alias("distinct_cells"),
        )
    )


def find_first_visits(legs: DataFrame, observations: DataFrame) -> DataFrame:
    """Find each cell's first observation from each activation time to its latest deactivation.

    `endings` holds the leg count per deactivation time (`until`). Each activation time and cell
    yields at most one row per subscriber and hour, regardless of the number of legs and events.
    """
    windows_by_start = (
        legs.groupBy(
            *SAME_HOUR_KEYS, "activate_time", F.col("deactivate_time").alias("until")
        )
        .agg(F.count("*").alias("legs"))
        .groupBy(*SAME_HOUR_KEYS, "activate_time")
        .agg(
            F.max("until").alias("deactivate_time"),
            F.collect_list(F.struct("until", "legs")).alias("endings"),
        )
    )
    adjacent_rows = with_adjacent_rows(
        observations, [*SAME_HOUR_KEYS, "eci"], ["event_time"], time_block("event_time")
    )
    lagged_observations = adjacent_rows.select(
        *observations.columns, F.col("previous.event_time").alias("seen_before")
    )
    is_first = F.isnull("seen_before") | (F.col("seen_before") < F.col("activate_time"))
    return (
        events_in_windows(windows_by_start, lagged_observations)
        .filter(is_first)
        .drop("seen_before")
    )


def _attribute_call_seconds(visits: DataFrame, observations: DataFrame) -> DataFrame:
    """Attribute the `call_seconds` of all open legs in each interval to the last observed cell."""
    event_time = F.col("event_time")
    leg_count = F.col("legs")
    # Attribution starts at a leg's first observation, which may be later than its window start.
    intervals = (
        visits.groupBy(*SAME_HOUR_KEYS, "activate_time", "endings")
        .agg(F.min(event_time).alias("since"))
        .select(*SAME_HOUR_KEYS, "since", F.inline("endings"))
        .filter("since < until")
    )
    leg_deltas = F.stack(F.lit(2), "since", leg_count, "until", -leg_count).alias(
        "event_time", "opened"
    )
    sweep_events = union_by_name(
        intervals.select(*SAME_HOUR_KEYS, leg_deltas), observations
    )
    timeline = sweep_events.groupBy(*SAME_HOUR_KEYS, event_time).agg(
        F.sum("opened").alias("opened"), F.max("eci").alias("eci")
    )
    prior_state = with_running_aggregates(
        timeline,
        SAME_HOUR_KEYS,
        ["event_time"],
        time_block("event_time"),
        sums={"open_legs": F.col("opened")},
        maxima={
            "last_moment": event_time,
            "holder": F.when(F.isnotnull("eci"), F.struct(event_time, "eci")),
        },
        include_current=False,
        ungrouped=sweep_events,
    )
    call_seconds = (F.col("open_legs") * (event_time - F.col("last_moment"))).alias(
        "call_seconds"
    )
    return prior_state.filter("open_legs > 0").select(
        "holder.eci", "date_hour", call_seconds
    )


def call_traffic(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Compute leg counts and bearer seconds per cell and hour.

    A leg's time is attributed to its last observed cell until the next observation.
    """
    located_legs = _located_legs(calls, events, tolerance)
    observations = materialise(select_relevant_observations(located_legs, events))
    visits = materialise(find_first_visits(located_legs, observations))
    open_leg_counts = F.filter(
        "endings", lambda ending: ending.until >= F.col("event_time")
    ).legs
    leg_count = F.aggregate(
        open_leg_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    legs_per_visit = visits.select("eci", "date_hour", leg_count.alias("legs"))
    return (
        union_by_name(legs_per_visit, _attribute_call_seconds(visits, observations))
        .groupBy("eci", "date_hour")
        .agg(
            F.sum("legs").alias("legs"),
            F.zeroifnull(F.sum("call_seconds")).alias("call_seconds"),
        )
        .withColumn("erlangs", F.col("call_seconds") / HOUR)
    )


def compute_drop_rates(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Compute the drop rate of answered legs by final cell, and rank cells by drop count."""
    legs = (
        calls.filter(is_answered())
        .groupBy(*CALL_KEYS, subscriber(), date_hour())
        .agg(F.max(is_dropped()).alias("dropped"))
    )
    located_legs = tightest_windows(legs, events, tolerance).filter(
        F.col("activate_time") <= F.col("deactivate_time")
    )
    deactivations = (
        filter_not_null(subscriber_events(events).filter(is_deactivation()), "eci")
        .groupBy(*SAME_HOUR_KEYS, F.col("event_time").alias("deactivate_time"))
        .agg(F.max("eci").alias("eci"))
    )
    cell_counts = (
        lookup_join(
            located_legs, deactivations, [*SAME_HOUR_KEYS, "deactivate_time"], "inner"
        )
        .groupBy("eci")
        .agg(
            F.count("*").alias("answered_legs"),
            F.count_if("dropped").alias("dropped_legs"),
        )
    )
    # Rank distinct drop counts to keep the window small: n drops give at most sqrt(2n) + 1 rows.
    rank_window = Window.orderBy(F.desc("dropped_legs")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1
    ranks = (
        cell_counts.groupBy("dropped_legs")
        .count()
        .select("dropped_legs", rank.alias("drop_rank"))
    )
    return lookup_join(cell_counts, ranks, ["dropped_legs"]).select(
        "eci",
        "answered_legs",
        "dropped_legs",
        (F.col("dropped_legs") / F.col("answered_legs")).alias("drop_rate"),
        "drop_rank",
    )


def compute_call_flows(
    calls: DataFrame, events: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Count outgoing calls and distinct callers by caller cell and callee cell."""
    call_keys = ("call_id", "start_ts", "from_phone_enc", "to_phone_enc")
    is_caller = F.col("is_caller")
    parties = (
        calls.filter(F.col("call_type") == OUTGOING)
        .select(*call_keys, F.explode(F.lit([True, False])).alias("is_caller"))
        .withColumn(
            "msisdn",
            F.when(is_caller, F.col("from_phone_enc")).otherwise(F.col("to_phone_enc")),
        )
    )
    activations = (
        filter_not_null(events.filter(is_activation()), "eci")
        .groupBy("msisdn", "event_time")
        .agg(F.max("eci").alias("eci"))
    )
    located_calls = (
        band_join(parties, activations, ["msisdn"], "start_ts", "event_time", tolerance)
        .groupBy(*call_keys)
        .agg(
            F.max_by("eci", F.when(is_caller, F.col("event_time"))).alias("from_eci"),
            F.max_by("eci", F.when(~is_caller, F.col("event_time"))).alias("to_eci"),
        )
    )
    return (
        filter_not_null(located_calls, "from_eci", "to_eci")
        .groupBy("from_eci", "to_eci")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("from_phone_enc").alias("callers"),
        )
    )


def call_cell_paths(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report the ordered cell path of each located call."""
    return cell_paths(read_calls(spark, inputs), read_events(spark, inputs), tolerance)


def cell_call_traffic(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report voice traffic per cell and hour."""
    return call_traffic(
        read_calls(spark, inputs), read_events(spark, inputs), tolerance
    )


def cell_drop_rates(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report drop rates for the cells in which answered calls end, ranked by drop count."""
    return compute_drop_rates(
        read_calls(spark, inputs), read_events(spark, inputs), tolerance
    )


def cell_to_cell_call_flows(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Report call counts by caller cell and callee cell."""
    return compute_call_flows(
        read_calls(spark, inputs), read_events(spark, inputs), tolerance
    )
