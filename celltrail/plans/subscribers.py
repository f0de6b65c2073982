"""Reports per subscriber, SIM and user."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.calls import contact, is_answered, is_incoming, subscriber
from celltrail.functions.events import (
    is_deactivation,
    is_bearer_boundary,
    has_cell_and_time,
)
from celltrail.functions.phones import is_non_empty, normalise_phone
from celltrail.functions.times import HOUR, elapsed_seconds, floor_div
from celltrail.operators.rows import filter_not_null, greatest_per_key, union_by_name
from celltrail.operators.sequences import (
    with_adjacent_rows,
    with_running_aggregates,
    time_block,
)
from celltrail.schemas import USER_UPDATES, USERS
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_calls, read_events, read_feed

#: UTC offset of the network's local time, in hours.
UTC_OFFSET_HOURS = 7

NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
DAYTIME_HOURS = tuple(range(9, 17))


def rebuild_sessions(events: DataFrame) -> DataFrame:
    """Build each SIM's bearer sessions: `closed`, `unclosed` (no deactivation) or `unopened`."""
    boundary_events = (
        filter_not_null(events.filter(is_bearer_boundary()), "imsi", "event_time")
        .select("imsi", "event_time", is_deactivation().alias("closes"))
        .distinct()
    )
    is_end_event = F.col("closes")
    event_time = F.col("event_time")
    is_closed = ~is_end_event & F.col("next.closes")
    already_paired = is_end_event & F.col("previous.closes").eqNullSafe(False)
    status = (
        F.when(is_end_event, "unopened").when(is_closed, "closed").otherwise("unclosed")
    )
    return (
        with_adjacent_rows(
            boundary_events,
            ["imsi"],
            ["event_time", "closes"],
            time_block("event_time"),
        )
        .filter(~already_paired)
        .select(
            "imsi",
            F.when(~is_end_event, event_time).alias("activate_time"),
            F.when(is_end_event, event_time)
            .when(is_closed, F.col("next.event_time"))
            .alias("deactivate_time"),
            status.alias("status"),
        )
        .withColumn(
            "duration_seconds", F.try_subtract("deactivate_time", "activate_time")
        )
    )


def compute_daily_usage(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and aggregate legs, talk time and contacts by subscriber and `part_date`."""
    talk_seconds = F.coalesce(elapsed_seconds("answer_ts", "end_call_ts"), F.lit(0))
    contact_usage = (
        filter_not_null(
            calls.distinct().select("*", subscriber(), contact()),
            "subscriber",
            "part_date",
        )
        .groupBy("subscriber", "part_date", "contact")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(is_incoming()).alias("incoming_legs"),
            F.count_if(is_answered()).alias("answered_legs"),
            F.try_sum(talk_seconds).alias("talk_seconds"),
        )
    )
    contact_sort_key = F.when(
        F.isnotnull("contact"), F.struct(-F.col("legs"), "contact")
    )
    return contact_usage.groupBy("subscriber", "part_date").agg(
        F.sum("legs").alias("legs"),
        F.sum("incoming_legs").alias("incoming_legs"),
        F.sum("answered_legs").alias("answered_legs"),
        F.try_sum("talk_seconds").alias("talk_seconds"),
        F.count("contact").alias("contacts"),
        F.min(contact_sort_key).contact.alias("top_contact"),
    )


def infer_home_and_work_cells(
    events: DataFrame, utc_offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Return each MSISDN's top cell by distinct night hours (home) and daytime hours (work)."""
    local_hour = F.pmod(F.col("clock_hour") + utc_offset_hours, F.lit(24))
    hours_per_cell = (
        events.filter(has_cell_and_time() & is_non_empty("msisdn"))
        .select(
            "msisdn", "eci", floor_div(F.col("event_time"), HOUR).alias("clock_hour")
        )
        .distinct()
        .groupBy("msisdn", "eci")
        .agg(
            F.count_if(local_hour.isin(*NIGHT_HOURS)).alias("home"),
            F.count_if(local_hour.isin(*DAYTIME_HOURS)).alias("work"),
        )
    )

    def build_top_cell_aggs(location: str) -> list[Column]:
        cell_sort_key = F.when(F.col(location) > 0, F.struct(-F.col(location), "eci"))
        return [
            F.min(cell_sort_key).eci.alias(f"{location}_eci"),
            F.max(location).alias(f"{location}_hours"),
        ]

    return hours_per_cell.groupBy("msisdn").agg(
        *build_top_cell_aggs("home"), *build_top_cell_aggs("work")
    )


def select_phone_sim_events(events: DataFrame) -> DataFrame:
    """Add a normalised `phone` column and keep events with a non-null `phone` and `imsi`."""
    return filter_not_null(
        events.withColumn("phone", normalise_phone("msisdn")), "phone", "imsi"
    )


def build_sim_sequence(events: DataFrame) -> DataFrame:
    """Order each phone number's SIMs by first use and label them `first`, `swap` or `overlap`."""
    usage_intervals = materialise(
        select_phone_sim_events(events.filter(F.col("event_time") > 0))
        .groupBy("phone", "imsi")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("event_rows"),
        )
    )
    # A device fleet can share one number across many SIMs, so even this aggregate can be skewed.
    # Split it into one-second blocks, grouped by hour.
    sim_sequence = with_running_aggregates(
        usage_intervals,
        ["phone"],
        ["first_seen", "imsi"],
        F.col("first_seen"),
        sums={"earlier_sims": F.lit(1)},
        maxima={
            "previous": F.struct("first_seen", "imsi"),
            "used_until": F.col("last_seen"),
        },
        include_current=False,
        block_span=HOUR,
    )
    status = (
        F.when(F.isnull("earlier_sims"), "first")
        .when(F.col("first_seen") > F.col("used_until"), "swap")
        .otherwise("overlap")
    )
    return sim_sequence.select(
        *usage_intervals.columns,
        (F.coalesce("earlier_sims", F.lit(0)) + 1).alias("sim_no"),
        F.col("previous.imsi").alias("previous_imsi"),
        status.alias("status"),
    )


def compute_user_changes(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the inserts and updates made by upserting each batch's latest record per user.

    After deduplication, a user has at most one record per batch, so the record being replaced
    is the preceding one in batch order.
    """
    value_columns = ["name", "email", "ts"]
    latest_updates = greatest_per_key(updates, ["user_id", "batch_no"], ["ts"])
    user_window = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("batch_no"))
    old_record = F.col("old")
    return (
        union_by_name(latest_updates, profiles)
        .withColumn("old", F.lag(F.struct(*value_columns)).over(user_window))
        .filter(
            F.isnotnull("batch_no") & ~old_record.eqNullSafe(F.struct(*value_columns))
        )
        .select(
            "batch_no",
            "user_id",
            F.when(old_record.isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            *(old_record[name].alias(f"old_{name}") for name in value_columns),
            *value_columns,
        )
    )


def bearer_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild bearer sessions from events only, including unopened and unclosed sessions."""
    return rebuild_sessions(read_events(spark, inputs))


def subscriber_daily_usage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report daily call volume, talk time and contacts per subscriber."""
    return compute_daily_usage(read_calls(spark, inputs))


def subscriber_home_work_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each subscriber's most frequent night-time and daytime cell, for coverage planning."""
    return infer_home_and_work_cells(read_events(spark, inputs))


def sim_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the SIMs used by each phone number, distinguishing swaps from concurrent use."""
    return build_sim_sequence(read_events(spark, inputs))


def user_change_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the user table's change data feed: inserts and updates with old and new values."""
    return compute_user_changes(
        read_feed(spark, inputs, USERS), read_feed(spark, inputs, USER_UPDATES)
    )
