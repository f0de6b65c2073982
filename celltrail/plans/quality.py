"""Data quality reports on the raw feeds, to review before running downstream jobs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from celltrail.functions.calls import INCOMING, OUTGOING, date_hour, subscriber
from celltrail.functions.events import is_bearer_boundary
from celltrail.functions.phones import is_non_empty, normalise_phone
from celltrail.functions.times import HOUR, floor_div, hour_start_col
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.schemas import (
    CALL_LINES,
    CALL_PARTITION,
    CALLS,
    EVENT_LINES,
    EVENTS,
    LONG,
    TEXT,
)
from celltrail.sources.csv_exports import get_rejected_lines
from celltrail.sources.feeds import Inputs, read_calls, read_events, read_feed

_CALL_TIMELINE = ("start_ts", "response_ts", "ringing_ts", "answer_ts", "end_call_ts")


def find_phone_formats(calls: DataFrame, events: DataFrame) -> DataFrame:
    """List each raw phone number in either feed, its normalised form and its variant count."""
    raw_phones = union_by_name(
        events.select(F.col("msisdn").alias("spelling"), F.lit(True).alias("in_event")),
        calls.select(
            F.explode(F.array("to_phone_enc", "from_phone_enc")).alias("spelling"),
            F.lit(True).alias("in_leg"),
        ),
    )
    # Variants of a number differ only in padding, so the window stays small even for hot keys.
    variant_count = F.count("*").over(Window.partitionBy("normalised"))
    return (
        filter_not_null(raw_phones, "spelling")
        .groupBy("spelling")
        .agg(
            normalise_phone("spelling").alias("normalised"),
            F.count("in_event").alias("event_rows"),
            F.count("in_leg").alias("leg_mentions"),
        )
        .withColumn("spellings", F.when(F.isnotnull("normalised"), variant_count))
    )


def count_input_rows(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Count rows of both feeds per `date_hour` and flag the hours that are ready for detection."""
    combined = union_by_name(
        events.select(
            "date_hour",
            F.lit(True).alias("is_event"),
            is_bearer_boundary().alias("is_edge"),
        ),
        calls.select(date_hour(), F.lit(True).alias("is_leg")),
    )
    is_ready = (
        F.col("date_hour").isNotNull()
        & (F.col("edge_rows") > 0)
        & (F.col("leg_rows") > 0)
    )
    return (
        combined.groupBy("date_hour")
        .agg(
            F.count_if("is_event").alias("event_rows"),
            F.count_if("is_edge").alias("edge_rows"),
            F.count_if("is_leg").alias("leg_rows"),
        )
        .withColumn("ready", is_ready)
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null and distinct counts and the min/max of each integer or string column.

    For strings, min/max refer to length. All columns are unpivoted and counted in a single pass.
    """

    def build_value_struct(column_no: int, field: StructField) -> Column:
        typed_values = (
            (
                F.col(field.name)
                if field.dataType == data_type
                else F.lit(None).cast(data_type)
            ).alias(name)
            for name, data_type in (("whole", LONG), ("text", TEXT))
        )
        return F.struct(F.lit(column_no).alias("column_no"), *typed_values)

    fields = df.schema.fields
    value_structs = [
        build_value_struct(column_no, field)
        for column_no, field in enumerate(fields, start=1)
    ]
    value_counts = (
        df.select(F.inline(F.array(*value_structs)))
        .groupBy("column_no", "whole", "text")
        .count()
    )
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(1, len(fields) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("column_no"), F.lit(0).alias("count")
    )
    value_or_length = F.coalesce("whole", F.length("text"))
    profile = (
        union_by_name(value_counts, zero_counts)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(value_or_length.isNull(), F.col("count"))).alias("null_count"),
            F.count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes, strict=True))
    return profile.select(
        F.lit(table_name).alias("table_name"),
        F.element_at(names, F.col("column_no")).alias("column_name"),
        "column_no",
        F.element_at(types, F.col("column_no")).alias("data_type"),
        *profile.columns[1:],
    )


def _row_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level call rule. Null means no violation."""

    def violates(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    timestamps = [F.col(name) for name in _CALL_TIMELINE]
    out_of_order = [
        later < earlier
        for i, later in enumerate(timestamps)
        for earlier in timestamps[:i]
    ]
    return {
        "missing_key": F.isnull("call_id"),
        "bad_partition": violates(
            is_non_empty("part_date") & F.col("part_hour").between(0, 23)
        ),
        "missing_time": violates((F.col("start_ts") > 0) & (F.col("end_call_ts") > 0)),
        "time_order": reduce(or_, out_of_order),
        "unknown_type": violates(F.col("call_type").isin(OUTGOING, INCOMING)),
        "missing_subscriber": violates(subscriber() != ""),
    }


def find_rule_violations(calls: DataFrame) -> DataFrame:
    """Return one row per call record and violated validation rule."""
    report_columns = ("call_id", "start_ts", *CALL_PARTITION)
    violated_rules = F.array(
        *(F.when(rule, name) for name, rule in _row_rules().items())
    )
    row_violations = filter_not_null(
        calls.select(*report_columns, F.explode(violated_rules).alias("rule_name")),
        "rule_name",
    )

    payload = F.struct(*(name for name in calls.columns if name != "call_id"))
    conflicting_keys = (
        filter_not_null(calls, "call_id")
        .groupBy("call_id")
        .agg((F.min(payload) != F.max(payload)).alias("differs"))
        .filter("differs")
    )
    conflicts = lookup_join(
        calls.select(*report_columns), conflicting_keys, ["call_id"], "left_semi"
    )
    return union_by_name(
        row_violations, conflicts.withColumn("rule_name", F.lit("conflicting_key"))
    )


def count_mispartitioned_events(events: DataFrame) -> DataFrame:
    """Count events per `date_hour` partition by whether `event_time` falls within that hour."""
    event_time = F.col("event_time")
    clock_hour = F.when(event_time > 0, floor_div(event_time, HOUR)).alias("clock_hour")
    # Pre-aggregate so that `date_hour` is parsed once per clock hour instead of once per event.
    hourly_counts = events.groupBy("date_hour", clock_hour).count()
    label_hour = floor_div(hour_start_col(F.col("date_hour")), HOUR)
    hour_offset = F.col("clock_hour") - F.col("label_hour")
    status = (
        F.when(F.isnull("label_hour"), "bad_label")
        .when(F.isnull("clock_hour"), "no_time")
        .when(hour_offset < 0, "late")
        .when(hour_offset > 0, "early")
        .otherwise("on_time")
    )
    return (
        hourly_counts.withColumn("label_hour", label_hour)
        .groupBy("date_hour", status.alias("status"))
        .agg(
            F.sum("count").alias("event_rows"),
            F.max(F.abs(hour_offset)).alias("max_hours_off"),
        )
    )


def normalise_phone_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which raw phone numbers normalise to the same value."""
    return find_phone_formats(read_calls(spark, inputs), read_events(spark, inputs))


def hourly_input_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which hours are ready for detection and which lack calls or bearer events."""
    return count_input_rows(read_calls(spark, inputs), read_events(spark, inputs))


def schema_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the columns of both feeds, including null counts and value ranges."""
    return union_by_name(
        *(
            profile_columns(read_feed(spark, inputs, feed), feed.name)
            for feed in (EVENTS, CALLS)
        )
    )


def csv_rejected_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the lines of both CSV exports that cannot be loaded, with the rejection reason."""
    rejected_dfs = [
        get_rejected_lines(
            read_feed(spark, inputs, csv_feed), typed_feed.schema
        ).select(F.lit(csv_feed.name).alias("table_name"), "*")
        for csv_feed, typed_feed in ((EVENT_LINES, EVENTS), (CALL_LINES, CALLS))
    ]
    return union_by_name(*rejected_dfs)


def validate_call_legs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report call legs with invalid keys, partitions, timestamps or subscribers."""
    return find_rule_violations(read_calls(spark, inputs))


def misfiled_events_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report counts of events in the wrong `date_hour` partition, which hourly detection misses."""
    return count_mispartitioned_events(read_events(spark, inputs))
