"""Read selected hours of both feeds, using predicates that every source type can push down."""

import logging
import re
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.times import HOUR, hour_start
from celltrail.operators.rows import filter_not_null
from celltrail.plans.detection import extract_call_legs
from celltrail.schemas import CALL_PARTITION, CALLS, EVENTS, Feed
from celltrail.sources.feeds import Inputs, read_feed
from celltrail.sources.readers import Bounds

logger = logging.getLogger(__name__)

#: Columns required for detection.
CALL_COLUMNS = (
    "call_id",
    "start_ts",
    "end_call_ts",
    "call_type",
    "to_phone_enc",
    "from_phone_enc",
)
EVENT_COLUMNS = ("event_id", "msisdn", "eci", "event_time", "date_hour")

#: Default date and hour for read checks and trial runs.
SAMPLE_DATE = "2023-10-01"
SAMPLE_HOUR = 5


def collect_hour_labels(df: DataFrame) -> set[str]:
    """Collect the distinct non-null hour labels in the `date_hour` column."""
    labels = filter_not_null(df, "date_hour").select("date_hour").distinct()
    return {row.date_hour for row in labels.collect()}


def in_hours(labels: Collection[str]) -> Column:
    """Return a predicate matching rows whose `date_hour` is in `labels`."""
    return F.col("date_hour").isin(sorted(labels))


def _time_span(labels: Collection[str]) -> Bounds | None:
    """Return the epoch-second bounds of the hours in `labels`, or None if they can't be derived."""
    try:
        hour_starts = [hour_start(label) for label in labels]
        start = min(hour_starts)
        end = max(hour_starts) + HOUR
    except ValueError:
        return None
    return (start, end) if end < 2**63 else None


def _candidate_partitions(label: str) -> Iterator[tuple[str, int]]:
    """Yield the (date, hour) pairs a label could represent. '--' may indicate a negative hour."""
    if match := re.fullmatch(r"(.*)-([0-9]{1,19})", label, re.DOTALL):
        date, hour = match[1], int(match[2])
        if hour < 2**63:
            yield date, hour
        if date.endswith("-") and hour <= 2**63:
            yield date[:-1], -hour


def read_legs_for_hours(
    spark: SparkSession, inputs: Inputs, labels: Collection[str]
) -> DataFrame:
    """Read one leg per call row whose partition date and hour match one of `labels`."""
    partitions = [
        partition for label in labels for partition in _candidate_partitions(label)
    ]
    predicate = F.col("part_date").isin(sorted({date for date, _ in partitions}))
    predicate &= F.col("part_hour").isin(sorted({hour for _, hour in partitions}))
    columns = (*CALL_COLUMNS, *CALL_PARTITION)
    calls = read_feed(spark, inputs, CALLS, predicate, columns, _time_span(labels))
    return extract_call_legs(calls).filter(in_hours(labels))


def read_events_for_hours(
    spark: SparkSession,
    inputs: Inputs,
    labels: Collection[str],
    feed: Feed = EVENTS,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Read the events whose `date_hour` is in `labels`."""
    return read_feed(spark, inputs, feed, in_hours(labels), columns, _time_span(labels))


def read_call_legs_hour(
    spark: SparkSession,
    inputs: Inputs,
    date: str = SAMPLE_DATE,
    hour: int = SAMPLE_HOUR,
) -> DataFrame:
    """Read check: return one hour of call legs with the columns required for detection."""
    predicate = (F.col("part_date") == date) & (F.col("part_hour") == hour)
    calls = read_feed(
        spark, inputs, CALLS, predicate, CALL_COLUMNS, _time_span([f"{date}-{hour}"])
    )
    logger.info("%s matches its declared schema; read as %s", CALLS.name, calls.dtypes)
    return calls


def read_bearer_events_hour(
    spark: SparkSession,
    inputs: Inputs,
    date: str = SAMPLE_DATE,
    hour: int = SAMPLE_HOUR,
) -> DataFrame:
    """Read check: return the type, phone number, time and label of one hour's bearer events."""
    columns = ("event_id", "msisdn", "event_time", "date_hour")
    events = read_events_for_hours(spark, inputs, [f"{date}-{hour}"], columns=columns)
    logger.info(
        "%s matches its declared schema; read as %s", EVENTS.name, events.dtypes
    )
    return events
