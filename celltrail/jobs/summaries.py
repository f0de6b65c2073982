"""Jobs that write event summaries: hourly subscriber sketches and trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.plans.estimates import (
    estimate_area_subscribers,
    build_subscriber_sketches,
)
from celltrail.plans.journeys import MIN_DWELL_SECONDS, trip_matrix, trips
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable, PlainTable, overwrite_plain_table
from celltrail.sources.feeds import Inputs, read_events, filter_inputs_by_date

_LABEL_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"


def sketch_cells(
    spark: SparkSession,
    settings: Settings,
    day: str | None = None,
    table_name: str = "cell_hour_sketches",
) -> PartitionedTable:
    """Write a subscriber sketch per cell and hour for `day` (default: all days).

    Other days are unchanged. `estimate_area_subscribers` can merge any subset of the stored rows.
    """
    sketches = build_subscriber_sketches(
        read_events(spark, filter_inputs_by_date(settings.inputs, day, day))
    )
    label_date = F.regexp_substr("date_hour", F.lit(_LABEL_DATE))
    sketches_with_day = sketches.withColumn(
        "day", F.coalesce(label_date, F.lit("undated"))
    )
    table = PartitionedTable(
        settings.open_warehouse(spark), table_name, sketches_with_day.schema, ["day"]
    )
    table.replace(sketches_with_day, None if day is None else [(day,)])
    return table


def store_trips(
    spark: SparkSession, settings: Settings, min_stay: int = MIN_DWELL_SECONDS
) -> tuple[PlainTable, PlainTable]:
    """Overwrite the `trips` and `trip_matrix` tables, with `min_stay` as the minimum dwell time."""
    warehouse = settings.open_warehouse(spark)
    events = read_events(spark, settings.inputs)
    trips_table = overwrite_plain_table(warehouse, "trips", trips(events, min_stay))
    return trips_table, overwrite_plain_table(
        warehouse, "trip_matrix", trip_matrix(trips_table.read())
    )


def origin_destination_trips(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return trip and SIM counts and median travel time per site pair and local departure hour.

    Runs `store_trips` with trial settings.
    """
    return store_trips(spark, Settings.trial(spark, inputs))[1].read()


def approx_cell_subscribers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct subscribers per cell, per site and overall from the stored sketches.

    Runs `sketch_cells` with trial settings.
    """
    return estimate_area_subscribers(
        sketch_cells(spark, Settings.trial(spark, inputs)).read()
    )
