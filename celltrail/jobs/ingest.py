"""Jobs that ingest CSV exports into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.schemas import CALL_LINES, CALLS, EVENT_LINES, EVENTS, Feed
from celltrail.settings import Settings
from celltrail.sinks.tables import PlainTable, overwrite_plain_table
from celltrail.sources.csv_exports import parse_valid_rows, get_rejected_lines
from celltrail.sources.feeds import Inputs, read_feed


def _ingest(
    spark: SparkSession, settings: Settings, source_feed: Feed, target_feed: Feed
) -> PlainTable:
    lines = read_feed(spark, settings.inputs, source_feed)
    valid_df = parse_valid_rows(lines, target_feed.schema)
    table = overwrite_plain_table(
        settings.open_warehouse(spark), f"{target_feed.name}_from_csv", valid_df
    )
    table.log("quarantine", "ingest", get_rejected_lines(lines, target_feed.schema))
    return table


def ingest_calls(spark: SparkSession, settings: Settings) -> PlainTable:
    """Overwrite `sip_invite_from_csv` with the export's valid lines and quarantine the rest."""
    return _ingest(spark, settings, CALL_LINES, CALLS)


def ingest_events(spark: SparkSession, settings: Settings) -> PlainTable:
    """Overwrite `ebs_from_csv` with the export's valid lines and quarantine the rest."""
    return _ingest(spark, settings, EVENT_LINES, EVENTS)


def ingest_call_legs_csv(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return typed call legs from a CSV export, quarantining invalid lines.

    A trial run of `ingest_calls`. Phone numbers are kept as strings.
    """
    return ingest_calls(spark, Settings.trial(spark, inputs)).read()


def ingest_bearer_events_csv(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return typed events from a CSV export, quarantining invalid lines.

    A trial run of `ingest_events`. Phone numbers are kept as strings.
    """
    return ingest_events(spark, Settings.trial(spark, inputs)).read()
