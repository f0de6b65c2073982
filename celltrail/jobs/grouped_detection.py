"""Run detection on the bucketed tables written by `group_by_subscriber`, without reshuffling them.

Detection normally shuffles every event to join it with its subscriber's legs. Bucketing does that
shuffle once up front, which helps when shuffles are the bottleneck and the same period is processed
repeatedly, for example with different tolerances.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.calls import date_hour
from celltrail.jobs.detection import detection_table
from celltrail.jobs.loads import (
    NUM_BUCKETS,
    group_by_subscriber,
    subscriber_bucketed_tables,
)
from celltrail.operators.rows import union_by_name
from celltrail.plans.detection import Variant, detect_leg_cells
from celltrail.session import session_options, get_shuffle_partitions
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable
from celltrail.sources.feeds import Inputs

# Lets a join on subscriber, hour and time slot reuse bucketing by subscriber alone.
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def detect_from_groups(
    spark: SparkSession,
    settings: Settings,
    groups: int = NUM_BUCKETS,
    variant: Variant = Variant.TIGHTEST,
    table_name: str = "cell_detect_grouped",
) -> PartitionedTable:
    """Run detection for all hours in the bucketed tables and overwrite the result table.

    Each bucket is joined by one task, without a shuffle. Skewed subscribers would make that task a
    straggler, so only their rows are shuffled, by time slot. Files are sorted by subscriber, so the
    skewed and non-skewed scans each skip row groups that contain only the other's rows.
    """
    events, calls = subscriber_bucketed_tables(spark, settings, groups)
    if not (events.is_whole() and calls.is_whole()):
        raise ValueError(
            f"first store both feeds in {groups} groups with group_by_subscriber"
        )
    skewed_keys = sorted(events.heavy_keys() | calls.heavy_keys())

    def detect(calls_df: DataFrame, events_df: DataFrame, skewed: bool) -> DataFrame:
        def filter_by_skew(df: DataFrame, phone_col: str) -> DataFrame:
            is_skewed_key = F.col(phone_col).isin(skewed_keys)
            return df.filter(is_skewed_key if skewed else ~is_skewed_key)

        legs = filter_by_skew(calls_df, calls.key).select("*", date_hour())
        radio_events = filter_by_skew(events_df, events.key)
        return detect_leg_cells(
            legs, radio_events, variant, settings.tolerance, count_copies=skewed
        )

    cells = detect(calls.read(), events.read(), skewed=False)
    if skewed_keys:
        cells = union_by_name(
            cells, detect(calls.read_files(), events.read_files(), skewed=True)
        )
    table = detection_table(spark, settings, table_name)
    with session_options(spark, _COPARTITION_CONF):
        table.replace_and_record(cells, "grouped")
    return table


def cell_detect_from_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cells detected for all calls after bucketing both feeds by subscriber.

    A trial run of `group_by_subscriber` and `detect_from_groups`, with one bucket per shuffle
    partition.
    """
    settings = Settings.trial(spark, inputs)
    num_buckets = get_shuffle_partitions(spark)
    group_by_subscriber(spark, settings, num_buckets)
    return detect_from_groups(spark, settings, num_buckets).read()
