"""Query plans under cluster-like conditions: broadcast joins are disabled and one key is hot.

The feeds are synthetic. One phone number, one SIM and one cell each hold a third of the rows.
"""

import re
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from celltrail.jobs import grouped_detection, hours, loads
from celltrail.operators import joins
from celltrail.operators.joins import interval_join, lookup_join
from celltrail.operators.merge import upsert
from celltrail.operators.rows import find_new_rows
from celltrail.plans import (
    calls,
    cells,
    clocks,
    detection,
    diagnostics,
    estimates,
    located_calls,
    mobility,
    subscribers,
)
from celltrail.schemas import ACTIVATE, CALLS, DEACTIVATE, EVENTS
from celltrail.session import session_options
from celltrail.sinks.tables import PartitionedTable
from celltrail.sources.feeds import read_calls, read_events
from celltrail.streaming.detection import follow_detection
from celltrail.streaming.loads import follow_distinct_events
from tests.support import (
    HOUR_5,
    make_call,
    make_events,
    make_feed_df,
    get_physical_plan,
    collect_sorted_values,
)

CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}
NUM_LEGS = 20_000


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with session_options(spark, CLUSTER_CONF):
        yield


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    def skewed_key(cardinality: int):
        return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % cardinality)

    phone = skewed_key(997).cast("string")
    start = F.pmod(F.xxhash64("id"), F.lit(200_000)) + 1
    column_exprs = {
        "call_id": F.col("id"),
        "start_ts": start,
        "answer_ts": start + 1,
        "end_call_ts": start + 20,
        "from_phone_enc": phone,
        "to_phone_enc": F.col("id") % 991,
        "call_type": F.lit("MO"),
        "part_date": F.lit("2023-10-01"),
        "part_hour": F.lit(5),
    }
    ids_df = spark.range(NUM_LEGS, numPartitions=8)
    input_dir = tmp_path_factory.mktemp("hot")
    ids_df.select(
        *(
            column_exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in CALLS.schema
        )
    ).write.parquet(str(input_dir / "sip_invite.parquet"))
    ids_df.select("id", F.posexplode(F.lit([ACTIVATE, "request", DEACTIVATE]))).select(
        F.col("col").alias("event_id"),
        phone.alias("msisdn"),
        skewed_key(997).alias("imsi"),
        (skewed_key(211) * (1 + F.col("pos"))).alias("eci"),
        (start + 10 * F.col("pos")).alias("event_time"),
        F.lit(HOUR_5).alias("date_hour"),
    ).write.parquet(str(input_dir / "ebs.parquet"))
    return str(input_dir)


def measure_shuffle_sizes(df) -> list[list[int]]:
    """Run a DataFrame and return the bytes per partition of each of its shuffles."""

    def iter_shuffle_sizes(node) -> Iterator[list[int]]:
        if node.nodeName() == "ShuffleQueryStage":
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_sizes(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(iter_shuffle_sizes(plan.executedPlan()))


def measure_shuffle_skew(df) -> float:
    """Return the size of the largest shuffle partition as a fraction of the largest shuffle."""
    sizes = measure_shuffle_sizes(df)
    return max(map(max, sizes)) / max(map(sum, sizes))


def make_call_with_many_events(spark):
    """Build feeds for a leg with one handover and many events inside and outside its window."""
    timeline = [
        "A1@0",
        *(f"R1@{second}" for second in range(NUM_LEGS)),
        "R2@4999",
        "D2@5000",
    ]
    events = make_events("a", " ".join(item for item in timeline if item != "R1@5000"))
    return make_feed_df(spark, CALLS, [make_call(1, 0, 5_000, "a")]), make_feed_df(
        spark, EVENTS, events
    )


def test_skew_metric_detects_repartition_by_subscriber(spark, hot_tables):
    assert (
        measure_shuffle_skew(read_events(spark, hot_tables).repartition("msisdn"))
        > 0.25
    )


@pytest.mark.parametrize(
    "report",
    [
        detection.bearer_windows_pairs,
        detection.cell_detect_cross_hour,
        diagnostics.orphan_bearer_edges,
        diagnostics.call_last_known_cell,
        diagnostics.compare_detection_variants,
        clocks.site_clock_offsets,
        diagnostics.tolerance_sweep,
        located_calls.call_cell_paths,
        located_calls.cell_call_traffic,
        located_calls.cell_drop_rates,
        located_calls.cell_to_cell_call_flows,
        calls.overlapping_call_legs,
        calls.peak_concurrent_calls,
        cells.cell_busy_hours,
        mobility.ping_pong_cell_pairs,
        subscribers.bearer_sessions,
        subscribers.sim_history,
        subscribers.subscriber_daily_usage,
        subscribers.subscriber_home_work_cells,
    ],
)
def test_hot_key_does_not_skew_shuffles(spark, hot_tables, monkeypatch, report):
    # Disable materialisation, which would hide intermediate steps from the plan.
    for module in (joins, located_calls):
        monkeypatch.setattr(module, "materialise", lambda df: df)
    result_df = report(spark, hot_tables)
    assert not re.search(
        "CartesianProduct|NestedLoop|Broadcast|Python", get_physical_plan(result_df)
    )
    assert measure_shuffle_skew(result_df) < 0.15


@pytest.mark.parametrize("variant", detection.Variant)
def test_feeds_are_not_broadcast_even_below_threshold(spark, hot_tables, variant):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        feeds = read_calls(spark, hot_tables), read_events(spark, hot_tables)
        plan = get_physical_plan(detection.detect_cells(*feeds, variant))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_interval_join_avoids_bucket_collisions_for_one_key_over_a_year(spark):
    # Timestamps are 2 ** 18 seconds apart, so they would all collide modulo 4,096 time buckets.
    times_df = spark.range(120 * 50).select(
        F.lit("a").alias("key"), (F.col("id") % 120 * 2**18)
    )
    points_df = times_df.toDF("key", "seen")
    intervals_df = points_df.select("key", "seen", F.col("seen") + 9).toDF(
        "key", "since", "until"
    )
    assert (
        measure_shuffle_skew(
            interval_join(intervals_df, points_df, ["key"], "since", "until", "seen")
        )
        < 0.15
    )


def test_sim_sequence_avoids_skew_for_number_with_many_sims(spark):
    events_df = spark.range(1, 40_000).select(
        F.lit("1").alias("msisdn"),
        F.col("id").alias("imsi"),
        (F.col("id") * 9).alias("event_time"),
    )
    assert measure_shuffle_skew(subscribers.build_sim_sequence(events_df)) < 0.15


def test_hot_key_legs_join_once_per_cell_not_per_event(spark, monkeypatch):
    legs = [
        make_call(call_id, call_id % 100, 300 + call_id % 7, "a")
        for call_id in range(2_000)
    ]
    edges = [f"A1@{second}" for second in range(100)] + [
        f"D5@{300 + offset}" for offset in range(7)
    ]
    timeline = " ".join(
        edges + [f"R{max(1, second // 50)}@{second}" for second in range(300)]
    )
    feeds = make_feed_df(spark, CALLS, legs), make_feed_df(
        spark, EVENTS, make_events("a", timeline) * 50
    )

    joined_dfs = []
    original_join = located_calls.events_in_windows
    monkeypatch.setattr(
        located_calls,
        "events_in_windows",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    assert located_calls.cell_paths(*feeds).filter("handovers = 4").count() == 2_000
    assert joined_dfs[0].count() <= 5 * 2_000

    windows_df = detection.tightest_windows(
        detection.extract_call_legs(feeds[0]), feeds[1]
    )
    events_df = (
        detection.subscriber_events(feeds[1]).drop("event_id", "imsi").distinct()
    )
    assert located_calls.find_first_visits(windows_df, events_df).count() <= 5 * 100


def test_lookup_join_splits_skewed_partition(spark, hot_tables):
    events_df = read_events(spark, hot_tables)
    result_df = lookup_join(events_df, events_df.groupBy("msisdn").count(), ["msisdn"])
    measure_shuffle_sizes(result_df)
    assert "Join(skew=true)" in get_physical_plan(result_df)


def test_upsert_of_small_batch_from_large_feed_avoids_shuffle(spark, hot_tables):
    target_df = read_calls(spark, hot_tables)
    source_df = read_calls(spark, hot_tables)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        batch_df = source_df.filter(F.col("call_id") < 10)
        merged_df = upsert(
            target_df, batch_df, ["call_id"], ["start_ts"], measure_batch=True
        )
        assert measure_shuffle_sizes(merged_df) == []
    assert merged_df.count() == NUM_LEGS


def test_sketch_shuffles_fraction_of_input(spark, hot_tables):
    (sketch_sizes,) = measure_shuffle_sizes(
        estimates.approx_heavy_subscribers(spark, hot_tables)
    )
    (input_sizes,) = measure_shuffle_sizes(
        read_events(spark, hot_tables).repartition("msisdn")
    )
    assert sum(sketch_sizes) < sum(input_sizes) / 5


def test_hourly_reads_push_down_filters_and_prune_columns(spark, hot_tables):
    plan = get_physical_plan(hours.read_events_for_hours(spark, hot_tables, [HOUR_5]))
    assert f"EqualTo(date_hour,{HOUR_5})" in plan and "imsi" not in plan
    plan = get_physical_plan(hours.read_legs_for_hours(spark, hot_tables, [HOUR_5]))
    assert "EqualTo(part_date,2023-10-01), EqualTo(part_hour,5)" in plan
    assert "stop_reason" not in plan


def test_grouped_detection_shuffles_only_heavy_subscribers(
    spark, settings, hot_tables, monkeypatch
):
    settings = replace(settings, inputs=hot_tables)
    plans = []

    def capture_plan(table, df, commit_id):
        plans.append(df._jdf.queryExecution().executedPlan().executedPlan())

    loads.group_by_subscriber(spark, settings)
    monkeypatch.setattr(PartitionedTable, "replace_and_record", capture_plan)
    grouped_detection.detect_from_groups(spark, settings)

    regular_plan, heavy_plan = (
        plans[0].children().apply(i).toString() for i in range(2)
    )
    assert regular_plan.count("SortMergeJoin") == 2 and "Exchange" not in regular_plan
    assert "Not(EqualTo(msisdn,0))" in regular_plan or "NOT (msisdn" in regular_plan
    assert "Exchange" in heavy_plan


def test_deduplication_parallelism_scales_with_batch_size(
    spark, settings, hot_tables, monkeypatch
):
    sizes = []
    monkeypatch.setattr("celltrail.operators.rows.ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(
        PartitionedTable,
        "append",
        lambda _, df, __: sizes.extend(measure_shuffle_sizes(df)),
    )
    read_events(spark, hot_tables).write.parquet(
        f"{settings.inputs}/ebs.parquet", "append"
    )
    follow_distinct_events(spark, settings)
    assert max(map(max, sizes)) < max(map(sum, sizes)) * 1_250 / (3 * NUM_LEGS)


def test_find_new_rows_deduplicates_before_shuffle(spark):
    value_col = F.when(F.col("id") % 3 > 0, F.col("id")).alias("value")
    df = spark.range(NUM_LEGS).select(value_col)
    assert sum(
        map(sum, measure_shuffle_sizes(find_new_rows(df, df.limit(0))))
    ) < 1.1 * sum(
        map(sum, measure_shuffle_sizes(find_new_rows(df.dropna(), df.limit(0))))
    )
    unique_values = [number for number in range(NUM_LEGS) if number % 3]
    assert collect_sorted_values(find_new_rows(df.union(df), df.limit(0)), "value") == [
        None,
        *unique_values,
    ]
    assert (
        collect_sorted_values(
            find_new_rows(df, spark.range(3).select(value_col)), "value"
        )
        == unique_values[2:]
    )


def test_streaming_detection_shuffles_events_of_new_hours_once(
    spark, settings, monkeypatch
):
    legs_df, events_df = make_call_with_many_events(spark)
    legs_df.write.parquet(f"{settings.inputs}/sip_invite.parquet", "append")
    events_df.write.parquet(f"{settings.inputs}/ebs.parquet", "append")
    sizes = []
    monkeypatch.setattr(
        PartitionedTable,
        "rewrite",
        lambda *args: sizes.extend(measure_shuffle_sizes(args[1])),
    )
    follow_detection(spark, settings)
    assert (
        0
        < sum(map(sum, sizes))
        < 1.5 * sum(*measure_shuffle_sizes(events_df.repartition("msisdn")))
    )


@pytest.mark.parametrize(
    "report", [located_calls.call_traffic, located_calls.cell_paths]
)
def test_redundant_events_are_shuffled_once(spark, monkeypatch, report):
    sizes = []
    original_materialise = located_calls.materialise
    monkeypatch.setattr(
        located_calls,
        "materialise",
        lambda df: sizes.extend(measure_shuffle_sizes(df)) or original_materialise(df),
    )
    legs_df, events_df = make_call_with_many_events(spark)
    sizes.extend(measure_shuffle_sizes(report(legs_df, events_df)))
    assert sum(map(sum, sizes)) < sum(
        *measure_shuffle_sizes(events_df.repartition("msisdn"))
    )
