"""Streaming jobs produce the same tables regardless of batching, input order and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from celltrail.jobs.loads import register_events
from celltrail.schemas import CALLS, SchemaError
from celltrail.sinks.tables import PartitionedTable
from celltrail.sources.readers import TableSource
from celltrail.streaming import detection, loads, monitors, results_sql, sessions
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    HOUR_5,
    assert_matches_sql,
    make_call,
    list_data_files,
    make_events,
    make_feed_df,
    collect_rows,
    side_table,
    collect_sorted_values,
    write_feeds,
)

# Each entry is (job, streamed feeds, SQL for the expected result).
STREAMS = [
    (loads.follow_calls, ["sip_invite"], results_sql.LIVE_CALLS),
    (loads.follow_distinct_events, ["ebs", "ebs_late"], results_sql.DISTINCT_EVENTS),
    (loads.follow_call_corrections, ["sip_invite_updates"], results_sql.CURRENT_CALLS),
    (detection.follow_detection, ["sip_invite", "ebs"], results_sql.LIVE_CELLS),
    (detection.follow_call_starts, ["sip_invite", "ebs"], results_sql.START_CELLS),
    (monitors.follow_cell_load, ["ebs"], results_sql.CELL_LOAD),
    (monitors.follow_last_cells, ["ebs"], results_sql.LAST_CELLS),
    (monitors.follow_drop_alerts, ["sip_invite"], results_sql.DROP_WINDOWS),
    (sessions.follow_activity_sessions, ["ebs"], results_sql.ACTIVITY_SESSIONS),
]
PARTITION_COLUMNS = (
    "filed_under",
    "hour_start",
    "last_hour",
    "shard_of_1",
    "shard_of_32",
)
MIDNIGHT = 1_696_204_800


def read_without_partition_columns(table):
    return table.read().drop(*PARTITION_COLUMNS)


def fail_before_checkpoint_commit(monkeypatch, batch_number: int):
    """Make streams fail after writing the given batch but before its checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == batch_number:
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(
    ("job", "followed", "statement"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_out_of_order_and_replayed_batches_match_sql(
    spark, settings, monkeypatch, job, followed, statement
):
    feeds = generate_edge_case_feeds(seed=2)
    write_feeds(
        settings.inputs, **{**feeds, **{name: feeds[name][::2] for name in followed}}
    )
    job(spark, settings)

    write_feeds(settings.inputs, **{name: feeds[name][1::2] for name in followed})
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped by the test"
    ):
        fail_before_checkpoint_commit(patched, batch_number=1)
        job(spark, settings)

    result_df = job(spark, settings).read().drop(*PARTITION_COLUMNS)
    assert assert_matches_sql(result_df, settings.inputs, statement) > 0


def test_single_file_batches_are_committed_separately(spark, settings):
    for hour in (5, 6):
        write_feeds(
            settings.inputs,
            sip_invite=[make_call(1, 1, 2, "a", hour), make_call(None, 1, 2, "a")],
        )
    table = loads.follow_calls(spark, replace(settings, files_per_batch=1))
    assert collect_sorted_values(spark.table(table.sql_name), "part_hour") == [5, 6]
    assert list(
        collect_rows(side_table(table, "quarantine"), "commit_id").values()
    ) == [1, 1]


def test_stream_reads_initially_empty_partitioned_directory(spark, settings, tmp_path):
    feed_dir = tmp_path / "arriving" / "sip_invite.parquet"
    feed_dir.mkdir(parents=True)
    settings = replace(settings, inputs=feed_dir.parent)
    assert loads.follow_calls(spark, settings).read().count() == 0

    legs_df = make_feed_df(
        spark, CALLS, [make_call(1, 1, 2, "a"), make_call(2, 1, 2, "a", hour=6)]
    )
    legs_df.write.partitionBy("part_date", "part_hour").parquet(str(feed_dir), "append")
    assert collect_rows(loads.follow_calls(spark, settings).read()) == collect_rows(
        legs_df
    )


def test_stream_reads_catalog_table_until_stopped(spark, settings):
    inputs = {"ebs": TableSource(register_events(spark, settings).sql_name)}
    stream_settings = replace(settings, inputs=inputs, trigger_seconds=1)
    table_name = f"{settings.database}.subscriber_last_cell"

    def ingest_events(timeline: str) -> list:
        # Stage the file first so the running stream never sees a partial write.
        staging_dir = Path(
            write_feeds(Path(settings.inputs, timeline), ebs=make_events("a", timeline))
        )
        (file,) = (staging_dir / "ebs.parquet").iterdir()
        file.rename(Path(settings.inputs, "ebs.parquet", f"{timeline}.parquet"))
        # Wait twice: the first call may return based on a listing made before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_values(spark.table(table_name), "eci")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(monitors.follow_last_cells, spark, stream_settings)
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            assert query.name == table_name
            assert [ingest_events("A1@10"), ingest_events("R2@20")] == [[1], [2]]
        finally:
            query.stop()
    assert future.result().sql_name == table_name


def test_stream_fails_to_start_when_column_is_missing(spark, settings, tmp_path):
    make_feed_df(spark, CALLS, [{}]).drop("call_id").write.parquet(
        str(tmp_path / "sip_invite.parquet")
    )
    with pytest.raises(SchemaError, match="column call_id is missing"):
        loads.follow_calls(spark, replace(settings, inputs=tmp_path))


def test_late_bearer_event_retracts_rows_outside_narrowed_window(spark, settings):
    events = make_events("a", "A1@98 R2@99 D3@200")
    write_feeds(settings.inputs, sip_invite=[make_call(1, 100, 200, "a")], ebs=events)
    assert collect_sorted_values(
        detection.follow_detection(spark, settings).read(), "eci"
    ) == [1, 2, 3]
    write_feeds(settings.inputs, ebs=make_events("a", "A4@101"))
    assert collect_sorted_values(
        detection.follow_detection(spark, settings).read(), "eci"
    ) == [3, 4]


def test_batch_handles_new_hour_with_late_and_duplicate_events(spark, settings):
    def make_traffic(phone: str, hour: int) -> list[dict]:
        requests = " ".join(f"R2@{second}" for second in range(100, 2_000))
        return make_events(phone, f"A1@99 {requests} D3@2000", f"2023-10-01-{hour}")

    legs = [make_call(1, 100, 2_000, "a"), make_call(2, 100, 2_000, "b")]
    write_feeds(
        settings.inputs,
        sip_invite=legs,
        ebs=make_traffic("a", 5) + make_traffic("b", 5),
    )
    detection.follow_detection(spark, settings)

    late_events = make_events("a", "A4@101") * 2 + make_events("a", "R5@150") * 500
    write_feeds(
        settings.inputs,
        sip_invite=[make_call(3, 100, 2_000, "b", 6)],
        ebs=late_events + make_traffic("b", 6),
    )
    result_df = detection.follow_detection(spark, settings).read()
    assert (
        assert_matches_sql(result_df, settings.inputs, results_sql.LIVE_CELLS)
        == 3 * 1_902 + 500
    )


@pytest.mark.parametrize(
    ("job", "statement", "searched"),
    [
        (detection.follow_detection, results_sql.LIVE_CELLS, [4, 5]),
        (detection.follow_call_starts, results_sql.START_CELLS, [5, 4]),
    ],
    ids=["follow_detection", "follow_call_starts"],
)
def test_partition_lookup_scans_only_rows_with_malformed_labels(
    spark, settings, monkeypatch, job, statement, searched
):
    row_counts = []
    original_partitions_of = PartitionedTable.partitions_of
    malformed_label = "é-5"

    def counting_partitions_of(table, df):
        if "is_leg" in df.columns:
            row_counts.append(df.count())
        return original_partitions_of(table, df)

    monkeypatch.setattr(PartitionedTable, "partitions_of", counting_partitions_of)
    legs = [make_call(1, 100, 101, "a"), make_call(1, 100, 101, "a", part_date="é")]
    legs += [make_call(None, 100, 101, None), make_call(3, 100, 101, "a", hour=None)]
    events = [
        row
        for label in (HOUR_5, malformed_label, "", None)
        for row in make_events("a", "A1@99 D2@101", label)
    ]
    write_feeds(
        settings.inputs, sip_invite=legs * 2, ebs=events + make_events(None, "A1@99")
    )
    assert (
        assert_matches_sql(
            read_without_partition_columns(job(spark, settings)),
            settings.inputs,
            statement,
        )
        > 0
    )

    # These activations invert both windows, removing every detection row for their hours.
    write_feeds(
        settings.inputs,
        ebs=make_events("a", "A3@103") + make_events("a", "A3@103", malformed_label),
    )
    assert_matches_sql(
        read_without_partition_columns(job(spark, settings)), settings.inputs, statement
    )
    assert row_counts == searched


def test_moving_leg_to_another_hour_drops_empty_partition(spark, settings):
    write_feeds(
        settings.inputs,
        sip_invite=[make_call(1, 1, 2, "a")],
        sip_invite_updates=[make_call(1, 1, 2, "a", hour=6, ts=9, batch_no=1)],
    )
    table = loads.follow_call_corrections(spark, settings)
    assert table.partitions() == [("2023-10-01", 6)]
    assert len(list_data_files(table)) == 1


def test_late_event_merges_two_sessions_without_rewriting_others(spark, settings):
    def make_cell_events(eci: int, *seconds: int) -> list[dict]:
        return make_events(
            "a", " ".join(f"R{eci}@{MIDNIGHT + second}" for second in seconds)
        )

    write_feeds(
        settings.inputs,
        ebs=make_cell_events(1, 3_500, 90_000)
        + make_cell_events(2, *range(4_100, 20_001, 300)),
    )
    initial_table = sessions.follow_activity_sessions(spark, settings)
    assert initial_table.read().count() == 3
    untouched_files = list_data_files(initial_table, f"last_hour={MIDNIGHT + 90_000}")

    write_feeds(settings.inputs, ebs=make_cell_events(1, 3_800))
    table = sessions.follow_activity_sessions(spark, settings)
    assert collect_rows(
        table.read(), "first_time", "last_time", "event_rows", "cells"
    ) == Counter(
        [
            (MIDNIGHT + 3_500, MIDNIGHT + 20_000, 56, 2),
            (MIDNIGHT + 90_000, MIDNIGHT + 90_000, 1, 1),
        ]
    )
    assert untouched_files and untouched_files < list_data_files(table)


@pytest.mark.parametrize(
    ("job", "most"),
    [(loads.follow_distinct_events, 16), (monitors.follow_cell_load, 1)],
)
def test_partition_count_is_bounded_for_invalid_labels_and_timestamps(
    spark, settings, job, most
):
    # Synthetic rows with millisecond timestamps and labels too long for a directory name.
    invalid_events = [
        {
            "eci": 1,
            "event_time": (MIDNIGHT + second) * 1_000,
            "date_hour": f"{second}" * 300,
        }
        for second in range(50)
    ]
    write_feeds(settings.inputs, ebs=invalid_events)
    table = job(spark, settings)
    assert table.read().count() == 50 and len(table.partitions()) <= most


@pytest.mark.parametrize(
    "job",
    [
        loads.follow_distinct_events,
        loads.follow_call_corrections,
        detection.follow_detection,
        monitors.follow_last_cells,
    ],
)
def test_small_batch_reads_and_rewrites_small_fraction_of_table(
    spark, settings, monkeypatch, job
):
    def make_traffic(call_id: int) -> tuple[dict, list[dict]]:
        hour = call_id % 20
        start = MIDNIGHT + 3_600 * hour
        phone = str(call_id)
        events = make_events(phone, f"A1@{start} D2@{start + 9}", f"2023-10-01-{hour}")
        unlabelled_events = make_events(phone, f"R3@{start}", None)
        return (
            make_call(call_id, start, start + 9, phone, hour),
            events + unlabelled_events,
        )

    legs, events_by_leg = zip(*map(make_traffic, range(2_000)))
    write_feeds(
        settings.inputs,
        sip_invite=legs,
        ebs=[row for rows in events_by_leg for row in rows],
    )
    files_before = list_data_files(job(spark, settings))
    row_counts = []
    original_read = PartitionedTable.read

    def counting_read(table, partitions=None):
        row_counts.append(original_read(table, partitions).count())
        return original_read(table, partitions)

    correction = {**legs[7], "part_hour": 8, "ts": 1, "batch_no": 1}
    write_feeds(
        settings.inputs, ebs=events_by_leg[7][1:], sip_invite_updates=[correction]
    )
    monkeypatch.setattr(PartitionedTable, "read", counting_read)
    untouched_files = files_before & list_data_files(job(spark, settings))
    assert 0 < sum(row_counts) < 600 and len(untouched_files) >= 0.9 * len(files_before)
