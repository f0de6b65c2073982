"""Test which hourly partitions detection jobs write, preserve and clear. All data is synthetic."""

from dataclasses import replace

import pytest

from celltrail.jobs import detection, loads, refresh
from celltrail.jobs.grouped_detection import detect_from_groups
from celltrail.jobs.refresh import ChangeSources, refresh_hours, get_rerun_hours
from celltrail.plans.detection import Variant
from celltrail.sinks.tables import PartitionedTable
from tests.support import (
    make_call,
    list_data_files,
    make_events,
    collect_rows,
    side_table,
    stopped_at,
    collect_sorted_values,
    write_feeds,
)


def write_hourly_calls(settings, *labels):
    """Write one call and two matching events per hour label, using the hour as the call ID."""
    legs, events = [], []
    for label in labels:
        day, _, hour = label.rpartition("-")
        legs.append(make_call(int(hour), 100, 102, "a", hour=int(hour), part_date=day))
        events += make_events("a", "A1@99 D2@102", label)
    write_feeds(settings.inputs, sip_invite=legs, ebs=events)


def make_window_reversing_event(label):
    """Build an activation that reverses the window of the hour's call from `write_hourly_calls`."""
    return make_events("a", "A3@103", label, batch_no=1)


def count_rows_by_hour(table) -> dict:
    return dict(
        table.spark.table(table.sql_name).groupBy("date_hour").count().collect()
    )


def test_hourly_job_overwrites_only_its_target_table(spark, settings):
    write_hourly_calls(settings, "2023-10-01-5", "2023-10-01-6")
    hour_5_settings = replace(settings, date="2023-10-01", hour=5)
    pairs = detection.detect_hour(spark, hour_5_settings, Variant.PAIRS)
    detection.detect_hour(spark, hour_5_settings)
    tightest = detection.detect_hour(spark, replace(hour_5_settings, hour=6))

    assert (pairs.name, count_rows_by_hour(pairs)) == (
        "cell_detect_02",
        {"2023-10-01-5": 2},
    )
    assert (tightest.name, count_rows_by_hour(tightest)) == (
        "cell_detect_01",
        {"2023-10-01-6": 2},
    )
    assert collect_rows(side_table(pairs, "writes")) == {
        ("2023-10-01-5", 2, "hourly-2023-10-01-5"): 1
    }
    assert (
        count_rows_by_hour(
            detection.detect_hour(spark, replace(hour_5_settings, tolerance=0))
        )
        == {}
    )


def test_hourly_job_requires_date_and_hour(spark, settings):
    with pytest.raises(ValueError, match="date and hour"):
        detection.detect_hour(spark, settings)


def test_daily_job_retry_reprocesses_only_unfinished_days(spark, settings):
    labels = ["2023-10-01-5", "2023-10-02-6", "2023-10-02-7", "2023-10-03-8"]
    write_hourly_calls(settings, *labels)
    with stopped_at(
        PartitionedTable, "mark_done", lambda _, commit_id: commit_id.endswith("10-02")
    ):
        detection.detect_days(spark, settings)
    table = detection.detection_table(spark, settings, "cell_detect_01")
    committed_files = list_data_files(table, "date_hour=2023-10-01-5")

    table = detection.detect_days(spark, settings, last_day="2023-10-02")
    assert committed_files and committed_files < list_data_files(table)
    assert count_rows_by_hour(table) == dict.fromkeys(labels[:3], 2)
    assert collect_rows(side_table(table, "writes"), "commit_id", "rows_written") == {
        ("daily-2023-10-01", 2): 1,
        ("daily-2023-10-02", 2): 2,
    }


def test_new_run_id_reprocesses_completed_day(spark, settings):
    write_hourly_calls(settings, "2023-10-01-5", "2023-10-01-6")
    detection.detect_days(spark, settings)
    write_feeds(settings.inputs, ebs=make_window_reversing_event("2023-10-01-6"))
    table = detection.detect_days(
        spark, settings, "2023-10-01", "2023-10-01", run_id="again"
    )
    assert count_rows_by_hour(table) == {"2023-10-01-5": 2}


def test_backfill_compares_hours_chronologically_and_clears_stale_partitions(
    spark, settings
):
    labels = [f"2023-10-01-{hour}" for hour in (1, 9, 10, 11)]
    write_hourly_calls(settings, *labels)
    detection.backfill(spark, settings, variant=Variant.TIGHTEST)
    write_feeds(
        settings.inputs,
        ebs=[row for label in labels for row in make_window_reversing_event(label)],
    )

    table = detection.backfill(
        spark, settings, "2023-10-01-9", "2023-10-01-10", Variant.TIGHTEST
    )
    assert count_rows_by_hour(table) == {"2023-10-01-1": 2, "2023-10-01-11": 2}


def test_late_events_refresh_only_affected_partitions(spark, settings):
    write_hourly_calls(settings, "2023-10-01-5", "2023-10-01-6", "2023-10-01-7")
    unchanged_files = list_data_files(
        detection.detect_all(spark, settings), "date_hour=2023-10-01-7"
    )
    late_events = make_events("a", "R9@100", batch_no=1) + make_window_reversing_event(
        "2023-10-01-6"
    )
    write_feeds(settings.inputs, ebs_late=late_events)

    with stopped_at(PartitionedTable, "_empty"):
        refresh_hours(spark, settings, ChangeSources.LATE_EVENTS)
    table = refresh_hours(spark, settings, ChangeSources.LATE_EVENTS)
    assert count_rows_by_hour(table) == {"2023-10-01-5": 3, "2023-10-01-7": 2}
    assert get_rerun_hours(table) == {"2023-10-01-5", "2023-10-01-6"}
    assert unchanged_files and unchanged_files < list_data_files(table)


def test_correction_moves_leg_between_partitions(spark, settings):
    write_hourly_calls(settings, "2023-10-01-5", "2023-10-01-6", "2023-10-01-7")
    unchanged_files = list_data_files(
        detection.detect_all(spark, settings), "date_hour=2023-10-01-7"
    )
    latest_update = make_call(5, 100, 102, "a", hour=6, ts=2, batch_no=1)
    stale_update = make_call(5, 100, 102, "a", hour=7, ts=1, batch_no=2)
    write_feeds(settings.inputs, sip_invite_updates=[latest_update, stale_update])

    with stopped_at(PartitionedTable, "_empty"):
        refresh_hours(spark, settings, ChangeSources.CORRECTIONS)
    table = refresh_hours(spark, settings, ChangeSources.CORRECTIONS)
    assert count_rows_by_hour(table) == {"2023-10-01-6": 4, "2023-10-01-7": 2}
    assert unchanged_files and unchanged_files < list_data_files(table)


def test_refresh_applies_new_batches_without_reverting_earlier_ones(spark, settings):
    write_hourly_calls(settings, *(f"2023-10-01-{hour}" for hour in (5, 6, 7, 8)))
    detection.detect_all(spark, settings)
    late_events = [
        row
        for hour in (7, 8)
        for row in make_events("a", "R9@100", f"2023-10-01-{hour}")
    ]
    write_feeds(
        settings.inputs,
        ebs_late=[{**row, "batch_no": 1} for row in late_events],
        sip_invite_updates=[make_call(5, 100, 102, "a", hour=6, ts=1, batch_no=1)],
    )
    unchanged_files = list_data_files(
        refresh_hours(spark, settings), "date_hour=2023-10-01-8"
    )

    second_update = make_call(5, 100, 102, "a", hour=7, ts=2, batch_no=2)
    write_feeds(settings.inputs, sip_invite_updates=[second_update])
    table = refresh_hours(spark, settings)
    assert count_rows_by_hour(table) == {
        "2023-10-01-6": 2,
        "2023-10-01-7": 6,
        "2023-10-01-8": 3,
    }
    assert unchanged_files and unchanged_files < list_data_files(
        table
    ) == list_data_files(refresh_hours(spark, settings))


def test_failed_refresh_leaves_no_stale_rows_after_newer_correction(spark, settings):
    write_hourly_calls(settings, *(f"2023-10-01-{hour}" for hour in (5, 6, 7)))
    detection.detect_all(spark, settings)
    write_feeds(
        settings.inputs,
        sip_invite_updates=[make_call(5, 100, 102, "a", 6, ts=1, batch_no=1)],
    )
    with stopped_at(PartitionedTable, "mark_done"):
        refresh_hours(spark, settings)

    write_feeds(
        settings.inputs,
        sip_invite_updates=[make_call(5, 100, 102, "a", 7, ts=2, batch_no=2)],
    )
    assert count_rows_by_hour(refresh_hours(spark, settings)) == {
        "2023-10-01-6": 2,
        "2023-10-01-7": 4,
    }


def test_daily_schedule_preserves_changes_that_arrive_a_day_early(
    spark, settings, monkeypatch
):
    write_hourly_calls(settings, "2023-10-01-5", "2023-10-02-6", "2023-10-02-7")
    update = make_call(
        7, 100, 102, "a", hour=6, part_date="2023-10-02", ts=1, batch_no=1
    )
    late_events = make_events("a", "R9@100", "2023-10-02-6", batch_no=1)
    write_feeds(settings.inputs, ebs_late=late_events, sip_invite_updates=[update])
    for day in ("2023-10-01", "2023-10-02"):
        detection.detect_days(spark, settings, day, day)
        table = refresh_hours(spark, settings)
    assert count_rows_by_hour(table) == {"2023-10-01-5": 2, "2023-10-02-6": 6}

    # Without new data, the refresh is a no-op: no joins and no writes.
    files = list_data_files(table)
    monkeypatch.delattr(refresh, "_corrected_hours")
    monkeypatch.delattr(refresh, "detect_leg_cells")
    assert list_data_files(refresh_hours(spark, settings)) == files


def test_refresh_reprocesses_batch_with_new_rows(spark, settings, caplog):
    write_hourly_calls(settings, *(f"2023-10-01-{hour}" for hour in (5, 6, 7)))
    detection.detect_all(spark, settings)
    for hour in (6, 7):
        late_events = make_events("a", "R9@100", "2023-10-01-7", batch_no=hour)
        update = make_call(5, 100, 102, "a", hour, ts=hour, batch_no=1)
        write_feeds(settings.inputs, ebs_late=late_events, sip_invite_updates=[update])
        table = refresh_hours(spark, settings)
    assert count_rows_by_hour(table) == {"2023-10-01-6": 2, "2023-10-01-7": 8}
    assert "refresh-corrections-1 has changed to 2 rows" in caplog.text


def test_grouped_detection_requires_grouped_feeds_and_supports_both_variants(
    spark, settings
):
    write_hourly_calls(settings, "2023-10-01-5")
    with pytest.raises(ValueError, match="first store both feeds in 4 groups"):
        detect_from_groups(spark, settings)

    events = (
        make_events("fleet", "A1@99 A1@100 D1@200")
        + make_events("fleet", "R1@150") * 50
    )
    write_feeds(
        settings.inputs, sip_invite=[make_call(1, 100, 200, "fleet")] * 20, ebs=events
    )
    loads.group_by_subscriber(spark, settings)
    table = detect_from_groups(spark, settings, variant=Variant.PAIRS)
    assert collect_rows(table.read(), "msisdn") == {
        ("a",): 2,
        ("fleet",): 20 * (53 + 52),
    }


def test_pipeline_resumes_from_first_unfinished_table(spark, settings):
    write_hourly_calls(settings, "2023-10-01-5")
    with stopped_at(
        PartitionedTable, "replace", lambda table, *_: table.name == "cell_detect_02"
    ):
        detection.load_and_detect(spark, settings)
    completed_tables = [
        loads.calls_table(spark, settings),
        detection.detection_table(spark, settings, "cell_detect_01"),
    ]
    files = [list_data_files(table) for table in completed_tables]

    tables = detection.load_and_detect(spark, settings)
    assert all(files) and files == [
        list_data_files(table) for table in completed_tables
    ]
    assert [count_rows_by_hour(table) for table in tables] == [{"2023-10-01-5": 2}] * 2
    assert collect_sorted_values(spark.table(f"{settings.database}.ebs"), "eci") == [
        1,
        2,
    ]
