"""Test deliveries, retention, erasure and catalog recovery, including interrupted runs. All data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from celltrail.folders import generate_unique_name
from celltrail.jobs import detection, loads, upkeep, upserts
from celltrail.jobs.deliveries import load_deliveries
from celltrail.jobs.erasure import erase_numbers
from celltrail.sinks.tables import PartitionedTable
from tests.support import (
    HOUR_5,
    make_call,
    list_data_files,
    make_events,
    collect_rows,
    side_table,
    stopped_at,
    make_df,
    collect_sorted_values,
    write_feeds,
)


def test_deliveries_are_upcast_or_rejected_on_schema_mismatch(
    spark, settings, tmp_path
):
    valid_columns = {
        "ts": [5],
        "email": ["e"],
        "name": ["n"],
        "user_id": pa.array([1], pa.int32()),
    }
    deliveries = {
        "narrow": valid_columns,
        "numbers": {**valid_columns, "name": [7]},
        "short": {"user_id": [1]},
    }
    for name, columns in deliveries.items():
        (tmp_path / "sent" / name).mkdir(parents=True)
        pq.write_table(pa.table(columns), tmp_path / "sent" / name / "rows.parquet")
    for _ in range(2):
        table = load_deliveries(
            spark, settings, str(tmp_path / "sent"), "user_profiles"
        )

    assert collect_rows(table.read()) == {(1, "n", "e", 5, "narrow"): 1}
    upcast, wrong_type, missing_columns = (
        side_table(table, "deliveries").orderBy("commit_id").collect()
    )
    assert upcast[:4] == (1, "accepted", ["user_id"], None)
    assert (
        wrong_type.outcome == "refused"
        and "name is bigint, not string" in wrong_type.problem
    )
    assert (
        missing_columns.outcome == "refused"
        and "email is missing" in missing_columns.problem
    )


def test_interrupted_maintenance_summarises_once_and_compacts_only_fragmented_partitions(
    spark, settings
):
    expired_hour = "2023-10-01-05"
    fragmented_hour = "2023-10-01-12"
    invalid_hour = "not an hour"
    events = [
        row
        for label in (expired_hour, fragmented_hour, invalid_hour)
        for row in make_events("a", "R1@1 R1@2", label)
    ]
    late_events = [
        row
        for label in (expired_hour, fragmented_hour)
        for row in make_events("b", "R1@3", label, batch_no=1)
    ]
    write_feeds(settings.inputs, ebs=events, ebs_late=late_events)
    unchanged_files = list_data_files(
        loads.append_events(spark, settings), f"date_hour={invalid_hour}"
    )
    with stopped_at(PartitionedTable, "_empty"):
        upkeep.maintain_events(spark, settings, upkeep.SAMPLE_RETENTION_CUTOFF)
    table = upkeep.maintain_events(spark, settings, upkeep.SAMPLE_RETENTION_CUTOFF)

    files = list_data_files(table)
    assert len(files) == 2 and unchanged_files and unchanged_files < files
    assert sorted(table.partitions()) == [(fragmented_hour,), (invalid_hour,)]
    table = upkeep.maintain_events(spark, settings, upkeep.SAMPLE_RETENTION_CUTOFF)
    assert list_data_files(table) == files
    assert collect_rows(table.read(), "date_hour") == {
        (fragmented_hour,): 3,
        (invalid_hour,): 2,
    }
    assert collect_rows(upkeep.summary_table(table).read()) == {
        (expired_hour, 1, 3, 2): 1
    }
    unparsed_hours_df = side_table(table, "upkeep").filter("hour_start IS NULL")
    assert set(collect_sorted_values(unparsed_hours_df, "date_hour")) == {invalid_hour}


def test_resumed_erasure_removes_phone_number_from_all_files(spark, settings):
    erased_phone, retained_phone = "+0555123", "+777"
    legs = [
        make_call(1, 1, 2, erased_phone),
        make_call(2, 1, 2, retained_phone, to_phone_enc="sip:555123@example.com"),
    ]
    legs += [
        make_call(None, 1, 2, erased_phone),
        make_call(3, 1, 2, retained_phone, hour=6),
    ]
    events = (
        make_events(erased_phone, "A1@1 D1@2")
        + make_events(retained_phone, "A2@1 D2@2")
        + make_events(erased_phone, "R3@3", None)
    )
    write_feeds(settings.inputs, sip_invite=legs, ebs=events)
    calls = loads.load_calls(spark, settings)
    cells = detection.detect_all(spark, settings)
    loads.load_events(spark, settings)
    unchanged_files = list_data_files(calls, "part_date=2023-10-01/part_hour=6")

    requests_df = make_df(
        spark, "phone string", [("555123",), ("00555123",), (None,), ("none",)]
    )
    with stopped_at(
        PartitionedTable, "replace", lambda table, *_: table.name == "sip_invite"
    ):
        erase_numbers(calls.warehouse, requests_df, "first")
    audit_table = erase_numbers(calls.warehouse, requests_df, "first")

    assert set(collect_rows(audit_table.read().drop("run_id"))) == {
        ("sip_invite", "2023-10-01/5", 3, 2, 1, 1, 1),
        ("sip_invite", "2023-10-01/6", 1, 0, 0, 1, 1),
        ("ebs_by_hour", HOUR_5, 4, 2, 0, 2, 1),
        ("ebs_by_hour", None, 1, 1, 0, 0, 0),
        (cells.name, HOUR_5, 6, 4, 0, 2, 1),
    }
    assert unchanged_files and unchanged_files < list_data_files(calls)
    for file in Path(settings.warehouse).rglob("*.parquet"):
        assert "555123" not in str(pq.ParquetFile(file).read().to_pylist())


def test_erasure_counts_rows_and_finds_affected_partitions_in_one_scan(
    spark, settings, monkeypatch
):
    erased_phone, retained_phone = "+0555123", "+777"
    legs = [make_call(1, 1, 2, erased_phone, part_date="é")] * 2 + [
        make_call(1, 1, 2, retained_phone, to_phone_enc=erased_phone)
    ]
    legs += [
        make_call(2, 1, 2, None, hour=6),
        make_call(2, 1, 2, "", hour=6),
        make_call(None, 1, 2, erased_phone, hour=6),
    ]
    write_feeds(
        settings.inputs,
        sip_invite=legs + [make_call(3, 1, 2, retained_phone, hour=None)],
    )
    calls = loads.load_calls(spark, settings)
    loads.load_events(spark, settings)
    unchanged_files = list_data_files(calls, "part_date=2023-10-01/part_hour=6")
    full_scans = []
    original_read = PartitionedTable.read

    def spy_read(table, partitions=None):
        if partitions is None:
            full_scans.append(table.name)
        return original_read(table, partitions)

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    audit_table = erase_numbers(
        calls.warehouse, make_df(spark, "phone string", [(erased_phone,)]), "first"
    )

    assert set(collect_rows(audit_table.read().drop("run_id"))) == {
        ("sip_invite", "é/5", 2, 2, 0, 0, 0),
        ("sip_invite", "2023-10-01/5", 1, 0, 1, 1, 1),
        ("sip_invite", "2023-10-01/6", 3, 1, 0, 2, 0),
        ("sip_invite", None, 1, 0, 0, 1, 1),
    }
    assert unchanged_files and unchanged_files < list_data_files(calls)
    # One full scan before the erasure and one to read back the remaining rows.
    assert (
        full_scans.count("sip_invite") == full_scans.count("sip_invite_quarantine") == 2
    )


def test_restores_all_table_types_from_storage(spark, settings, caplog):
    legs = [make_call(1, 1, 2, "a", part_date="007"), make_call(2, 1, 2, "a", hour=6)]
    write_feeds(settings.inputs, sip_invite=legs, user_profiles=[{"user_id": 1}])
    calls = loads.load_calls(spark, settings)
    other_tables = upserts.merge_users(spark, settings), loads.register_events(
        spark, settings
    )
    tables = calls, *other_tables, *loads.group_by_subscriber(spark, settings)
    Path(settings.warehouse, "stray").mkdir()

    restore_settings = replace(settings, database=generate_unique_name())
    upkeep.restore_tables(spark, restore_settings)
    calls.replace(
        loads.read_calls(spark, settings.inputs).filter("call_id = 2").replace(6, 7)
    )
    upkeep.restore_tables(spark, restore_settings)
    for table in tables:
        restored_df, original_df = map(
            spark.table, (f"{restore_settings.database}.{table.name}", table.sql_name)
        )
        assert (restored_df.dtypes, collect_rows(restored_df)) == (
            original_df.dtypes,
            collect_rows(original_df),
        )
    assert "stray holds no complete table" in caplog.text
