"""Test the side outputs and failure recovery of the load, ingest and upsert jobs.

All test data is synthetic.
"""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from celltrail.folders import Folder
from celltrail.jobs import ingest, loads, loads_sql, upserts
from celltrail.schemas import USERS, SchemaError
from celltrail.sinks.tables import SnapshotTable
from tests.support import (
    assert_matches_sql,
    make_call,
    list_data_files,
    make_events,
    make_feed_df,
    collect_rows,
    side_table,
    stopped_at,
    collect_sorted_values,
    write_feeds,
)


def test_load_accounts_for_every_row_and_is_idempotent(spark, settings):
    valid_rows = [
        make_call(1, 1, 2, "a"),
        make_call(1, 1, 2, "a"),
        make_call(2, 1, 2, "a", hour=24),
    ]
    missing_partition_rows = [
        make_call(3, 1, 2, "a", hour=None),
        make_call(4, 1, 2, "a", part_date=""),
    ]
    write_feeds(
        settings.inputs,
        sip_invite=[*valid_rows, *missing_partition_rows, make_call(None, 1, 2, "a")],
    )
    loads.load_calls(spark, settings)
    table = loads.load_calls(spark, settings)

    assert collect_sorted_values(
        spark.table(f"{settings.database}.sip_invite"), "call_id"
    ) == [1, 1, 2]
    assert collect_rows(
        side_table(table, "quarantine"), "call_id", "reason"
    ) == Counter(
        [(None, "missing_key"), (3, "missing_partition"), (4, "missing_partition")]
    )
    write_stats = collect_rows(side_table(table, "writes"), "part_hour", "rows_written")
    assert write_stats == Counter([(5, 2), (24, 1)])


def test_load_validates_schema_before_writing(spark, settings):
    (input_file,) = Path(settings.inputs, "sip_invite.parquet").iterdir()
    pq.write_table(pa.table({"call_id": ["1"]}), input_file)
    with pytest.raises(
        SchemaError, match="call_id is string, not bigint.*part_hour is missing"
    ):
        loads.load_calls(spark, settings)
    assert not Path(settings.warehouse).exists()


def test_register_events_creates_external_table(spark, settings):
    write_feeds(settings.inputs, ebs=make_events("+01", "A1@1"))
    table = loads.register_events(spark, settings)
    assert table.read().count() == 1
    write_feeds(settings.inputs, ebs=make_events("+01", "D1@2"))
    assert loads.register_events(spark, settings).read().count() == 2

    files = list_data_files(table)
    spark.sql(f"DROP TABLE {table.sql_name}")
    assert list_data_files(table) == files
    assert not list(Path(settings.warehouse).rglob("*.parquet"))


def test_late_batches_are_appended_exactly_once_after_failure(spark, settings):
    late_events = [
        *make_events("a", "A1@1", batch_no=2),
        *make_events("a", "R2@2", batch_no=10),
        *make_events("a", "R3@3", label="", batch_no=10),
    ]
    write_feeds(settings.inputs, ebs=make_events("a", "A1@1"), ebs_late=late_events)
    with stopped_at(Folder, "move_note", lambda *args: args[-1] == "batch-2"):
        loads.append_events(spark, settings)
    loads.append_events(spark, settings)
    table = loads.append_events(spark, settings)

    assert collect_rows(table.read(), "eci", "batch_no") == Counter(
        [(1, None), (1, 2), (2, 10)]
    )
    assert collect_rows(side_table(table, "quarantine"), "eci", "commit_id") == {
        (3, "batch-10"): 1
    }


def test_row_count_change_in_committed_batch_is_logged(spark, settings, caplog):
    write_feeds(settings.inputs, ebs_late=make_events("a", "A1@1", batch_no=1))
    loads.append_events(spark, settings)
    loads.append_events(spark, settings)
    assert "has changed" not in caplog.text
    write_feeds(settings.inputs, ebs_late=make_events("a", "R2@2", batch_no=1))
    loads.append_events(spark, settings)
    assert "delivery 1 has changed to 2 rows" in caplog.text


def test_audit_columns_trace_every_call_leg_to_its_commit(spark, awkward_tables):
    history_df = loads.call_leg_audit_columns(spark, awkward_tables)
    assert assert_matches_sql(
        history_df.drop("commit_seqno"), awkward_tables, loads_sql.CALL_HISTORY
    )
    seqno_counts = collect_rows(history_df, "commit_id", "commit_seqno")
    assert all(
        count == 1 and seqno is not None for (_, seqno), count in seqno_counts.items()
    )


def test_subscriber_has_same_bucket_in_both_tables(spark, awkward_tables):
    row_counts_df = loads.store_by_subscriber(spark, awkward_tables, groups=3)
    assert_matches_sql(
        row_counts_df.drop("group_no"), awkward_tables, loads_sql.SUBSCRIBER_ROW_COUNTS
    )
    assert set(collect_sorted_values(row_counts_df, "group_no")) == {0, 1, 2}


@pytest.mark.parametrize(
    "trial", [loads.call_leg_audit_columns, loads.store_by_subscriber]
)
def test_empty_feeds_produce_empty_tables(spark, empty_tables, trial):
    assert trial(spark, empty_tables).count() == 0


def test_bucket_files_are_sorted_and_overwritten(spark, settings):
    phones = [str(i * 7 % 31) for i in range(90)]
    write_feeds(
        settings.inputs,
        ebs=[row for phone in phones for row in make_events(phone, "A1@1")],
        sip_invite=[make_call(1, 1, 2, phone) for phone in phones],
    )
    loads.group_by_subscriber(spark, settings)
    for table in loads.group_by_subscriber(spark, settings):
        keys_per_file = [
            pq.read_table(file)[table.key].to_pylist()
            for file in list_data_files(table)
        ]
        assert len(keys_per_file) == loads.NUM_BUCKETS and sum(
            map(len, keys_per_file)
        ) == len(phones)
        assert all(keys == sorted(keys) for keys in keys_per_file)


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, settings):
    # Synthetic CSV: a header, one valid line and three malformed lines.
    csv_lines = [
        "header",
        "request,+007,1,2,3,hour",
        '"open,,,,,',
        "",
        "request,a,1.0,2,3,hour",
    ]
    rows = [
        {"file_name": "f", "line_no": line_no, "line": line}
        for line_no, line in enumerate(csv_lines, 1)
    ]
    write_feeds(settings.inputs, ebs_csv=rows)
    ingest.ingest_events(spark, settings)
    table = ingest.ingest_events(spark, settings)

    assert collect_rows(table.read()) == {
        ("f", 2, "request", "+007", 1, 2, 3, "hour"): 1
    }
    assert collect_rows(spark.read.parquet(table.folder.path)) == collect_rows(
        table.read()
    )
    assert collect_rows(
        side_table(table, "quarantine"), "file_name", "line_no", "reason"
    ) == Counter(
        [("f", 3, "quoting"), ("f", 4, "field_count"), ("f", 5, "bad_integer")]
    )


def make_user(user_id, name, ts, **overrides) -> dict:
    return {
        "user_id": user_id,
        "name": name,
        "email": f"{name}@example.com",
        "ts": ts,
        **overrides,
    }


def test_in_memory_user_batches_are_validated_and_merged(spark, settings):
    table = SnapshotTable(settings.open_warehouse(spark), "users", USERS.schema)
    batch_df = make_feed_df(
        spark,
        USERS,
        [make_user(1, "ann", 5), make_user(2, "ben", 5), make_user(2, "bea", 6)],
    )
    upserts.merge_user_batch(table, batch_df, "first")

    with pytest.raises(SchemaError, match="column ts is missing"):
        upserts.merge_user_batch(table, batch_df.drop("ts"), "second")
    with pytest.raises(SchemaError, match="without a user_id"):
        upserts.merge_user_batch(
            table, make_feed_df(spark, USERS, [make_user(None, "nobody", 7)]), "second"
        )
    assert collect_sorted_values(table.read(), "name") == ["ann", "bea"]

    int_key_df = make_feed_df(spark, USERS, [make_user(2, "bob", 7)]).withColumn(
        "user_id", F.lit(2).cast("int")
    )
    upserts.merge_user_batch(table, int_key_df, "second")
    assert collect_rows(table.read(), "user_id", "name") == {
        (1, "ann"): 1,
        (2, "bob"): 1,
    }


def test_user_upserts_resume_from_last_committed_batch(spark, settings):
    updates = [make_user(1, "amy", 2, batch_no=1), make_user(1, "ada", 1, batch_no=2)]
    write_feeds(
        settings.inputs, user_profiles=[make_user(1, "ann", 3)], user_updates=updates
    )
    with stopped_at(Folder, "add_note", lambda *args: "batch-2" in args[-1].values()):
        upserts.merge_users(spark, settings)
    assert collect_sorted_values(spark.table(f"{settings.database}.users"), "name") == [
        "amy"
    ]
    assert collect_sorted_values(
        upserts.merge_users(spark, settings).read(), "name"
    ) == ["ada"]


def test_call_upserts_rewrite_only_affected_partitions_and_are_audited_once(
    spark, settings
):
    existing_calls = [
        make_call(1, 10, 20, "a"),
        make_call(1, 10, 20, "a"),
        make_call(1, 10, 20, "a", hour=6),
    ]
    write_feeds(settings.inputs, sip_invite=existing_calls)
    table = upserts.merge_calls(spark, settings)
    unaffected_files = list_data_files(table, "part_date=2023-10-01/part_hour=6")

    updates = [
        make_call(call_id, 10, end, "a", ts=end, batch_no=1)
        for call_id, end in [(1, 22), (1, 21), (2, 30), (None, 40)]
    ]
    write_feeds(settings.inputs, sip_invite_updates=updates)
    with stopped_at(Folder, "move_note"):
        upserts.merge_calls(spark, settings)
    table = upserts.merge_calls(spark, settings)

    assert collect_rows(table.read(), "call_id", "part_hour", "end_call_ts") == Counter(
        [(1, 5, 22), (2, 5, 30), (1, 6, 20)]
    )
    assert unaffected_files and unaffected_files < list_data_files(table)
    assert collect_rows(upserts.commit_history(table)) == {
        (1, "2023-10-01/5", 3, 1, 1, 2, None): 1
    }
    assert collect_sorted_values(side_table(table, "quarantine"), "end_call_ts") == [40]
