"""Table writes, including crash recovery and idempotent retries."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from celltrail.folders import Folder
from celltrail.schemas import LONG, TEXT, SchemaError, build_schema
from celltrail.session import session_options
from celltrail.sinks.tables import ExternalTable, PartitionedTable, SnapshotTable
from celltrail.stand_ins import encode_partition_value
from tests.support import (
    list_data_files,
    collect_rows,
    stopped_at,
    make_df,
    collect_sorted_values,
)

SCHEMA = build_schema(day=TEXT, hour=LONG, item=LONG)


@pytest.fixture
def warehouse(spark, settings):
    return settings.open_warehouse(spark)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA.toDDL(), values)


def make_hourly_table(warehouse, **options) -> PartitionedTable:
    return PartitionedTable(warehouse, "items", SCHEMA, ["day", "hour"], **options)


def test_partition_values_round_trip(warehouse, rows):
    days = [
        "2023-10-01",
        "007",
        "a/b=c%20 'd'",
        " padded ",
        "line\n",
        "[*]{?}:",
        "%" * 64,
    ]
    days += ["x" * 300, "__HIVE_DEFAULT_PARTITION__", "a._COPYING_"]
    days += ["", "\0", "é", encode_partition_value("é")]
    records = [(day, hour, 1) for day in days for hour in (-1, 2**40)]
    table = make_hourly_table(warehouse)
    table.replace(rows(*records[::2]))
    affected_partitions = table.append(rows(*records[1::2]), "more " * 99)
    assert set(affected_partitions) == {row[:2] for row in records[1::2]}
    assert collect_rows(table.read([("é", -1), ("007", -1)]), "day") == {
        ("é",): 1,
        ("007",): 1,
    }
    assert set(collect_rows(table.read())) == set(records)
    assert set(table.partitions()) == {row[:2] for row in records}

    table.replace(rows())
    assert table.partitions() == [] and list_data_files(table) == set()


def test_replace_overwrites_only_specified_partitions(warehouse, rows):
    table = make_hourly_table(warehouse)
    table.replace(rows(("d", 1, 10), ("d", 2, 20), ("d", 3, 30), ("e", 1, 40)))
    untouched_files = list_data_files(table, "day=d/hour=3") | list_data_files(
        table, "day=e"
    )

    table.replace(rows(("d", 1, 11)), [("d", 1), ("d", 2), ("d", 9)])
    assert collect_sorted_values(table.read(), "item") == [11, 30, 40]
    assert untouched_files < list_data_files(table)
    assert ("d", 2) not in table.partitions()


def test_partition_pruning_works_with_encoded_values(warehouse, rows):
    table = make_hourly_table(warehouse)
    table.replace(rows(("d", 1, 10), ("e", 1, 20), ("x" * 300, 1, 30)))
    (pruned_file,) = list_data_files(table, "day=e")
    pruned_file.write_text("made unreadable for the test")
    assert collect_sorted_values(
        table.read().filter(F.col("day").isin("d", "x" * 300)), "item"
    ) == [10, 30]


def test_read_accepts_large_partition_list(warehouse, rows):
    table = make_hourly_table(warehouse)
    table.replace(rows(("7", 1, 10), ("7", 2, 20)))
    assert collect_sorted_values(
        table.read([(str(day), 1) for day in range(800)]), "item"
    ) == [10]


def test_failed_replace_preserves_existing_rows(warehouse, rows):
    table = make_hourly_table(warehouse)
    table.replace(rows(("d", 1, 10)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            rows(("d", 1, 0)).repartition(2).withColumn("item", F.expr("1 div item"))
        )
    assert collect_sorted_values(table.read(), "item") == [10]


def test_append_is_idempotent_and_cleans_up_staging(warehouse, rows):
    table = make_hourly_table(warehouse)
    table.append(rows(("d", 1, 10), ("d", 1, 10)), "first")
    files_before = list_data_files(table)
    for _ in range(2):
        affected_partitions = table.append(rows(("d", 1, 10), ("d", 2, 20)), "second")
        assert sorted(affected_partitions) == [("d", 1), ("d", 2)]
        assert collect_sorted_values(table.read(), "item") == [10, 10, 10, 20]
    assert files_before < list_data_files(table)
    assert not list(Path(warehouse.folder.path, "_staging/items").glob("celltrail_*"))


def test_append_to_previously_read_partition_is_visible(warehouse, rows):
    table = make_hourly_table(warehouse)
    for expected_count, commit_id in enumerate(["first", "second"], start=1):
        table.append(rows(("d", 1, 10)), commit_id)
        assert table.read().count() == expected_count


@pytest.mark.parametrize(
    ("step", "when"),
    [
        ("add_note", lambda _, __, metadata: "commit" in metadata),
        ("move_data_files", lambda _, subfolder, __: subfolder.endswith("hour=2")),
        ("move_note", lambda *_: True),
    ],
    ids=["while staging", "between partitions", "before the last note"],
)
def test_interrupted_append_is_applied_exactly_once_after_retry(
    warehouse, rows, step, when
):
    batch_df = rows(("d", 1, 10), ("d", 2, 20), ("d", 3, 30))
    with stopped_at(Folder, step, when):
        make_hourly_table(warehouse).append(batch_df, "first")
    table = make_hourly_table(warehouse)
    table.append(batch_df, "first")
    assert collect_sorted_values(table.read(), "item") == [10, 20, 30]


@pytest.mark.parametrize(
    ("owner", "step", "after_restart"),
    [
        (Folder, "add_note", [10, 20]),
        (PartitionedTable, "_empty", [11, 21]),
        (Folder, "move_note", [11, 21]),
    ],
    ids=["while staging", "between partitions", "before the last note"],
)
def test_interrupted_rewrite_is_atomic_after_recovery(
    warehouse, rows, owner, step, after_restart
):
    def move_and_increment(table):
        updated_df = table.read().withColumns(
            {"item": F.col("item") + 1, "hour": F.lit(1).cast(LONG)}
        )
        table.rewrite(updated_df, table.partitions(), "raise")

    def open_table():
        return make_hourly_table(warehouse, audit=lambda df: df.groupBy().count())

    open_table().replace(rows(("d", 1, 10), ("d", 2, 20)))
    with stopped_at(owner, step):
        move_and_increment(open_table())
    table = open_table()
    assert collect_sorted_values(table.read(), "item") == after_restart

    move_and_increment(table)
    assert collect_rows(table.read()) == {("d", 1, 11): 1, ("d", 1, 21): 1}
    assert collect_rows(table.side_table("audit", build_schema(count=LONG)).read()) == {
        (2, "raise"): 1
    }


def test_reregistered_table_recovers_existing_partitions(spark, warehouse, rows):
    table = make_hourly_table(warehouse)
    table.replace_and_record(rows(("d", 1, 10), ("e", 2, 20)), "load")
    spark.sql(f"DROP TABLE {table.sql_name}")
    reopened = make_hourly_table(warehouse)
    assert reopened.has("load")
    assert collect_sorted_values(
        spark.sql(f"SELECT * FROM {reopened.sql_name}"), "item"
    ) == [10, 20]


def test_write_parallelism_scales_with_partition_size(spark, warehouse):
    hour_col = F.when(F.col("id") < 10, 1).otherwise(2).cast(LONG).alias("hour")
    items_df = spark.range(40_000, numPartitions=8).select(
        F.lit("d").alias("day"), hour_col, F.xxhash64("id").alias("item")
    )
    table = make_hourly_table(warehouse)
    with session_options(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        table.replace(items_df)
    assert len(list_data_files(table, "day=d/hour=1")) == 1
    assert len(list_data_files(table, "day=d/hour=2")) == 8


@pytest.mark.parametrize(
    ("owner", "step", "after_restart"),
    [(Folder, "add_note", [2]), (SnapshotTable, "mark_done", [3])],
    ids=["before the files are whole", "after"],
)
def test_interrupted_snapshot_recovers_to_complete_commit(
    warehouse, rows, owner, step, after_restart
):
    def increment_items(table, commit_id):
        table.rewrite(table.read().withColumn("item", F.col("item") + 1), commit_id)

    table = SnapshotTable(warehouse, "items", SCHEMA)
    assert table.read().count() == 0
    table.rewrite(rows(("d", 1, 1)), "first")
    increment_items(table, "second")
    with stopped_at(owner, step, lambda *args: "third" in str(args[1:])):
        increment_items(table, "third")

    table = SnapshotTable(warehouse, "items", SCHEMA)
    assert collect_sorted_values(table.read(), "item") == after_restart
    increment_items(table, "third")
    assert collect_sorted_values(table.read(), "item") == [3]


def test_warehouse_path_supports_spaces_and_special_characters(spark, settings, rows):
    warehouse = replace(
        settings, warehouse=f"{settings.warehouse} 100%/"
    ).open_warehouse(spark)
    for commit_id in ("first", "second"):
        partitioned = make_hourly_table(warehouse)
        snapshot = SnapshotTable(warehouse, "copy", SCHEMA)
        partitioned.append(rows(("d", 1, 10)), commit_id)
        snapshot.rewrite(partitioned.read(), commit_id)
    assert collect_sorted_values(snapshot.read(), "item") == [10, 10]


def test_conflicting_table_definition_is_rejected(warehouse, tmp_path):
    make_hourly_table(warehouse)
    with pytest.raises(ValueError, match="already registered"):
        ExternalTable(warehouse, "items", SCHEMA, str(tmp_path / "elsewhere"))
    with pytest.raises(SchemaError, match="column price is missing"):
        PartitionedTable(
            warehouse, "items", build_schema(day=TEXT, price=LONG), ["day"]
        )


@pytest.mark.parametrize(
    "name", ["", "../items", "items; DROP TABLE users", "_commits"]
)
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="not a valid name"):
        SnapshotTable(warehouse, name, SCHEMA)
