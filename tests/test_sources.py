"""Reading feeds from JDBC, catalog tables and text files. All rows and names are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from celltrail.folders import generate_unique_name
from celltrail.jobs import detection, hours, loads
from celltrail.schemas import (
    CALLS,
    EVENT_LINES,
    EVENTS,
    LATE_EVENTS,
    LONG,
    TEXT,
    USERS,
    build_schema,
)
from celltrail.session import session_options
from celltrail.sources.csv_exports import parse_valid_rows, get_rejected_lines
from celltrail.sources.feeds import (
    count_rows_by_batch,
    read_feed,
    stream_feed,
    filter_inputs_by_date,
)
from celltrail.sources.readers import JdbcSource, TableSource, TextSource
from tests.support import (
    HOUR_5,
    LONG_MIN,
    make_call,
    make_events,
    make_feed_df,
    get_physical_plan,
    collect_rows,
    collect_sorted_values,
    write_feeds,
)

START = 1_696_136_400
CALL_ROWS = [
    make_call(1, START + 10, START + 3_000, "+01"),
    make_call(2, None, None, "+01"),
    make_call(3, 0, 5, "+01"),
    make_call(4, START + 10, START + 3_000, "+01", hour=6),
]
EVENT_ROWS = [
    *make_events(
        "+01",
        f"A1@{START + 9} R2@{START + 2_000} D3@{START + 3_001} R4@{START + 9_000}",
    ),
    *make_events("+01", f"R5@{START + 20}", label="2023-10-01-05"),
]


@pytest.fixture(scope="module")
def remote(spark):
    """Load both feeds into an embedded in-memory Derby database and return their JDBC sources."""
    url = f"jdbc:derby:memory:{generate_unique_name()};create=true"
    for feed, rows in ((CALLS, CALL_ROWS), (EVENTS, EVENT_ROWS)):
        df = (
            make_feed_df(spark, feed, rows)
            .fillna("")
            .toDF(*map(str.upper, feed.columns))
        )
        column_types = ", ".join(
            f"{name} VARCHAR(40)" for name, dtype in df.dtypes if dtype == "string"
        )
        df.coalesce(1).write.option("createTableColumnTypes", column_types).jdbc(
            url, feed.name
        )
    return {
        feed.name: JdbcSource(url, feed.name, connections=3) for feed in (CALLS, EVENTS)
    }


def test_parallel_jdbc_read_returns_all_rows_for_hour(spark, remote):
    calls_df = hours.read_call_legs_hour(spark, remote)
    assert calls_df.columns == list(hours.CALL_COLUMNS)
    assert collect_sorted_values(calls_df, "call_id") == [1, 2, 3]
    events_df = hours.read_bearer_events_hour(spark, remote)
    assert collect_rows(events_df, F.spark_partition_id()) == {
        (0,): 1,
        (1,): 1,
        (2,): 2,
    }


def test_jdbc_read_pushes_down_filters_and_prunes_columns(spark, remote):
    df = (
        remote[EVENTS.name]
        .load(spark, EVENTS)
        .filter(hours.in_hours([HOUR_5]))
        .select("eci")
    )
    assert f"*EqualTo(DATE_HOUR,{HOUR_5})" in get_physical_plan(df)
    assert "readschema: struct<eci:bigint>" in get_physical_plan(df).lower()
    assert collect_sorted_values(df, "eci") == [1, 2, 3, 4]


def test_hourly_job_runs_on_jdbc_sources(spark, settings, remote):
    settings = replace(settings, inputs=remote, date="2023-10-01", hour=5)
    table = detection.detect_hour(spark, settings)
    assert collect_rows(table.read(), "call_id", "eci") == Counter(
        [(1, 1), (1, 2), (1, 3)]
    )


def test_jdbc_credentials_are_read_from_environment(spark, remote, monkeypatch):
    inputs = {EVENTS.name: replace(remote[EVENTS.name], user_env="RADIO_DB_USER")}
    monkeypatch.delenv("RADIO_DB_USER", raising=False)
    with pytest.raises(ValueError, match="RADIO_DB_USER must hold the database user"):
        read_feed(spark, inputs, EVENTS)
    # This test-only variable holds the embedded database's default user.
    monkeypatch.setenv("RADIO_DB_USER", "APP")
    assert read_feed(spark, inputs, EVENTS).count() == len(EVENT_ROWS)


def test_hourly_read_of_catalog_table_scans_one_partition(spark, settings):
    write_feeds(settings.inputs, sip_invite=CALL_ROWS)
    inputs = {CALLS.name: TableSource(loads.load_calls(spark, settings).sql_name)}
    legs_df = hours.read_legs_for_hours(spark, inputs, [HOUR_5])
    assert collect_sorted_values(legs_df, "call_id") == [1, 2, 3]
    assert [file.split("/")[-2] for file in legs_df.inputFiles()] == ["part_hour=5"]


def test_partition_columns_keep_declared_types(spark, settings, tmp_path):
    input_dir = tmp_path / "partitioned"
    calls_df = make_feed_df(spark, CALLS, CALL_ROWS)
    events_df = make_feed_df(spark, EVENTS, EVENT_ROWS)
    calls_df.write.partitionBy("part_date", "part_hour").parquet(
        str(input_dir / "sip_invite.parquet")
    )
    events_df.write.partitionBy("date_hour").parquet(str(input_dir / "ebs.parquet"))

    assert collect_rows(read_feed(spark, input_dir, CALLS)) == collect_rows(calls_df)
    assert "PartitionFilters" in get_physical_plan(
        hours.read_call_legs_hour(spark, input_dir)
    )
    table = loads.register_events(spark, replace(settings, inputs=input_dir))
    assert collect_rows(table.read()) == collect_rows(events_df)


@pytest.mark.parametrize(
    ("first_day", "last_day", "kept"),
    [
        ("2023-09-30", "2023-09-30", [1]),
        ("2023-09-30", None, [1, 2]),
        (None, "2023-09-30", [0, 1]),
    ],
)
def test_feeds_are_filtered_by_date_range(spark, settings, first_day, last_day, kept):
    days = list(enumerate(["2023-09-29", "2023-09-30", "2023-10-01"]))
    write_feeds(
        settings.inputs,
        sip_invite=[{}, *({"call_id": i, "part_date": day} for i, day in days)],
        ebs=[{}, *({"eci": i, "date_hour": f"{day}-9"} for i, day in days)],
        user_profiles=[{"user_id": 1}],
    )
    inputs = filter_inputs_by_date(settings.inputs, first_day, last_day)
    assert collect_sorted_values(read_feed(spark, inputs, CALLS), "call_id") == kept
    assert collect_sorted_values(read_feed(spark, inputs, EVENTS), "eci") == kept
    assert read_feed(spark, inputs, USERS).count() == 1


def test_missing_or_unstreamable_source_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="no source is configured for ebs"):
        read_feed(spark, {}, EVENTS)
    with pytest.raises(ValueError, match="ebs cannot be streamed from a JdbcSource"):
        stream_feed(spark, {EVENTS.name: JdbcSource("jdbc:none", "ebs")}, EVENTS)


def test_batch_counts_are_ordered_and_reject_null_batch_no(spark):
    late_events = [{"batch_no": batch_no} for batch_no in (10, 2, 10)]
    assert list(
        count_rows_by_batch(make_feed_df(spark, LATE_EVENTS, late_events)).items()
    ) == [(2, 1), (10, 2)]
    with pytest.raises(ValueError, match="batch_no must be filled"):
        count_rows_by_batch(
            make_feed_df(spark, LATE_EVENTS, [*late_events, {"batch_no": None}])
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_counts = {"long.csv": 400, "short.csv": 3}
    for name, line_count in line_counts.items():
        lines = (
            "" if line_no % 7 == 0 else f"line {line_no}"
            for line_no in range(1, line_count + 1)
        )
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    inputs = {EVENT_LINES.name: TextSource(str(tmp_path))}
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = read_feed(spark, inputs, EVENT_LINES).collect()
    assert Counter(row.file_name.split("/")[-1] for row in set(rows)) == line_counts
    assert all(
        line == ("" if line_no % 7 == 0 else f"line {line_no}")
        for _, line_no, line in rows
    )


def test_line_numbers_are_preserved_when_parallelism_changes(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 5_001))
    )
    inputs = {EVENT_LINES.name: TextSource(str(tmp_path))}

    def with_parallelism(num_cores: int):
        options = {
            "leafNodeDefaultParallelism": str(num_cores),
            "files.openCostInBytes": "1",
        }
        return session_options(
            spark, {f"spark.sql.{name}": value for name, value in options.items()}
        )

    with with_parallelism(2):
        lines_df = read_feed(spark, inputs, EVENT_LINES)
    with with_parallelism(5):
        assert collect_rows(lines_df, "line_no", "line") == {
            (n, str(n)): 1 for n in range(1, 5_001)
        }


def test_csv_parsing_casts_valid_lines_and_rejects_malformed_lines(spark):
    accepted = {
        "+007,-007": ("+007", -7),
        '"say ""a,b""","1"': ('say "a,b"', 1),
        '"",': (None, None),
        f" é\U0001f4f6 ,{LONG_MIN}": (" é\U0001f4f6 ", LONG_MIN),
        '"' + 'x""' * 20_000 + '",0': ('x"' * 20_000, 0),
    }
    # Synthetic malformed lines, mapped to their expected rejection reasons.
    rejected = {
        **dict.fromkeys(
            ['"open,1', 'in"side,1', '"early"end,1', '"a",1,2"'], "quoting"
        ),
        **dict.fromkeys(["", "a", "a,1,", '"a,1"', "a,x,y"], "field_count"),
        **dict.fromkeys(
            ["a,+5", "a, 5", "a,1.0", "a,-", "a,５", f"a,{2**63}"], "bad_integer"
        ),
    }
    lines = ['a "header', *accepted, *rejected]
    rows = [
        {"file_name": "f", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    lines_df = make_feed_df(spark, EVENT_LINES, rows)
    schema = build_schema(name=TEXT, number=LONG)

    assert collect_rows(
        parse_valid_rows(lines_df, schema), "name", "number"
    ) == Counter(accepted.values())
    assert collect_rows(
        get_rejected_lines(lines_df, schema), "line", "reason"
    ) == Counter(rejected.items())
