"""Tests for settings files and the CLI. All hostnames and data are synthetic."""

import pytest

from celltrail import cli
from celltrail.settings import Settings
from celltrail.sources.readers import JdbcSource, ParquetSource, TableSource
from tests.support import make_call, make_events, collect_sorted_values, write_feeds


@pytest.fixture
def run(spark, settings, tmp_path, monkeypatch):
    """Return a CLI runner using the test session and one call activated two seconds early."""
    events = make_events("a", "A7@98 D8@200")
    write_feeds(settings.inputs, sip_invite=[make_call(1, 100, 200, "a")], ebs=events)
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(f"""
        inputs = "{settings.inputs}"
        warehouse = "{settings.warehouse}"
        database = "{settings.database}"
        date = 2023-10-01
        """)
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [*command.split(), "--settings", str(settings_file)]
    )


def test_job_prints_output_table_and_location(spark, settings, run, capsys):
    run("detect-hour --hour 5 --variant pairs")
    table, location = capsys.readouterr().out.split()
    assert location == f"file:{settings.warehouse}/cell_detect_02"
    assert collect_sorted_values(spark.table(table), "eci") == [7, 8]


def test_report_writes_table_of_same_name_and_respects_options(spark, settings, run):
    table = f"{settings.database}.bearer_edge_matches"
    run("report bearer-edge-matches")
    assert collect_sorted_values(spark.table(table), "offset_seconds") == [-2, 0]
    run("report bearer-edge-matches --tolerance 1")
    assert collect_sorted_values(spark.table(table), "offset_seconds") == [0]
    run("report bearer-edge-matches --first-day 2023-10-02")
    assert spark.table(table).count() == 0


def test_read_check_prints_schema_without_writing(spark, settings, run, capsys):
    run("report read-bearer-events-hour --hour 5 --show 5")
    output = capsys.readouterr().out
    assert "event_time: long" in output and "l_bearer_deactivate" in output
    assert not spark.catalog.databaseExists(settings.database)


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    for prefix, functions in (([], cli.JOBS), (["report"], cli.REPORTS)):
        for function in functions:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args(
                    [*prefix, function.__name__.replace("_", "-"), "--help"]
                )
            assert function.__doc__.split()[0] in capsys.readouterr().out


def test_invalid_settings_exit_with_error_message(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("detect-hour --tolerance -1")
    assert "tolerance must not be negative" in capsys.readouterr().err


def test_sources_are_configurable_per_feed(tmp_path):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text("""
        warehouse = "hdfs:///tables"
        inputs.ebs = { kind = "jdbc", url = "jdbc:postgresql://db.example/radio", table = "ebs" }
        inputs.ebs_late = { path = "hdfs:///late" }
        inputs.sip_invite = { kind = "table", name = "voice.sip_invite" }
        """)
    assert Settings.from_file(settings_file).inputs == {
        "ebs": JdbcSource("jdbc:postgresql://db.example/radio", "ebs"),
        "ebs_late": ParquetSource("hdfs:///late"),
        "sip_invite": TableSource("voice.sip_invite"),
    }


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("", "missing settings .*: inputs"),
        ('inputs = "in"\ntolerence = 3', "unknown settings .*: tolerence"),
        ('inputs = "in"\npairs_table = "cell_detect_01"', "need a table each"),
        ('inputs.radio = { path = "in" }', "unknown feed radio"),
        ('inputs.ebs = { kind = "orc" }', "kind of ebs must be one of"),
        ('inputs.ebs = { kind = "table", path = "in" }', "bad options for ebs"),
    ],
)
def test_invalid_settings_file_raises_descriptive_error(tmp_path, line, message):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(f'warehouse = "out"\n{line}')
    with pytest.raises(ValueError, match=message):
        Settings.from_file(settings_file)
