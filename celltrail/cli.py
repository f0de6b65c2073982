"""Command-line interface with one subcommand per job and a `report` subcommand for queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from enum import Enum
from typing import get_args

from pyspark.sql import SparkSession

from celltrail.graphs import networks
from celltrail.jobs import (
    deliveries,
    erasure,
    grouped_detection,
    hours,
    ingest,
    loads,
    refresh,
    summaries,
    upkeep,
    upserts,
)
from celltrail.jobs import detection as detection_jobs
from celltrail.models import (
    abnormal_callers,
    call_drops,
    cell_profiles,
    load_forecast,
    next_cell,
)
from celltrail.plans import (
    calls,
    cells,
    clocks,
    detection,
    diagnostics,
    estimates,
    journeys,
    located_calls,
    mobility,
    quality,
    subscribers,
)
from celltrail.session import build_session
from celltrail.settings import Settings
from celltrail.sinks.tables import Table, overwrite_snapshot_table
from celltrail.sources.feeds import filter_inputs_by_date
from celltrail.streaming import detection as detection_streams
from celltrail.streaming import loads as load_streams
from celltrail.streaming import monitors, sessions

JOBS = (
    loads.load_calls,
    loads.register_events,
    loads.load_events,
    loads.append_events,
    loads.append_call_history,
    loads.group_by_subscriber,
    deliveries.load_deliveries,
    ingest.ingest_calls,
    ingest.ingest_events,
    upserts.merge_users,
    upserts.merge_calls,
    detection_jobs.detect_hour,
    detection_jobs.detect_days,
    detection_jobs.detect_all,
    detection_jobs.backfill,
    refresh.refresh_hours,
    detection_jobs.detect_from_exports,
    detection_jobs.load_and_detect,
    grouped_detection.detect_from_groups,
    summaries.sketch_cells,
    summaries.store_trips,
    upkeep.maintain_events,
    upkeep.restore_tables,
    erasure.erase_requested,
    load_streams.follow_calls,
    load_streams.follow_distinct_events,
    load_streams.follow_call_corrections,
    detection_streams.follow_detection,
    detection_streams.follow_call_starts,
    monitors.follow_cell_load,
    monitors.follow_last_cells,
    sessions.follow_activity_sessions,
    monitors.follow_drop_alerts,
)

REPORTS = (
    hours.read_call_legs_hour,
    hours.read_bearer_events_hour,
    quality.schema_report,
    quality.hourly_input_counts,
    quality.validate_call_legs,
    quality.csv_rejected_lines,
    quality.misfiled_events_report,
    quality.normalise_phone_numbers,
    detection.bearer_edge_matches,
    detection.bearer_windows_tightest,
    detection.bearer_windows_pairs,
    detection.preview_detected_cells,
    detection.cell_detect_cross_hour,
    detection.cell_detect_normalised,
    diagnostics.compare_detection_variants,
    diagnostics.unlocated_call_reasons,
    diagnostics.tolerance_sweep,
    diagnostics.call_last_known_cell,
    diagnostics.orphan_bearer_edges,
    clocks.site_clock_offsets,
    clocks.site_clock_corrections,
    clocks.cell_detect_clock_corrected,
    located_calls.call_cell_paths,
    located_calls.cell_call_traffic,
    located_calls.cell_drop_rates,
    located_calls.cell_to_cell_call_flows,
    mobility.cell_handover_matrix,
    mobility.ping_pong_cell_pairs,
    journeys.co_travelling_sims,
    cells.cell_silence_gaps,
    cells.cell_busy_hours,
    calls.call_quality_rollup,
    calls.pair_call_legs,
    calls.peak_concurrent_calls,
    calls.overlapping_call_legs,
    subscribers.bearer_sessions,
    subscribers.subscriber_daily_usage,
    subscribers.subscriber_home_work_cells,
    subscribers.sim_history,
    subscribers.user_change_feed,
    estimates.approx_call_time_quantiles,
    estimates.approx_heavy_subscribers,
    estimates.approx_subscriber_overlap,
    networks.handover_clusters,
    networks.identity_groups,
    networks.caller_influence_rank,
    networks.shared_sim_contact_rings,
    networks.calling_communities,
    networks.tracking_area_plan,
    call_drops.predict_call_drop,
    next_cell.predict_next_cell,
    load_forecast.forecast_cell_load,
    cell_profiles.cluster_cell_profiles,
    abnormal_callers.flag_abnormal_callers,
)

_SETTING_OVERRIDE_TYPES = {"date": str, "hour": int, "tolerance": int}


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return a job's or report's parameters, excluding the session and settings or inputs."""
    return list(inspect.signature(function).parameters.values())[2:]


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    """Add a subcommand built from the name, docstring and parameters of `function`."""
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    command.set_defaults(function=function)
    command.add_argument(
        "--settings", required=True, metavar="FILE", help="TOML settings file"
    )
    for name, arg_type in _SETTING_OVERRIDE_TYPES.items():
        command.add_argument(
            f"--{name}", type=arg_type, help="overrides the setting of that name"
        )
    for parameter in _get_command_parameters(function):
        if parameter.name not in _SETTING_OVERRIDE_TYPES:
            arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
            is_required = parameter.default is parameter.empty
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                choices=list(arg_type) if issubclass(arg_type, Enum) else None,
                default=parameter.default,
                required=is_required,
                help=None if is_required else "default: %(default)s",
            )
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and reports."""
    parser = argparse.ArgumentParser(
        prog="celltrail", description="Locate calls in radio cells."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(commands, job)
    report_command = commands.add_parser(
        "report", help="Compute a report and store it as a table."
    )
    reports = report_command.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = _add_command(reports, report)
        command.add_argument(
            "--first-day", help="leave out legs and events filed before this day"
        )
        command.add_argument(
            "--last-day", help="leave out legs and events filed after this day"
        )
        command.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print the schema and some rows, store nothing",
        )
    return parser


def _load_settings(arguments: argparse.Namespace) -> Settings:
    cli_values = {name: getattr(arguments, name) for name in _SETTING_OVERRIDE_TYPES}
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(Settings.from_file(arguments.settings), **overrides)


def _run_command(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> list[Table]:
    """Run the selected job or report and return the tables it wrote."""
    function = arguments.function
    values = vars(arguments) | {
        name: getattr(settings, name) for name in _SETTING_OVERRIDE_TYPES
    }
    param_names = [parameter.name for parameter in _get_command_parameters(function)]
    options = {name: values[name] for name in param_names if values[name] is not None}

    if function in JOBS:
        output = function(spark, settings, **options)
        return [output] if isinstance(output, Table) else list(output)
    inputs = filter_inputs_by_date(
        settings.inputs, arguments.first_day, arguments.last_day
    )
    report_df = function(spark, inputs, **options)
    if arguments.show is None:
        return [
            overwrite_snapshot_table(
                settings.open_warehouse(spark), function.__name__, report_df
            )
        ]
    report_df.printSchema()
    report_df.show(arguments.show)
    return []


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid settings are reported before Spark starts."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        settings = _load_settings(arguments)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("celltrail").setLevel(logging.INFO)
    spark = build_session(f"celltrail {arguments.function.__name__}")
    for table in _run_command(spark, settings, arguments):
        print(f"{table.sql_name}\t{table.warehouse.location(table.name)}")
