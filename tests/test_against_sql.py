"""Compare each SQL-expressible result with reference SQL on typical, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from celltrail.graphs import networks, networks_sql
from celltrail.jobs import detection as detection_jobs
from celltrail.jobs import detection_sql as detection_jobs_sql
from celltrail.jobs import (
    grouped_detection,
    hours,
    ingest,
    loads,
    loads_sql,
    refresh,
    summaries,
    upkeep,
    upkeep_sql,
    upserts,
    upserts_sql,
)
from celltrail.plans import (
    calls,
    calls_sql,
    cells,
    cells_sql,
    clocks,
    clocks_sql,
    detection,
    detection_sql,
    diagnostics,
    diagnostics_sql,
    journeys,
    journeys_sql,
    located_calls,
    located_calls_sql,
    mobility,
    mobility_sql,
    quality,
    quality_sql,
    subscribers,
    subscribers_sql,
)
from celltrail.streaming import detection as detection_streams
from celltrail.streaming import loads as load_streams
from celltrail.streaming import monitors, sessions
from celltrail.streaming import results_sql as streams_sql
from tests.support import assert_matches_sql

CASES = [
    (networks.handover_clusters, networks_sql.CELL_CLUSTERS),
    (networks.identity_groups, networks_sql.IDENTITIES),
    (networks.caller_influence_rank, networks_sql.CALLER_INFLUENCE),
    (networks.shared_sim_contact_rings, networks_sql.SUSPECT_CONTACTS),
    (
        detection_jobs.cell_detect_hour_tightest,
        detection_jobs_sql.TIGHTEST_CELLS_OF_HOUR,
    ),
    (detection_jobs.cell_detect_hour_pairs, detection_jobs_sql.PAIR_CELLS_OF_HOUR),
    (detection_jobs.cell_detect_daily_runs, detection_jobs_sql.TIGHTEST_CELLS),
    (detection_jobs.cell_detect_backfill_pairs, detection_jobs_sql.PAIR_CELLS),
    (refresh.cell_detect_late_rerun, detection_jobs_sql.CELLS_WITH_LATE_EVENTS),
    (
        refresh.cell_detect_after_corrections,
        detection_jobs_sql.CELLS_OF_CORRECTED_CALLS,
    ),
    (refresh.cell_detect_refreshed, detection_jobs_sql.REFRESHED_CELLS),
    (detection_jobs.cell_detect_from_csv, detection_jobs_sql.CELLS_FROM_EXPORTS),
    (detection_jobs.load_and_detect_both_variants, detection_jobs_sql.HOURLY_SUMMARIES),
    (grouped_detection.cell_detect_from_groups, detection_jobs_sql.TIGHTEST_CELLS),
    (hours.read_call_legs_hour, loads_sql.CALLS_OF_HOUR),
    (hours.read_bearer_events_hour, loads_sql.EVENTS_OF_HOUR),
    (ingest.ingest_call_legs_csv, loads_sql.INGESTED_CALLS),
    (ingest.ingest_bearer_events_csv, loads_sql.INGESTED_EVENTS),
    (loads.load_call_legs, loads_sql.LOADED_CALLS),
    (loads.register_bearer_events, loads_sql.REGISTERED_EVENTS),
    (loads.append_late_events, loads_sql.APPENDED_EVENTS),
    (summaries.origin_destination_trips, journeys_sql.TRIP_MATRIX),
    (journeys.co_travelling_sims, journeys_sql.TRAVEL_COMPANIONS),
    (upkeep.maintain_event_table, upkeep_sql.EVENTS_BY_TIER),
    (upkeep.restore_catalog, upkeep_sql.STORED_PARTITIONS),
    (upserts.upsert_users, upserts_sql.USERS_BY_LAST_DELIVERY),
    (upserts.upsert_users_newest, upserts_sql.USERS_BY_NEWEST_VERSION),
    (upserts.upsert_call_legs, upserts_sql.MERGED_CALLS),
    (upserts.call_leg_write_audit, upserts_sql.COMMIT_HISTORY),
    (calls.call_quality_rollup, calls_sql.QUALITY_ROLLUP),
    (calls.pair_call_legs, calls_sql.PAIRED_LEGS),
    (calls.peak_concurrent_calls, calls_sql.PEAK_CONCURRENCY),
    (calls.overlapping_call_legs, calls_sql.OVERLAPPING_LEGS),
    (cells.cell_silence_gaps, cells_sql.SILENCE_GAPS),
    (cells.cell_busy_hours, cells_sql.BUSY_HOURS),
    (detection.bearer_edge_matches, detection_sql.EDGE_MATCHES),
    (detection.bearer_windows_tightest, detection_sql.TIGHTEST_WINDOWS),
    (detection.bearer_windows_pairs, detection_sql.PAIR_WINDOWS),
    (detection.cell_detect_cross_hour, detection_sql.CELLS_ACROSS_HOURS),
    (detection.cell_detect_normalised, detection_sql.CELLS_BY_NUMBER),
    (detection.preview_detected_cells, detection_sql.FIRST_DETECTIONS),
    (diagnostics.compare_detection_variants, diagnostics_sql.VARIANT_DIFFERENCES),
    (diagnostics.unlocated_call_reasons, diagnostics_sql.UNLOCATED_LEGS),
    (diagnostics.tolerance_sweep, diagnostics_sql.OUTCOMES_BY_TOLERANCE),
    (clocks.site_clock_offsets, clocks_sql.CLOCK_OFFSETS),
    (clocks.site_clock_corrections, clocks_sql.CLOCK_CORRECTIONS),
    (clocks.cell_detect_clock_corrected, clocks_sql.CLOCK_CORRECTED_CELLS),
    (diagnostics.call_last_known_cell, diagnostics_sql.LAST_KNOWN_CELLS),
    (diagnostics.orphan_bearer_edges, diagnostics_sql.ORPHAN_EDGES),
    (located_calls.call_cell_paths, located_calls_sql.CELL_PATHS),
    (located_calls.cell_call_traffic, located_calls_sql.CALL_TRAFFIC),
    (located_calls.cell_drop_rates, located_calls_sql.DROP_RATES),
    (located_calls.cell_to_cell_call_flows, located_calls_sql.CALL_FLOWS),
    (mobility.cell_handover_matrix, mobility_sql.HANDOVER_MATRIX),
    (mobility.ping_pong_cell_pairs, mobility_sql.PING_PONGS),
    (quality.normalise_phone_numbers, quality_sql.PHONE_FORMATS),
    (quality.hourly_input_counts, quality_sql.INPUT_COUNTS),
    (quality.schema_report, quality_sql.COLUMN_PROFILES),
    (quality.csv_rejected_lines, quality_sql.REJECTED_LINES),
    (quality.validate_call_legs, quality_sql.RULE_VIOLATIONS),
    (quality.misfiled_events_report, quality_sql.MISPARTITIONED_EVENTS),
    (subscribers.bearer_sessions, subscribers_sql.BEARER_SESSIONS),
    (subscribers.subscriber_daily_usage, subscribers_sql.DAILY_USAGE),
    (subscribers.subscriber_home_work_cells, subscribers_sql.HOME_AND_WORK_CELLS),
    (subscribers.sim_history, subscribers_sql.SIM_SEQUENCE),
    (subscribers.user_change_feed, subscribers_sql.USER_CHANGES),
    (detection_streams.stream_cell_detect, streams_sql.LIVE_CELLS),
    (detection_streams.stream_call_start_cells, streams_sql.START_CELLS),
    (load_streams.stream_load_call_legs, streams_sql.LIVE_CALLS),
    (load_streams.stream_dedupe_bearer_events, streams_sql.DISTINCT_EVENTS),
    (load_streams.stream_upsert_call_legs, streams_sql.CURRENT_CALLS),
    (monitors.stream_cell_load, streams_sql.CELL_LOAD),
    (monitors.stream_subscriber_last_cell, streams_sql.LAST_CELLS),
    (monitors.stream_drop_alerts, streams_sql.DROP_WINDOWS),
    (sessions.stream_activity_sessions, streams_sql.ACTIVITY_SESSIONS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, statement, input_dir) -> int:
        return assert_matches_sql(query(spark, input_dir), input_dir, statement)

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module:
            case = test.callspec.params
            input_dir = request.getfixturevalue(case["tables"])
            futures[test.name] = pool.submit(
                compare, case["query"], case["statement"], input_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables", "small_tables"])
def test_result_matches_reference_sql(request, comparisons, tables, query, statement):
    row_count = comparisons[request.node.name].result()
    if tables == "awkward_tables":
        assert row_count > 0
