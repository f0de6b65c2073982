"""Evaluate models on held-out data and check for data leakage. All generated rows are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from celltrail.functions.times import DAY, HOUR
from celltrail.models import TRIAL_CUTOFF as CUTOFF
from celltrail.models.abnormal_callers import (
    detect_abnormal_callers,
    flag_abnormal_callers,
)
from celltrail.models.call_drops import predict_drop_probabilities, predict_call_drop
from celltrail.models.cell_profiles import cluster_cell_profiles, profile_clusters
from celltrail.models.load_forecast import forecast_cell_load, forecast_load
from celltrail.models.next_cell import predict_next_cells, predict_next_cell
from celltrail.plans.cells_sql import EVENTS_WITH_CELL_AND_TIME
from celltrail.plans.mobility_sql import MOVES
from celltrail.schemas import CALLS, EVENTS
from tests.support import make_call, make_events, make_feed_df, run_sql

# Each entry is (model, unique key columns, output column).
MODELS = [
    (predict_call_drop, ["call_id", "answer_ts", "subscriber"], "drop_probability"),
    (predict_next_cell, ["imsi", "move_time", "to_eci"], "from_eci"),
    (forecast_cell_load, ["eci", "hour_start"], "forecast_events"),
    (cluster_cell_profiles, ["eci"], "distance"),
    (flag_abnormal_callers, ["phone"], "anomaly_score"),
]


@pytest.mark.parametrize(
    ("model", "key", "answer"), MODELS, ids=[model.__name__ for model, *_ in MODELS]
)
def test_models_handle_edge_cases_and_empty_input(
    spark, awkward_tables, empty_tables, model, key, answer
):
    result_df = model(spark, awkward_tables)
    empty_df = model(spark, empty_tables)
    rows = result_df.select(answer, *key).collect()
    assert rows and len({row[1:] for row in rows}) == len(rows)
    assert all(math.isfinite(row[0]) for row in rows)
    assert empty_df.count() == 0 and empty_df.dtypes == result_df.dtypes


def test_call_drop_auc_beats_random_baseline(spark, medium_tables):
    predictions = predict_call_drop(spark, medium_tables).toArrow().to_pandas()
    ranks = predictions.drop_probability.rank()
    num_dropped = predictions.dropped.sum()
    auc = (ranks[predictions.dropped].mean() - (num_dropped + 1) / 2) / (
        len(predictions) - num_dropped
    )
    assert predictions.drop_probability.between(0, 1).all()
    assert auc >= 0.58


def test_call_drop_model_does_not_leak_future_data(spark):
    def predict_probabilities(holdout_reason: str, end_eci: int) -> dict:
        legs, events = [], []
        for call_id in range(200):
            is_high_drop_cell = call_id % 2 == 0
            is_training = call_id < 190
            answer_ts = CUTOFF + (call_id - 190) * 100
            reason = (
                ("DROP" if call_id % 4 == 0 else "NORMAL")
                if is_training
                else holdout_reason
            )
            phone = f"+{call_id}"
            legs.append(
                make_call(
                    call_id,
                    1,
                    answer_ts + 9,
                    phone,
                    answer_ts=answer_ts,
                    stop_reason=reason,
                )
            )
            events += make_events(
                phone,
                f"A{1 if is_high_drop_cell else 999}@{answer_ts} D{end_eci}@{answer_ts + 1}",
            )
        predictions_df = predict_drop_probabilities(
            make_feed_df(spark, CALLS, legs),
            make_feed_df(spark, EVENTS, events),
            CUTOFF,
        )
        return dict(predictions_df.select("call_id", "drop_probability").collect())

    scores = predict_probabilities("NORMAL", 999)
    assert scores.keys() == set(range(190, 200))
    assert scores[190] > 0.3 > 0.1 > scores[191]
    assert predict_probabilities("DROP", 1) == pytest.approx(scores)


def test_next_cell_accuracy_matches_most_frequent_destination_baseline(
    spark, medium_tables
):
    moves = run_sql(medium_tables, f"SELECT * FROM {MOVES} ORDER BY to_eci")
    transition_counts = defaultdict(Counter)
    for _, move_time, from_eci, to_eci in moves:
        if move_time < CUTOFF:
            transition_counts[from_eci][to_eci] += 1
    baseline = {
        eci: counts.most_common(1)[0][0] for eci, counts in transition_counts.items()
    }

    rows = predict_next_cell(spark, medium_tables).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        move for move in moves if move[1] >= CUTOFF
    )
    assert all(row.predicted_eci != row.from_eci for row in rows)
    assert all(
        (row.predicted_eci is None) == (row.from_eci not in baseline) for row in rows
    )
    num_correct = sum(row.to_eci == row.predicted_eci for row in rows)
    assert num_correct >= sum(
        row.to_eci == baseline.get(row.from_eci) for row in rows
    ) - 0.02 * len(rows)


def test_subscriber_history_and_previous_cell_override_most_frequent_destination(spark):
    def make_trip_events(imsi: int, route: list[int], start_times) -> list[dict]:
        event_specs = (
            f"R{eci}@{start + i}"
            for start in start_times
            for i, eci in enumerate(route)
        )
        return make_events("a", " ".join(event_specs), imsi=imsi)

    events = make_trip_events(1, [5, 6], range(0, 20_000, 1_000)) + make_trip_events(
        2, [5, 7], range(0, 8_000, 1_000)
    )
    events += make_trip_events(3, [4, 5, 8], range(0, 8_000, 1_000))
    for imsi, route in ((2, [5, 9]), (11, [5, 9]), (12, [4, 5, 9])):
        events += make_trip_events(imsi, route, range(CUTOFF, CUTOFF + 30_000, 1_000))

    rows = (
        predict_next_cells(make_feed_df(spark, EVENTS, events), CUTOFF)
        .where("from_eci = 5")
        .collect()
    )
    assert {(row.imsi, row.predicted_eci) for row in rows} == {(2, 7), (11, 6), (12, 8)}


def test_forecast_beats_previous_day_baseline(spark, medium_tables):
    hourly_sql = f"SELECT eci, event_time // 3600 * 3600, count(*) FROM {EVENTS_WITH_CELL_AND_TIME} GROUP BY ALL"
    counts = Counter(
        {(eci, hour): count for eci, hour, count in run_sql(medium_tables, hourly_sql)}
    )
    known_cells = sorted({eci for eci, hour in counts if hour < CUTOFF})

    rows = sorted(forecast_cell_load(spark, medium_tables).collect())
    assert [row[:4] for row in rows] == [
        (eci, hour, counts[eci, hour], counts[eci, hour - DAY])
        for eci in known_cells
        for hour in range(CUTOFF, CUTOFF + DAY, HOUR)
    ]
    total_abs_error = sum(abs(row.forecast_events - row.actual_events) for row in rows)
    assert total_abs_error <= 0.95 * sum(
        abs(row.previous_day_events - row.actual_events) for row in rows
    )


def test_forecast_reproduces_daily_seasonality_and_ignores_future_data(spark):
    events = [
        {"eci": eci, "event_time": CUTOFF - days_ago * DAY + hour * HOUR}
        for eci in (1, 2)
        for days_ago in (1, 2)
        for hour in range(24)
        for _ in range(eci * (1 + hour % 3))
    ]
    events += [{"eci": eci, "event_time": CUTOFF} for eci in (1, 3)] * 500
    forecast_df = forecast_load(make_feed_df(spark, EVENTS, events), CUTOFF)
    assert [
        row.forecast_events for row in sorted(forecast_df.collect())
    ] == pytest.approx([eci * (1 + hour % 3) for eci in (1, 2) for hour in range(24)])


def test_forecast_uses_full_history_with_time_decay(spark):
    active_days_by_eci = {1: range(1, 41), 2: range(1, 13), 3: range(29, 41), 4: [400]}
    events = [
        {"eci": eci, "event_time": CUTOFF - days_ago * DAY + hour * HOUR}
        for eci, active_days in active_days_by_eci.items()
        for days_ago in active_days
        for hour in range(24)
    ]
    forecast_df = forecast_load(make_feed_df(spark, EVENTS, events * 4), CUTOFF)
    totals = dict(forecast_df.groupBy("eci").sum("forecast_events").collect())
    assert totals[1] == pytest.approx(96, rel=0.01)
    assert totals[1] > totals[2] > totals[3] > 1 > totals[4] > 0


def test_cells_are_assigned_to_nearest_centroid(spark, medium_tables):
    hourly_sql = f"SELECT eci, event_time // 3600 % 24, count(*) FROM {EVENTS_WITH_CELL_AND_TIME} GROUP BY ALL"
    counts = defaultdict(lambda: np.zeros(24))
    for eci, hour, count in run_sql(medium_tables, hourly_sql):
        counts[eci][hour] = count

    rows = sorted(cluster_cell_profiles(spark, medium_tables).collect())
    assert [row[:3] for row in rows] == [
        (eci, counts[eci].sum(), counts[eci].argmax()) for eci in sorted(counts)
    ]
    profiles = np.array([counts[row.eci] / row.event_rows for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles - centroids[labels], axis=1)
    nearest_labels = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert (nearest_labels == labels).mean() >= 0.95
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_each_distinct_profile_gets_one_cluster_even_if_rare(spark, shapes):
    events = [
        {"eci": eci, "event_time": CUTOFF + min(eci, shapes) * HOUR}
        for eci in range(1, 200)
    ]
    rows = profile_clusters(make_feed_df(spark, EVENTS, events)).collect()
    assert len({(row.peak_hour, row.cluster_no) for row in rows}) == shapes
    assert {row.cluster_no for row in rows} == set(range(shapes))


def test_flags_bulk_dialer_and_sim_box_but_not_heavy_user(spark):
    rng, legs, events = random.Random(1), [{}], [{}]

    def add_subscriber(
        phone: str,
        calls_out: int,
        calls_in: int,
        num_contacts: int,
        avg_duration: int,
        num_cells: int,
    ):
        for i in range(calls_out + calls_in):
            contact = f"+77{i % num_contacts}"
            end = 10 + int(avg_duration * rng.uniform(0.5, 1.5))
            call_type = "MO" if i < calls_out else "MT"
            caller, callee = (phone, contact) if call_type == "MO" else (contact, phone)
            fields = {"to_phone_enc": callee, "call_type": call_type, "answer_ts": 10}
            legs.append(make_call(len(legs), 1, end, caller, **fields))
        events.extend(
            make_events(phone, " ".join(f"R{eci}@1" for eci in range(num_cells)))
        )

    for subscriber in range(100, 250):
        calls_out, calls_in, num_cells = (rng.randint(3, 12) for _ in range(3))
        add_subscriber(
            f"+{subscriber}",
            calls_out,
            calls_in,
            rng.randint(2, 5),
            rng.randint(40, 160),
            num_cells,
        )
    add_subscriber(
        "+1", calls_out=300, calls_in=1, num_contacts=300, avg_duration=5, num_cells=6
    )
    add_subscriber(
        "+2", calls_out=200, calls_in=0, num_contacts=195, avg_duration=120, num_cells=1
    )
    add_subscriber(
        "+3",
        calls_out=200,
        calls_in=150,
        num_contacts=40,
        avg_duration=90,
        num_cells=15,
    )

    rows = detect_abnormal_callers(
        make_feed_df(spark, CALLS, legs), make_feed_df(spark, EVENTS, events)
    ).collect()
    assert len(rows) == 153
    assert {row.phone: row.pattern for row in rows if row.flagged} == {
        "1": "bulk_dialer",
        "2": "sim_box",
    }
