"""Tests for reports on small inputs with hand-calculated expected values."""

import math
from datetime import date, datetime

import pytest

from holdshort.operators import lookups
from holdshort.plans.cleaning.queries import departure_time_audit
from holdshort.plans.datasets.queries import category_target_encoding
from holdshort.plans.evaluation import queries as evaluation
from holdshort.plans.events.queries import event_history_features, event_peer_features
from holdshort.plans.features import queries as features
from holdshort.plans.maintenance.queries import daily_history_snapshots
from holdshort.sources.readers import read_table
from tests.support import assert_same_rows, collect_column, make_flight, write_rows

DELAYED = {"dep_delayed_15min": True}


def write_scores(data_dir, *rows) -> str:
    """Write (model_id, fold, target, score) rows to `flight_scores`, with row IDs starting at 1."""
    columns = ("row_id", "model_id", "fold", "target", "score")
    records = [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(rows, 1)]
    return write_rows(data_dir, "flight_scores", records)


def write_events(data_dir, *rows) -> str:
    """Write (hour, user_id, event_type, value) rows as same-day events, with IDs starting at 1."""
    return write_rows(
        data_dir,
        "events",
        [
            {
                "event_id": event_id,
                "ts": hour and datetime(2024, 1, 1, hour),
                "user_id": user_id,
            }
            | {"event_type": event_type, "value": value}
            for event_id, (hour, user_id, event_type, value) in enumerate(rows, 1)
        ],
    )


def test_score_equal_to_threshold_is_predicted_negative(spark, tmp_path):
    data_dir = write_scores(
        tmp_path, (1, 0, 0, 0.07), (1, 1, 1, 0.5), (1, 0, -1, 0.9), (1, 0, 1, math.nan)
    )
    metrics_by_threshold = {
        row[1]: row[2:]
        for row in evaluation.sweep_thresholds(spark, data_dir).collect()
    }
    assert len(metrics_by_threshold) == 101
    assert metrics_by_threshold[6] == (0, 1, 0, 1, 1.0, 0.0, 2 / 3, False)
    assert metrics_by_threshold[7] == (1, 0, 0, 1, 0.0, 0.0, 1.0, True)
    assert metrics_by_threshold[49] == (1, 0, 0, 1, 0.0, 0.0, 1.0, False)
    assert metrics_by_threshold[50] == (1, 0, 1, 0, 0.0, 1.0, 0.0, False)


def test_calibration_bins_include_upper_bound(spark, tmp_path):
    rows = [
        (1, 0, 0, 0.0),
        (1, 0, 1, 0.1),
        (1, 1, 1, 0.3),
        (1, 1, 0, 1.0),
        (1, 0, 0, 1.5),
    ]
    bins = sorted(
        evaluation.compute_score_calibration(
            spark, write_scores(tmp_path, *rows)
        ).collect()
    )
    assert bins == [(1, 1, 2, 0.05, 0.5), (1, 3, 1, 0.3, 1.0), (1, 10, 1, 1.0, 0.0)]


def test_best_trial_breaks_ties_by_lowest_depth_with_nulls_last(spark, tmp_path):
    hyperparams = {
        1: (0.1, None),
        2: (0.01, 6),
        3: (None, 4),
        4: (0.1, 4),
        5: (0.1, 2),
        6: (0.1, 1),
    }
    columns = ("model_id", "learning_rate", "tree_depth")
    write_rows(
        tmp_path,
        "model_trials",
        [dict(zip(columns, (n, *params))) for n, params in hyperparams.items()],
    )
    perfect_scores = [
        (model_id, 0, label, 0.2 + label / 2)
        for model_id in range(1, 6)
        for label in (0, 1)
    ]
    trials_df = evaluation.select_best_trial(
        spark, write_scores(tmp_path, *perfect_scores, (5, 1, 1, 0.9))
    )
    assert [row[3:] for row in sorted(trials_df.collect())] == [
        *[(1, 1.0, False)] * 3,
        (1, 1.0, True),
        (2, None, False),
        (0, None, False),
    ]


def test_segment_metrics_use_clean_flights_and_logged_labels(spark, tmp_path):
    flights = [
        make_flight(1),
        make_flight(2, origin="Z", dep_time=5),
        make_flight(3, distance=None),
    ]
    write_rows(tmp_path, "flights", flights)
    data_dir = write_scores(tmp_path, (1, 0, 1, 0.75), (1, 0, 0, 0.5), (1, 0, 1, 0.9))
    actual = {
        row[1:3]: row[3:]
        for row in evaluation.compute_metrics_by_segment(spark, data_dir).collect()
    }
    first_flight_metrics = (1, 1.0, 0.75, 0, 0, 0, 1, None, 0.0, 1.0)
    second_flight_metrics = (1, 0.0, 0.5, 1, 0, 0, 0, 0.0, None, 0.0)
    assert actual == {
        ("unique_carrier", "C1"): (2, 0.5, 0.625, 1, 0, 0, 1, 0.0, 0.0, 1.0),
        ("origin", "X"): first_flight_metrics,
        ("origin", "Z"): second_flight_metrics,
        ("hour_of_day", "9"): first_flight_metrics,
        ("hour_of_day", "0"): second_flight_metrics,
    }


def test_calendar_windows_count_days_without_flights(spark, tmp_path):
    flight_specs = [
        (1, 1, DELAYED),
        (1, 1, {}),
        (1, 8, DELAYED),
        (1, 9, {}),
        (1, 31, {}),
        (2, 1, {}),
    ]
    rows = [
        make_flight(n, month, day, **overrides)
        for n, (month, day, overrides) in enumerate(flight_specs)
    ]
    actual_df = features.route_calendar_day_averages(
        spark, write_rows(tmp_path, "flights", rows)
    )
    assert [row[1:] for row in sorted(actual_df.collect())] == [
        (0, 0, None, None),
        (0, 0, None, None),
        (2, 2, 0.5, 0.5),
        (1, 3, 1.0, 2 / 3),
        (0, 4, None, 0.5),
        (1, 3, 0.0, 1 / 3),
    ]


def test_snapshots_include_flights_on_snapshot_date(spark, tmp_path):
    rows = [
        make_flight(1, 1, 1, **DELAYED),
        make_flight(2, 1, 1),
        make_flight(3, 1, 5, origin="Z"),
        make_flight(4, 1, 5),
    ]
    snapshots = sorted(
        daily_history_snapshots(spark, write_rows(tmp_path, "flights", rows)).collect()
    )
    assert [row for row in snapshots if row.entity_kind != "dest"] == [
        ("carrier", "C1", date(2000, 1, 1), 2, 1, 2, 1, 0.5),
        ("carrier", "C1", date(2000, 1, 5), 2, 0, 4, 1, 0.25),
        ("origin", "X", date(2000, 1, 1), 2, 1, 2, 1, 0.5),
        ("origin", "X", date(2000, 1, 5), 1, 0, 3, 1, 1 / 3),
        ("origin", "Z", date(2000, 1, 5), 1, 0, 1, 0, 0.0),
    ]


@pytest.mark.parametrize("validation_label", [False, True])
def test_validation_labels_do_not_leak_into_target_encoding(
    spark, tmp_path, validation_label
):
    labels = [
        True,
        False,
        False,
        True,
        False,
        False,
        False,
        False,
        *[validation_label] * 2,
    ]
    rows = [
        make_flight(n, 1, n, dep_delayed_15min=label)
        for n, label in enumerate(labels, 1)
    ]
    rows[-1]["origin"] = "never seen"
    encoded_df = category_target_encoding(spark, write_rows(tmp_path, "flights", rows))
    expected = [None, 1.0, 1 / 2, 1 / 3, 2 / 4, 2 / 5, 2 / 6, 2 / 7, 2 / 8, 2 / 8]
    assert collect_column(encoded_df, "unique_carrier_encoded") == expected
    assert collect_column(encoded_df, "origin_encoded") == [*expected[:-1], None]


def test_departure_time_audit_lists_only_parsing_mismatches(spark, tmp_path):
    dep_times = [130, 130, 5, 160, 900, 2400, None]
    rows = [
        make_flight(n, dep_time=dep_time, dep_delayed_15min=n == 1)
        for n, dep_time in enumerate(dep_times)
    ]
    actual = sorted(
        departure_time_audit(spark, write_rows(tmp_path, "flights", rows)).collect()
    )
    assert actual == [
        (5, "00:05", None, 1, 0),
        (130, "01:30", "13:00", 2, 1),
        (160, None, "16:00", 1, 0),
    ]


def test_event_history_skips_nulls_in_aggregates_but_not_in_lag(spark, tmp_path):
    rows = [
        (1, 7, "a", 8.0),
        (2, 7, "a", math.inf),
        (3, 7, "a", 4.0),
        (None, 7, "a", 1.0),
    ]
    actual_df = event_history_features(
        spark, write_events(tmp_path, *rows, (1, None, "a", 2.0))
    )
    assert [row[3:] for row in sorted(actual_df.collect())] == [
        (8.0, 0, None, None, None, None),
        (None, 1, 8.0, 8.0, 8.0, 8.0),
        (4.0, 1, 8.0, 8.0, None, 8.0),
        (1.0, 2, 6.0, 6.0, 4.0, 7.0),
        (2.0, None, None, None, None, None),
    ]


def test_event_peers_are_grouped_by_type_and_day(spark, tmp_path):
    rows = [
        (1, 7, "a"),
        (1, 7, "a"),
        (2, 8, "a"),
        (5, None, "a"),
        (2, 7, "b"),
        (2, 7, None),
    ]
    actual_df = event_peer_features(
        spark, write_events(tmp_path, *((*row, 0.0) for row in rows))
    )
    assert [row[4:] for row in sorted(actual_df.collect())] == [
        (1, 2, 1 / 3, True, False),
        (1, 2, 1 / 3, True, False),
        (0, 2, 0.0, False, False),
        (0, 2, None, False, True),
        (0, 1, None, True, True),
        (None, None, None, None, None),
    ]


@pytest.mark.parametrize("job", [event_history_features, event_peer_features])
def test_event_jobs_can_read_from_view(spark, odd_data, job):
    read_table(spark, odd_data, "events").createOrReplaceGlobalTempView("events")
    assert_same_rows(job(spark, "catalog:global_temp"), job(spark, odd_data))


def test_peers_of_skewed_key_are_counted_across_salts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    rows = [make_flight(n) for n in range(900)] + [
        make_flight(900, unique_carrier="C2", dep_time=1000)
    ]
    data_dir = write_rows(tmp_path, "flights", rows)
    for job, hot_key_expected, rare_key_expected in [
        (features.congestion_features, (899, 899, 900), (0, 0, 900)),
        (features.route_competition, (2, 899 / 900), (2, 0.0)),
        (features.first_last_flights, (True, True), (True, True)),
    ]:
        assert [row[1:] for row in sorted(job(spark, data_dir).collect())] == [
            hot_key_expected
        ] * 900 + [rare_key_expected]
