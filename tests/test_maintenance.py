"""Incrementally updated tables match a full rebuild regardless of how changes are delivered."""

import pytest

from holdshort.plans.maintenance import queries
from holdshort.plans.maintenance.route_history import RouteHistory
from holdshort.plans.maintenance.traffic_history import TrafficHistory
from holdshort.sources.outputs import OutputFolder, Version
from tests.support import (
    assert_same_rows,
    collect_column,
    make_flight,
    read_rows,
    run_reference_sql,
    stop_at_next_publish,
    write_rows,
)


@pytest.mark.parametrize(
    ("job", "changes"),
    [
        (queries.merge_flight_corrections, "flight_corrections"),
        (queries.append_feed_to_history, "flight_feed"),
        (queries.refresh_route_features, "flight_corrections"),
    ],
)
def test_incremental_updates_recover_from_failure_and_are_idempotent(
    spark, odd_data, tmp_path, job, changes
):
    input_path = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir = write_rows(input_path, "flights", read_rows(odd_data, "flights"))
    rows = read_rows(odd_data, changes)

    write_rows(input_path, changes, rows[::2])
    assert_same_rows(
        job(spark, data_dir, output_dir), run_reference_sql(job.__name__, data_dir)
    )

    write_rows(input_path, changes, rows[1::2])
    with stop_at_next_publish(completed=False):
        job(spark, data_dir, output_dir)
    for _ in range(2):
        assert_same_rows(
            job(spark, data_dir, output_dir), run_reference_sql(job.__name__, odd_data)
        )


def test_late_arriving_record_rewrites_only_subsequent_rows(spark, tmp_path):
    other_route = {"unique_carrier": "C2", "origin": "P", "dest": "Q"}
    write_rows(
        tmp_path,
        "flights",
        [make_flight(1, 1), make_flight(2, 3), make_flight(3, 3, **other_route)],
    )
    data_dir = write_rows(
        tmp_path, "flight_feed", [make_flight(4, 2), make_flight(1, 2)]
    )
    output = OutputFolder(spark, str(tmp_path / "output"))
    queries.append_feed_to_history(spark, data_dir, output.path)
    assert collect_column(
        TrafficHistory(output).table.folder.latest().read("rows"), "row_id"
    ) == [2, 4]


def test_route_change_rewrites_subsequent_rows_on_both_routes(spark, tmp_path):
    routes = ["Y", "Y", "Y", "Z", "W"]
    write_rows(
        tmp_path,
        "flights",
        [make_flight(n, n, dest=dest) for n, dest in enumerate(routes, 1)],
    )
    data_dir = write_rows(
        tmp_path, "flight_corrections", [make_flight(2, 2, dest="Z", change_id=1)]
    )
    output = OutputFolder(spark, str(tmp_path / "output"))
    routes = queries.refresh_route_features(spark, data_dir, output.path)
    assert collect_column(routes, "route_popularity") == [0, 0, 1, 1, 0]
    assert collect_column(
        RouteHistory(output).table.folder.latest().read("rows"), "row_id"
    ) == [2, 3, 4]


@pytest.mark.parametrize(
    "job", [queries.append_feed_to_history, queries.refresh_route_features]
)
def test_features_are_written_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys, job
):
    write_rows(tmp_path, "flights", [make_flight(1, 1), make_flight(2, 3)])
    write_rows(tmp_path, "flight_feed", [make_flight(3, 2)])
    data_dir = write_rows(
        tmp_path, "flight_corrections", [make_flight(3, 2, change_id=1)]
    )
    original_write = Version.write

    def explain_and_write(version, name, df, *args):
        df.explain()
        return original_write(version, name, df, *args)

    monkeypatch.setattr(Version, "write", explain_and_write)
    job(spark, data_dir)
    plans = capsys.readouterr().out
    assert (
        plans.count("== Physical Plan ==") == 2
        and "hashpartitioning(part#" not in plans
    )
