"""Tests that streaming output is independent of arrival order, batching and restarts."""

import time

import pytest
from holdshort.streaming import queries
from tests.support import (
    assert_same_rows,
    read_rows,
    run_reference_sql,
    stop_at_next_publish,
    write_rows,
)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (queries.stream_flight_corrections, "flight_corrections"),
    ],
)
def test_recovers_from_interruption_before_and_after_batch_commit(
    spark, odd_data, tmp_path, job, source
):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    rows = read_rows(odd_data, source)
    data_dir = write_rows(input_dir, source, rows[::3])
    job(spark, data_dir, output_dir)
    for batch_rows, committed in [(rows[1::3], False), (rows[2::3], True)]:
        write_rows(input_dir, source, batch_rows)
        with stop_at_next_publish(committed):
            job(spark, data_dir, output_dir)
        assert_same_rows(
            job(spark, data_dir, output_dir), run_reference_sql(job.__name__, data_dir)
        )
