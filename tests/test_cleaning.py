"""Tests for the outputs and input validation of the ingestion and cleaning jobs."""

from datetime import date

import pytest

from holdshort.plans.cleaning import exports, queries
from holdshort.sources.outputs import OutputFolder
from holdshort.sources.schemas import TABLES
from tests.support import (
    assert_same_rows,
    collect_column,
    make_flight,
    run_reference_sql,
    write_rows,
)


def test_cleaning_publishes_table_and_missing_value_profile(spark, odd_data, tmp_path):
    queries.clean_flights(spark, odd_data, str(tmp_path))
    published = OutputFolder(spark, str(tmp_path)).latest()
    assert_same_rows(
        published.read("clean_flights"), run_reference_sql("clean_flights", odd_data)
    )
    expected_profile = run_reference_sql("missing_value_profile", odd_data)
    assert_same_rows(published.read("missing_values"), expected_profile)


def test_year_inference_uses_incomplete_records_and_ignores_invalid_dates(
    spark, tmp_path
):
    rows = [
        make_flight(1, 1, 10),
        make_flight(2, 2, 29),
        make_flight(3, 6, 31),
        make_flight(4, 9, 1),
    ]
    clean_df = queries.clean_flights(spark, write_rows(tmp_path, "flights", rows))
    assert collect_column(clean_df, "continuous_date")[1:] == [
        date(2000, 2, 29),
        date(2001, 9, 1),
    ]
    assert collect_column(clean_df, "recreated_day_of_week") == [1, 2, 6]

    data_dir = write_rows(tmp_path, "flights", [make_flight(5, 6, 30, distance=None)])
    assert collect_column(queries.clean_flights(spark, data_dir), "continuous_date")[
        -1
    ] == date(2000, 9, 1)


def test_load_flight_files_is_idempotent(spark, odd_data, tmp_path):
    for _ in range(2):
        lines_df = queries.load_flight_files(spark, odd_data, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    valid_df = lines_df.filter("status = 'ok'").select(*TABLES["flights"])
    assert_same_rows(exports.get_flights_table(output).read(), valid_df)
    quarantine_df = exports.get_quarantine_table(output).read()
    assert quarantine_df.count() == lines_df.count() - valid_df.count()
    assert None not in collect_column(quarantine_df, "line_text")
