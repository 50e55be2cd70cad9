"""Tests for the full feature tables and the invariants shared by all features."""

import pytest
from pyspark.sql import functions as F

from holdshort.operators.profiling import fill_numeric
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.features import catalog, context, queries
from holdshort.plans.features.table import build_feature_table
from tests.support import assert_same_rows, read_rows, run_reference_sql, write_rows


def assert_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql("features_with_gaps", data_dir)
    features = build_feature_table(Flights.read(spark, data_dir))
    assert set(features.columns) == {*expected.column_names, catalog.NOISE}
    assert_same_rows(features.select(*expected.column_names), expected)


def test_features_match_reference_on_supplied_data(spark, medium_data):
    assert_matches_reference_sql(spark, medium_data)


def test_features_match_reference_on_edge_cases_with_small_slices(
    spark, odd_data, tiny_slices
):
    assert_matches_reference_sql(spark, odd_data)


def test_final_table_has_67_features_and_no_numeric_nulls(spark, odd_data):
    features = queries.flight_features(spark, odd_data).toArrow()
    assert len(set(catalog.MODEL_FEATURES)) == 67 and len(catalog.CATEGORICAL) == 12
    columns_with_nulls = [
        name for name in features.column_names if features[name].null_count
    ]
    assert columns_with_nulls == ["distance_bins"]


def test_no_target_leakage_into_current_or_earlier_rows(spark, odd_data, tmp_path):
    clean_rows = run_reference_sql("clean_flights", odd_data).to_pylist()
    clean_rows.sort(
        key=lambda row: (row["continuous_date"], row["dep_time"], row["row_id"])
    )
    ids = [row["row_id"] for row in clean_rows]
    is_unaffected = F.col("row_id").isin(ids[:201])
    flipped_ids = set(ids[200:])
    rows = read_rows(odd_data, "flights")
    for row in rows:
        if row["row_id"] in flipped_ids:
            row["dep_delayed_15min"] = not row["dep_delayed_15min"]
    modified_df = queries.flight_features(
        spark, write_rows(tmp_path, "flights", rows[::-1])
    )
    original_df = queries.flight_features(spark, odd_data)
    assert_same_rows(
        *(df.filter(is_unaffected).drop("target") for df in (modified_df, original_df))
    )
