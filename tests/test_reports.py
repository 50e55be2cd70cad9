"""Tests for dataset job outputs and the error bounds of approximate reports."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdshort.plans.datasets import queries as datasets
from holdshort.plans.diagnostics import queries as diagnostics
from holdshort.plans.evaluation import queries as evaluation
from holdshort.plans.features import queries as features
from holdshort.plans.features.catalog import CATEGORICAL, MODEL_FEATURES
from holdshort.sources.outputs import OutputFolder
from tests.support import collect_column, run_reference_sql


@pytest.fixture(scope="module")
def numbers(medium_data):
    return (
        run_reference_sql("numeric_values", medium_data).to_pandas().groupby("feature")
    )


def assert_near_rank(values, estimate, probability):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_writes_both_splits_and_feature_list(spark, small_data, tmp_path):
    splits_df = datasets.training_and_validation_sets(spark, small_data, str(tmp_path))
    published = OutputFolder(spark, str(tmp_path)).latest()
    for split in ("train", "validation"):
        written_df = published.read(f"sets/split_name={split}")
        assert written_df.columns == ["row_id", "target", *MODEL_FEATURES]
        assert collect_column(written_df, "row_id") == collect_column(
            splits_df.where(splits_df.split_name == split), "row_id"
        )
    categorical_flags = dict(published.read("feature_columns").collect())
    assert categorical_flags == {name: name in CATEGORICAL for name in MODEL_FEATURES}


def test_flight_codes_decode_to_original_categories(spark, odd_data, tmp_path):
    dictionary_df = datasets.category_dictionary(spark, odd_data, str(tmp_path))
    value_by_code = {
        (row.feature, row.category_code): row.feature_value
        for row in dictionary_df.collect()
    }
    encoded_rows = (
        OutputFolder(spark, str(tmp_path)).latest().read("flight_codes").collect()
    )
    decoded = {
        (row.row_id, name): value_by_code.get((name, row[name]))
        for row in encoded_rows
        for name in CATEGORICAL
    }
    expected_rows = run_reference_sql("category_values", odd_data).to_pylist()
    assert decoded == {
        (row["row_id"], row["feature"]): row["feature_value"] for row in expected_rows
    }


def test_oneway_reports_are_sorted_by_feature_value(spark, small_data, tmp_path):
    feature_types = {"distance": int, "route_delay_rate": float, "origin": str}
    diagnostics.oneway_report(spark, small_data, str(tmp_path), list(feature_types))
    reports_dir = Path(OutputFolder(spark, str(tmp_path)).latest().path("oneway"))
    for feature, value_type in feature_types.items():
        values = pq.read_table(reports_dir / f"feature={feature}")[
            "feature_value"
        ].to_pylist()
        assert len(values) > 10 and values == sorted(values, key=value_type)


def test_approximate_quantiles(spark, medium_data, numbers):
    estimates = diagnostics.approx_feature_quantiles(spark, medium_data).collect()
    assert len(estimates) == 5 * 99
    for feature in diagnostics.CONTINUOUS_FEATURES:
        values = numbers.get_group(feature).number.to_numpy()
        quantiles = [value for name, _, value in sorted(estimates) if name == feature]
        assert quantiles == sorted(quantiles)
        for percent, quantile in enumerate(quantiles, 1):
            assert_near_rank(values, quantile, percent / 100)


def test_approximate_deciles(spark, medium_data, numbers):
    profile = sorted(diagnostics.approx_oneway_deciles(spark, medium_data).collect())
    for feature in diagnostics.CONTINUOUS_FEATURES:
        rows, buckets = numbers.get_group(feature), [
            b for b in profile if b.feature == feature
        ]
        assert [bucket.bucket_number for bucket in buckets] == list(
            range(1, len(buckets) + 1)
        )
        assert all(
            lower.high_value < upper.low_value for lower, upper in pairwise(buckets)
        )
        for bucket in buckets:
            bucket_rows = rows[rows.number.between(bucket.low_value, bucket.high_value)]
            assert bucket.flight_count == len(bucket_rows)
            assert bucket.mean_target == pytest.approx(bucket_rows.target.mean())
        assert sum(bucket.flight_count for bucket in buckets) == len(rows)
        for probability in np.arange(1, 10) / 10:
            low, high = np.quantile(
                rows.number,
                [probability - 0.001, probability + 0.001],
                method="nearest",
            )
            assert any(low <= bucket.high_value <= high for bucket in buckets)


def test_approximate_category_counts(spark, medium_data):
    values_by_feature = (
        run_reference_sql("category_values", medium_data).to_pandas().groupby("feature")
    )
    counts = diagnostics.approx_category_counts(spark, medium_data).collect()
    assert {row.feature for row in counts} == set(CATEGORICAL)
    for row in counts:
        values = values_by_feature.get_group(row.feature).feature_value
        assert row.filled_rows == values.count()
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_approximate_roc_auc(spark, medium_data):
    exact_metrics = run_reference_sql("roc_auc_and_log_loss", medium_data).to_pylist()
    estimates = {
        row.model_id: row
        for row in evaluation.estimate_roc_auc(spark, medium_data).collect()
    }
    assert len(estimates) == len(exact_metrics)
    for expected in exact_metrics:
        actual = estimates[expected["model_id"]]
        assert actual.usable_rows == expected["positives"] + expected["negatives"]
        if expected["roc_auc"] is None:
            assert actual.auc_estimate is None
        else:
            assert (
                actual.auc_low
                <= expected["roc_auc"]
                <= actual.auc_high
                <= actual.auc_low + 0.005
            )


def test_noise_feature_is_uncorrelated_with_target(spark, medium_data):
    noise = features.noise_feature(spark, medium_data).toPandas()
    flights = (
        run_reference_sql("clean_flights", medium_data)
        .to_pandas()
        .merge(noise, how="outer")
    )
    assert len(flights) == len(noise) and flights.target.notna().all()
    assert abs(flights.random_feature.corr(flights.target)) < 5 / np.sqrt(len(flights))
