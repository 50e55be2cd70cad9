"""Tests for physical plan properties that keep the jobs fast on large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from holdshort.plans.evaluation import queries as evaluation
from holdshort.plans.events.queries import event_peer_features
from holdshort.plans.features import queries as features


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_max_method_size(df: DataFrame, capsys) -> int:
    df.collect()
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_feature_codegen_stays_within_jit_method_size_limit(spark, odd_data, capsys):
    assert (
        get_max_method_size(features.flight_features(spark, odd_data), capsys) <= 8000
    )


@pytest.mark.parametrize(
    "job", [features.flight_features, features.route_delay_history]
)
def test_flights_are_scanned_and_shuffled_once_regardless_of_slicing(
    spark, odd_data, tiny_slices, capsys, job
):
    plan = get_executed_plan(job(spark, odd_data), capsys)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert not re.search("SinglePartition|Broadcast|Cartesian|BatchEvalPython", plan)


def test_uses_single_shuffle_when_no_key_is_split(spark, medium_data, capsys):
    plan = get_executed_plan(
        features.carrier_previous_flight(spark, medium_data), capsys
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        features.congestion_features,
        features.route_competition,
        features.first_last_flights,
        event_peer_features,
    ],
)
def test_peer_features_avoid_python_udfs_windows_and_sorts(
    spark, small_data, capsys, job
):
    plan = get_executed_plan(job(spark, small_data), capsys)
    assert not re.search("Python|Arrow|Pandas|Window|Sort", plan)


def test_row_features_avoid_shuffle_and_use_predicate_pushdown(
    spark, small_data, capsys
):
    plan = get_executed_plan(features.category_crosses(spark, small_data), capsys)
    assert (
        "Exchange" not in plan and "PushedFilters: [IsNotNull(unique_carrier)" in plan
    )


def test_metrics_scan_prunes_unused_columns(spark, small_data, capsys):
    plan = get_executed_plan(
        evaluation.compute_classification_metrics(spark, small_data), capsys
    )
    assert "ReadSchema: struct<model_id:bigint,target:int,score:double>" in plan
