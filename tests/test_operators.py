"""Tests for quantiles, splits, lookups and evaluation against NumPy or pairwise reference results."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.operators import (
    evaluation,
    lookups,
    profiling,
    quantiles,
    splits,
    value_counts,
)
from holdshort.operators.drift import compute_numeric_drift
from holdshort.sources.readers import create_local_table
from tests.support import collect_column

SCORE_COLUMNS = {"row_id": "int", "model": "string", "target": "int", "score": "double"}


def compute_pairwise_auc(rows):
    positives = [score for *_, target, score in rows if target == 1]
    negatives = [score for *_, target, score in rows if target == 0]
    return np.mean([(p > n) + (p == n) / 2 for p in positives for n in negatives])


def test_exact_quantiles(spark, tiny_slices):
    rng = random.Random(1)
    rows = [(rng.choice([7.0, rng.gauss(0, 9), None]), n % 4, None) for n in range(300)]
    df = create_local_table(spark, rows, {"x": "double", "n": "int", "empty": "double"})
    percentiles = [0, 25, 33, 80, 100]
    actual = {
        (row.feature, row.quantile_pct): row.quantile_value
        for row in quantiles.exact_quantiles(df, df.columns, percentiles).collect()
    }
    for percentile in percentiles:
        assert actual["empty", percentile] is None
        for index, feature in enumerate(["x", "n"]):
            values = [row[index] for row in rows if row[index] is not None]
            assert actual[feature, percentile] == pytest.approx(
                np.percentile(values, percentile)
            )


@pytest.mark.parametrize("sizes", [[1, 3, 4], [2], [1, 1, 2, 2, 9, 9, 40], [5, 5, 5]])
def test_quantiles_of_group_sizes(spark, sizes):
    df = create_local_table(
        spark, [("k", n) for n in sizes], {"kind": "string", "size": "bigint"}
    )
    percentiles = {"low": 25, "high": 90}
    total_quantiles = quantiles.size_quantiles(df, "kind", "size", percentiles).first()
    running_quantiles = quantiles.running_size_quantiles(
        df, "kind", "size", percentiles
    ).first()
    assert total_quantiles[1:] == pytest.approx(
        np.percentile(np.repeat(sizes, sizes), [25, 90])
    )
    preceding_counts = [count for size in sizes for count in range(1, size)]
    assert running_quantiles[1:] == pytest.approx(
        np.percentile(preceding_counts, [25, 90])
    )


def test_quantile_day_is_weighted_by_row_count():
    first, last = date(2000, 1, 1), date(2000, 1, 11)
    assert splits.quantile_day({first: 9, last: 1}, 80) == first
    assert splits.quantile_day({first: 1, last: 9}, 80) == last
    assert splits.quantile_day({first: 4, last: 1}, 80) == date(2000, 1, 3)
    assert splits.quantile_day({first: 1}, 80) == first
    assert splits.quantile_day({}, 80) is None


def test_stratified_folds_are_contiguous_and_balanced_per_class(spark):
    df = spark.range(11).selectExpr("id AS row_id", "int(id > 6) AS y")
    folds_df = splits.assign_stratified_folds(df, "y", ["row_id"], folds=3)
    assert collect_column(folds_df, "fold") == [0, 0, 0, 1, 1, 2, 2, 0, 0, 1, 2]


def test_fill_numeric_imputes_only_numeric_columns(spark):
    schema = {"n": "int", "x": "double", "text": "string", "flag": "boolean"}
    df = create_local_table(spark, [(None, float("nan"), None, None)], schema)
    assert tuple(profiling.fill_numeric(df).first()) == (0, 0.0, None, None)


def test_large_lookup_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    join_key = (
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 1000).alias("key")
    )
    skewed_df = spark.range(40_000).select("id", join_key)
    lookup = lookups.Lookup(
        spark.range(900).selectExpr("id AS key", "id * 2 AS twice"), ["key"]
    )
    assert not lookup.is_small

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_pdf = (
            lookup.join(skewed_df, "id")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(joined_pdf) == 40_000
    assert joined_pdf.twice.equals((joined_pdf.key * 2).where(joined_pdf.key < 900))
    assert joined_pdf.task.value_counts().max() < 40_000 / 3


def test_roc_auc_gives_ties_half_weight(spark):
    rng = random.Random(2)
    rows = [(n, "m", rng.randint(0, 1), round(rng.random(), 1)) for n in range(200)]
    metrics = evaluation.score_metrics(
        create_local_table(spark, rows, SCORE_COLUMNS), []
    ).first()
    assert metrics.roc_auc == pytest.approx(compute_pairwise_auc(rows))


def test_approx_roc_auc_bounds_contain_exact_value(spark):
    rng = random.Random(3)
    score_fns = {
        "spread": lambda y: (rng.random() + y / 2) / 1.5,
        "tied": lambda y: rng.choice([0.0, 0.5, float(y)]),
        "crowded": lambda y: 0.3 + (rng.random() + y / 2) * 1e-9,
    }
    rows = [
        (n, name, n % 2, score_fn(n % 2))
        for name, score_fn in score_fns.items()
        for n in range(200)
    ]
    df = create_local_table(spark, [*rows, (0, "one class", 1, 0.4)], SCORE_COLUMNS)
    actual = {
        r.model: r for r in evaluation.approx_roc_auc(df, ["model"], "row_id").collect()
    }

    assert tuple(actual["one class"]) == ("one class", 1, None, None, None)
    for name in score_fns:
        bounds = actual[name]
        exact_auc = compute_pairwise_auc([row for row in rows if row[1] == name])
        assert bounds.usable_rows == 200
        assert bounds.auc_low <= min(exact_auc, bounds.auc_estimate)
        assert (
            max(exact_auc, bounds.auc_estimate)
            <= bounds.auc_high
            <= bounds.auc_low + 0.005
        )


def test_column_roc_auc_is_exact_across_packed_ranges(spark, monkeypatch):
    monkeypatch.setattr(value_counts, "ROW_VALUES", 7)
    monkeypatch.setattr(value_counts, "RANGE_VALUES", 100)
    rng = random.Random(3)
    rows = [
        (rng.randint(0, 1), rng.random(), rng.randint(0, 30), True) for _ in range(900)
    ]
    columns = {"fine": "double", "coarse": "int", "fixed": "boolean"}
    df = create_local_table(spark, rows, {"target": "int", **columns})
    auc_by_feature = dict(
        evaluation.column_metrics(df, columns).select("feature", "roc_auc").collect()
    )
    for index, name in enumerate(columns, 1):
        assert auc_by_feature[name] == pytest.approx(
            compute_pairwise_auc([(row[0], row[index]) for row in rows])
        )
    range_sizes = collect_column(
        value_counts.counts_by_range(df, ["fine"]).count(), "count", "part"
    )
    assert len(range_sizes) > 5 and sum(range_sizes) < len(rows) / 2


def test_numeric_drift_is_exact_for_low_cardinality_and_approximate_for_high(spark):
    df = spark.range(90_000).selectExpr(
        "if(id < 60000, 'old', 'new') AS side",
        "int(id >= 60000 AND id % 3 = 0) AS few",
        "if(id < 60000, id, id - 45000) / 7D AS many",
        "if(id < 60000, 0.3D, 0.1D + 0.2D) AS blurred",
    )
    drift = compute_numeric_drift(df, ["few", "many", "blurred"], "side", "old")
    assert drift["new", "few"] == pytest.approx((10_000, 1 / 3), abs=1e-12)
    assert drift["new", "many"] == pytest.approx((0, 0.25), abs=0.00075)
    assert drift["new", "blurred"] == (0, 0.0)


@pytest.mark.parametrize("words", [1, 1024])
def test_prefiltered_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(lookups, "FILTER_WORDS", words)
    df = spark.range(400).selectExpr("id AS row_id", "nullif(id % 200, 3) AS key")
    keys_df = spark.range(0, 300, 3).selectExpr("int(nullif(id, 6)) AS key")
    for join_fn, join_type in [
        (lookups.with_ids, "left_semi"),
        (lookups.without_ids, "left_anti"),
    ]:
        expected = collect_column(df.join(keys_df, "key", join_type), "row_id")
        assert collect_column(join_fn(df, keys_df, ["key"]), "row_id") == expected
