"""Tests comparing sliced statistics with a row-by-row reference implementation."""

import json
import math
import random
from collections import Counter
from functools import reduce
from itertools import pairwise
from statistics import fmean

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdshort.operators import slicing
from holdshort.operators import statistics as S
from holdshort.operators.numbering import add_row_numbers
from holdshort.operators.scan import add_statistics
from holdshort.operators.slicing import RANGE, SLICE, Sample, Slicer
from holdshort.sources.readers import create_local_table
from tests.support import assert_same_rows, collect_column

COLUMNS = {"row_id": "bigint", "day": "int", "a": "string", "b": "int", "x": "double"}
ORDER = ["day", "row_id"]


def build_all_statistics(keys):
    return {
        "count": S.prior_count("x", keys),
        "mean": S.prior_mean("x", keys),
        "lag": S.lagged("x", keys, 3),
        "rolling": S.rolling_mean("x", keys, 20),
        "trend": S.trend("x", keys, 4),
        "level": S.exponential_mean("x", keys, 7),
        "size": S.group_count(keys),
        "low": S.group_min("x", keys),
        "high": S.group_max("x", keys),
        "members": S.group_distinct("b", keys),
    }


def brute_force(rows, keys):
    """Compute the expected values of `build_all_statistics` for each row, keyed by row ID."""

    def mean(values):
        non_null = [value for value in values if value is not None]
        return fmean(non_null) if non_null else None

    sorted_rows = sorted(
        rows, key=lambda row: (row["day"] is not None, row["day"], row["row_id"])
    )
    results = {}
    for row in sorted_rows:
        if any(row[key] is None for key in keys):
            results[row["row_id"]] = [None] * 10
            continue
        group = [
            other
            for other in sorted_rows
            if all(other[key] == row[key] for key in keys)
        ]
        values = [
            r["x"] if r["x"] is not None and math.isfinite(r["x"]) else None
            for r in group
        ]
        prior_values = values[: group.index(row)]
        prior_non_null = [value for value in prior_values if value is not None]
        results[row["row_id"]] = [
            len(prior_non_null),
            mean(prior_non_null),
            prior_values[-3] if len(prior_values) >= 3 else None,
            mean(prior_values[-20:]),
            mean(
                curr - prev
                for prev, curr in pairwise(prior_values[-5:])
                if None not in (prev, curr)
            ),
            (
                reduce(lambda acc, value: 0.75 * acc + 0.25 * value, prior_non_null)
                if prior_non_null
                else None
            ),
            len(group),
            min((value for value in values if value is not None), default=None),
            max((value for value in values if value is not None), default=None),
            len({other["b"] for other in group} - {None}),
        ]
    return results


def assert_matches_brute_force(spark, rows, key_sets):
    statistics = {
        f"{name}_{index}": statistic
        for index, keys in enumerate(key_sets)
        for name, statistic in build_all_statistics(keys).items()
    }
    actual_df = add_statistics(
        create_local_table(spark, rows, COLUMNS), ORDER, statistics, ["row_id"]
    )
    records = [dict(zip(COLUMNS, values, strict=True)) for values in rows]
    results = [brute_force(records, keys) for keys in key_sets]
    expected_rows = [
        (i, *(value for result in results for value in result[i])) for i, *_ in rows
    ]
    assert_same_rows(
        actual_df, create_local_table(spark, expected_rows, dict(actual_df.dtypes))
    )


def make_skewed_rows(num_rows):
    rng = random.Random(num_rows)
    return [
        (
            row_id,
            rng.choice([5, rng.randint(0, 9), rng.choice([None, 0, 1, 2])]),
            rng.choice(["busy", "busy", "quiet", "", None, f"rare{row_id % 30}"]),
            rng.choice([1, 2, 3, None]),
            rng.choice([rng.random(), rng.random(), 1.0, None, math.nan, -math.inf]),
        )
        for row_id in rng.sample(range(num_rows), num_rows)
    ]


KEY_SETS = [[["a"]], [["a"], ["a", "b"]], [["a"], ["b"], ["a", "day"], ["day"]], [[]]]


@pytest.mark.parametrize("key_sets", KEY_SETS, ids=str)
def test_matches_brute_force_with_many_slices(spark, tiny_slices, key_sets):
    assert_matches_brute_force(spark, make_skewed_rows(400), key_sets)


@pytest.mark.parametrize("key_sets", KEY_SETS, ids=str)
def test_matches_brute_force_with_one_slice_per_range(spark, monkeypatch, key_sets):
    monkeypatch.setattr(slicing, "MIN_RANGE_ROWS", 1)
    assert_matches_brute_force(spark, make_skewed_rows(300), key_sets)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(0, 2),
            st.sampled_from(["p", "q", None]),
            st.none() | st.integers(0, 2),
            st.none() | st.floats(-100, 100),
        ),
        max_size=40,
    )
)
def test_matches_brute_force_on_arbitrary_small_tables(spark, tiny_slices, rows):
    assert_matches_brute_force(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        [["a"], ["b", "day"]],
    )


def test_exponential_mean_carries_across_all_null_slices(spark, tiny_slices):
    values = [4.0, 8.0, *[None] * 400, 1.0, 2.0]
    assert_matches_brute_force(
        spark,
        [(row_id, 1, "p", 1, value) for row_id, value in enumerate(values)],
        [["a"]],
    )


def test_matches_brute_force_on_long_single_key_history(spark, tiny_slices):
    assert_matches_brute_force(
        spark,
        [(row_id, 1, "p", 1, float(row_id % 7)) for row_id in range(700)],
        [["a"]],
    )


def test_large_values_do_not_reduce_precision_for_other_keys(spark):
    rows = [(n, 1, "huge", 1, 1e18) for n in range(5)] + [
        (n, 1, "tiny", 1, 0.1) for n in (5, 6, 7)
    ]
    assert_matches_brute_force(spark, rows, [["a"]])


def test_weighted_prior_mean_supports_preaggregated_rows(spark):
    preaggregated_row = (0, None, "p", 4, 3.0)
    df = create_local_table(
        spark, [preaggregated_row, (1, 1, "p", 1, 0.0), (2, 2, "p", 1, 1.0)], COLUMNS
    )
    means_df = add_statistics(
        df, ORDER, {"mean": S.prior_mean("x", ["a"]).weighted("b")}
    )
    assert collect_column(means_df, "mean") == [None, 3 / 4, 3 / 5]


@pytest.mark.parametrize(
    "statistic", [S.lagged, S.rolling_mean, S.trend, S.exponential_mean]
)
def test_rejects_zero_lookback(statistic):
    with pytest.raises(ValueError):
        statistic("x", ["a"], 0)


def test_ranges_are_balanced_when_rows_differ_only_in_id(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 3, id % 11) AS day"
    )
    sample = Sample.draw(skewed_df)
    range_sizes = (
        Slicer.fit(sample, ["day", "id"])
        .cut(skewed_df)
        .groupBy(RANGE)
        .count()
        .collect()
    )
    assert len(range_sizes) == sample.ranges
    assert max(row["count"] for row in range_sizes) < 1.3 * 60_000 / sample.ranges


def test_assigns_ranges_with_thousands_of_boundaries(spark):
    boundaries = tuple(json.dumps({"id": 3 * i}) for i in range(1, 5000))
    labelled_df = Slicer(("id",), boundaries, range_fits_in_slice=True).label_ranges(
        spark.range(15_000)
    )
    assert labelled_df.filter(f"{RANGE} <> id div 3").isEmpty()


def test_slice_size_is_bounded_when_all_sort_keys_tie(spark, tiny_slices):
    tied_df = spark.range(500).withColumn("day", F.lit(1))
    slice_ids = (
        Slicer.fit(Sample.draw(tied_df), ["day"])
        .cut(tied_df)
        .select(RANGE, SLICE)
        .collect()
    )
    assert max(Counter(slice_ids).values()) == slicing.SLICE_ROWS


def test_rows_are_numbered_within_groups(spark, tiny_slices):
    rows = make_skewed_rows(300)
    numbered_df = add_row_numbers(
        create_local_table(spark, rows, COLUMNS), ["row_id"], by=["a"]
    )
    for row in numbered_df.collect():
        group = sorted(row_id for row_id, _, key, *_ in rows if key == row.a)
        assert (row.position, row.group_rows) == (
            group.index(row.row_id) + 1,
            len(group),
        )


def test_slice_size_is_bounded_when_some_sort_keys_tie(spark, monkeypatch):
    monkeypatch.setattr(slicing, "SLICE_ROWS", 250)
    df = spark.range(1_000).selectExpr("if(id < 400, null, id) AS day")
    slice_ids = (
        Slicer.fit(Sample(df, 1_000, 8), ["day"]).cut(df).select(RANGE, SLICE).collect()
    )
    assert max(Counter(slice_ids).values()) == 250
