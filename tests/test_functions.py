"""Tests for column expressions against hand-computed values."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdshort.functions import binning, dates, interactions, metrics, parsing
from holdshort.sources.readers import create_local_table
from tests.support import collect_column


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(build_expr, values, dtype):
        df = create_local_table(spark, enumerate(values), {"row_id": "int", "x": dtype})
        return collect_column(df.withColumn("result", build_expr(F.col("x"))), "result")

    return evaluate_expression


def test_parses_prefixed_integers(evaluate):
    valid_cases = {
        "c-8": 8,
        "c-07": 7,
        " c-7 ": 7,
        "c-c-7": 7,
        "7": 7,
        "c--7": -7,
        "\x0b+7\r": 7,
    }
    # Synthetic malformed values.
    invalid_inputs = [
        "C-7",
        "c-7.0",
        "c–7",
        "c-",
        "",
        "7 7",
        "c-٧",
        "7\x00",
        "c-2147483648",
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(parsing.prefixed_int, cases, "string") == list(cases.values())


def test_validates_and_formats_hhmm(evaluate):
    cases = {
        0: "00:00",
        5: "00:05",
        130: "01:30",
        160: None,
        2359: "23:59",
        2400: None,
        -1: None,
    }
    actual = evaluate(
        lambda x: parsing.format_hhmm(parsing.valid_hhmm(x)), cases, "bigint"
    )
    assert actual == list(cases.values())


def test_greedy_hhmm_matches_strptime(evaluate):
    def parse_with_strptime(number):
        try:
            return datetime.strptime(str(number), "%H%M")
        except ValueError:
            return None

    numbers = range(-5, 2500)
    times = evaluate(
        lambda x: parsing.hhmm_to_timestamp(parsing.greedy_hhmm(x)), numbers, "bigint"
    )
    assert times == [parse_with_strptime(number) for number in numbers]


def test_date_from_parts_accepts_leap_day_and_returns_null_for_invalid_days(evaluate):
    days = evaluate(
        lambda x: parsing.date_from_parts(2000, F.lit(2), x), [29, 30, 0, None], "int"
    )
    assert days == [date(2000, 2, 29), None, None, None]


def test_year_increments_after_gap_over_180_days(evaluate):
    january_1 = date(2000, 1, 1)
    june_29 = date(2000, 6, 29)
    june_30 = date(2000, 6, 30)
    assert dates.year_starts([june_29, january_1]) == []

    days = [january_1, june_30, date(2000, 12, 31)]
    year_starts = dates.year_starts(days)
    expected = [january_1, date(2001, 6, 30), date(2002, 12, 31)]
    assert (
        evaluate(lambda x: dates.continuous_date(x, year_starts), days, "date")
        == expected
    )
    assert [dates.to_continuous_date(day, year_starts) for day in days] == expected


def test_within_hours_wraps_around_midnight(evaluate):
    flags = evaluate(
        lambda x: dates.within_hours(x, 22, 5), [21, 22, 0, 5, 6, None], "int"
    )
    assert flags == [0, 1, 1, 1, 0, None]


def test_fixed_bins_are_right_closed(evaluate):
    def bin_distance(x):
        return binning.bin_by_edges(x, [0, 500, 1000, math.inf], "SML")

    distances = [0, 1, 500, 501, 1000, 1001, None]
    assert evaluate(bin_distance, distances, "bigint") == [
        None,
        "S",
        "S",
        "M",
        "M",
        "L",
        None,
    ]


def test_equal_width_bins(evaluate):
    bins = binning.EqualWidthBins(100, 3000)
    assert evaluate(bins.label, [100, 680, 681, 3000, 9000, None], "bigint") == [
        *["(97.1, 680.0]"] * 2,
        "(680.0, 1260.0]",
        *["(2420.0, 3000.0]"] * 2,
        None,
    ]


@pytest.mark.parametrize("value", [0, 1, -3, 700, 2**63 - 1, -(2**63)])
def test_constant_value_maps_to_middle_bin(evaluate, value):
    bins = binning.EqualWidthBins(value, value)
    assert evaluate(bins.number, [value], "bigint") == [3]
    assert len(set(bins.labels)) == 5


def test_binning_preserves_precision_for_large_integers(evaluate):
    bins = binning.EqualWidthBins(2**62, 2**62 + 5)
    assert evaluate(bins.number, [2**62 + n for n in range(6)], "bigint") == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]


def test_ceil_grid_index_assigns_boundary_values_to_lower_bin(evaluate):
    edges = [step / 100 for step in range(101)]
    fractions = edges + [math.nextafter(edge, 2) for edge in edges]
    indexes = evaluate(lambda x: binning.ceil_grid_index(x, 100), fractions, "double")
    assert indexes == [*range(101), *range(1, 102)]


def test_power_is_exact_and_returns_null_on_overflow(evaluate):
    squares = evaluate(
        lambda x: interactions.power(x, 2), [-3, 3037000499, 3037000500], "bigint"
    )
    assert squares == [9, 3037000499**2, None]


def test_noise_is_uniform_and_depends_only_on_id_and_seed(evaluate):
    ids = range(10**10, 10**10 + 10_000)
    noise = evaluate(lambda x: interactions.uniform_noise(x, 1), ids, "bigint")
    assert 0 <= min(noise) and max(noise) < 1
    assert np.abs(np.histogram(noise, 10, (0, 1))[0] - 1000).max() <= 150
    assert abs(np.corrcoef(noise, ids)[0, 1]) < 0.05
    assert (
        evaluate(lambda x: interactions.uniform_noise(x, 1), ids[::-7], "bigint")
        == noise[::-7]
    )
    assert (
        evaluate(lambda x: interactions.uniform_noise(x, 2), ids[:5], "bigint")
        != noise[:5]
    )


def test_error_rates(spark):
    schema = dict.fromkeys(metrics.CONFUSION_CELLS, "bigint")
    counts = create_local_table(spark, [(5, 1, 2, 2), (3, 0, 0, 0)], schema)
    both_classes, one_class = (
        counts.withColumns(metrics.error_rates()).drop(*schema).collect()
    )
    assert tuple(both_classes) == pytest.approx((1 / 6, 1 / 2, 2 / 3, 4 / 7))
    assert tuple(one_class) == (0.0, None, None, 0.0)
