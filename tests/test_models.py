"""Tests for encoding, early stopping, tuning and persistence on a small table with a known signal."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from holdshort.operators.splits import (
    assign_folds_by_boundaries,
    assign_stratified_folds,
)
from holdshort.sources.readers import create_local_table
from tests.support import collect_column


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(4)
    rows = []
    for row_id in range(1200):
        colour = rng.choice(["red", "green", "blue", None])
        size = rng.random()
        target = int(rng.random() < 0.1 + 0.4 * (colour == "green") + 0.4 * size)
        day = date(2000, 1, 1) + timedelta(days=row_id // 10)
        rows.append((row_id, day, target, colour, size, rng.random(), 0.0))
    numeric_columns = dict.fromkeys(["size", "noise", "blank"], "double")
    schema = {
        "row_id": "bigint",
        "day": "date",
        "target": "int",
        "colour": "string",
        **numeric_columns,
    }
    return create_local_table(spark, rows, schema)


@pytest.fixture(scope="module")
def sides(table):
    return table.filter("row_id < 900"), table.filter("row_id >= 900")


def test_boundary_folds_match_stratified_folds_without_materializing_table(table):
    timestamped_df = table.withColumn(
        "at", F.expr("to_timestamp_ntz(timestamp_micros(-row_id))")
    )
    order_by = ["colour", "day", "at"]
    folds_df = assign_folds_by_boundaries(timestamped_df, "target", order_by, 5)
    assert collect_column(folds_df, "fold") == collect_column(
        assign_stratified_folds(timestamped_df, "target", order_by, 5), "fold"
    )
    assert not folds_df.inputFiles()


def test_ties_at_fold_boundary_are_split_evenly(table):
    def get_fold_sizes(folds_df):
        return sorted(folds_df.groupBy("target", "fold").count().collect())

    expected = get_fold_sizes(assign_stratified_folds(table, "target", ["blank"]))
    assert (
        get_fold_sizes(assign_folds_by_boundaries(table, "target", ["blank"]))
        == expected
        and len(expected) == 4
    )
