"""Measure feature drift between groups of rows and a baseline group."""

import sys
from collections.abc import Iterator, Sequence
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.operators.reshaping import stack_columns

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sketch is compacted three times, and each pass lowers the CDF at any value by less than
# 1 / SKETCH_POINTS. The error in numeric drift is therefore at most 0.00075.
SKETCH_POINTS = 4_000
_SKETCH_SCHEMA = "name string, feature int, points binary, weights binary"
_BATCHES_PER_SKETCH = 25
_MERGE_FAN_IN = 128
_DECIMALS = 8


class Drift(NamedTuple):
    """The number of rows with values not covered by the baseline, and a distance in [0, 1]."""

    novel_rows: int
    distance: float


def compute_categorical_drift(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    baseline: str,
    sizes: dict[str, int],
) -> dict[tuple[str, str], Drift]:
    """Compute the unseen-value row count and total variation distance per group and feature.

    Null is treated as a category. `group_col` identifies each row's group, and `sizes` holds the
    row count of every non-empty group.
    """
    group_index = {name: i for i, name in enumerate(sizes)}
    counts = stack_columns(df, features, "string", [group_col]).groupBy(
        "feature", "value"
    )
    counts = counts.agg(
        F.array(*(F.count_if(F.col(group_col) == name) for name in sizes)).alias("rows")
    )
    baseline_count = F.col("rows")[group_index[baseline]]
    metrics = []
    for name, size in sizes.items():
        group_count = F.col("rows")[group_index[name]]
        distance = (
            F.sum(F.abs(group_count / size - baseline_count / sizes[baseline])) / 2
        )
        novel_count = F.sum(F.when(baseline_count == 0, group_count).otherwise(0))
        metrics.append(F.struct(novel_count, F.least(distance, F.lit(1.0))))
    return {
        (name, feature): Drift(*drift)
        for feature, *drifts in counts.groupBy("feature").agg(*metrics).collect()
        for name, drift in zip(sizes, drifts, strict=True)
    }


def compute_numeric_drift(
    df: DataFrame, features: Sequence[str], group_col: str, baseline: str
) -> dict[tuple[str, str], Drift]:
    """Compute the out-of-range row count and Kolmogorov-Smirnov distance per group and feature.

    Both are relative to the baseline. Features must have no missing values. Floats are rounded
    before comparison so floating-point noise is not reported as drift. Counts are exact; the
    distance is estimated from quantile sketches to avoid shuffling input rows.
    """
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    feature_exprs = [
        f"`{name}`" if name in float_cols else f"bigint(`{name}`)" for name in features
    ]
    df = df.selectExpr(group_col, *feature_exprs).toDF(group_col, *features)

    # Decimal rounding is slow but preserves order, so defer it until few values remain.
    def round_if_float(name: str, value: Column) -> Column:
        return F.round(value, _DECIMALS) if name in float_cols else value

    def count_out_of_range(name: str, limits: list) -> Column:
        in_range = F.col(name).between(*limits[:2]) | round_if_float(
            name, F.col(name)
        ).between(*limits[2:])
        return F.count_if(~in_range).alias(name)

    bounds = {name: (F.min(name), F.max(name)) for name in features}
    bounds = (
        F.array(*min_max, *(round_if_float(name, x) for x in min_max))
        for name, min_max in bounds.items()
    )
    ranges = df.filter(F.col(group_col) == baseline).agg(*bounds).collect()[0]
    counts_df = (
        df.filter(F.col(group_col) != baseline)
        .groupBy(group_col)
        .agg(*map(count_out_of_range, features, ranges))
    )
    novel_counts = {baseline: dict.fromkeys(features, 0)} | {
        row[group_col]: row for row in counts_df.collect()
    }

    partition_bucket = (F.spark_partition_id() / _MERGE_FAN_IN).cast("int")
    merged = (
        df.mapInArrow(_build_sketches, _SKETCH_SCHEMA)
        .withColumn("nearby", partition_bucket)
        .groupBy("name", "feature", "nearby")
        .applyInArrow(_merge_sketches, _SKETCH_SCHEMA)
        .groupBy("name", "feature")
        .applyInArrow(_merge_sketches, _SKETCH_SCHEMA)
    )
    sketches = {
        (name, features[feature_index]): (
            _round_half_up(np.frombuffer(points)),
            np.frombuffer(weights),
        )
        for name, feature_index, points, weights in merged.collect()
    }

    def ks_distance(*sketch_pair: tuple[np.ndarray, np.ndarray]) -> float:
        all_points = np.concatenate([points for points, _ in sketch_pair])
        group_cdf, baseline_cdf = (
            np.append(0, weights.cumsum())[np.searchsorted(points, all_points, "right")]
            / weights.sum()
            for points, weights in sketch_pair
        )
        return float(np.abs(group_cdf - baseline_cdf).max())

    return {
        (name, feature): Drift(
            novel_counts[name][feature],
            ks_distance(sketch, sketches[baseline, feature]),
        )
        for (name, feature), sketch in sketches.items()
    }


def _build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build quantile sketches per group and feature. The first column holds the group name."""
    while chunk := list(islice(batches, _BATCHES_PER_SKETCH)):
        group_names, *columns = pa.Table.from_batches(chunk).columns
        for name in pc.unique(group_names).to_pylist():
            in_group = pc.equal(group_names, name)
            for feature_index, column in enumerate(columns):
                value_counts = np.unique(
                    column.filter(in_group).to_numpy(), return_counts=True
                )
                yield from _compact_sketch(
                    name, feature_index, *value_counts
                ).to_batches()


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    points, weights = (
        np.frombuffer(b"".join(sketches[field].to_pylist()))
        for field in ("points", "weights")
    )
    points, inverse = np.unique(points, return_inverse=True)
    name, feature_index = (sketches[field][0].as_py() for field in ("name", "feature"))
    return _compact_sketch(name, feature_index, points, np.bincount(inverse, weights))


def _compact_sketch(
    name: str, feature_index: int, points: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Keep at most `SKETCH_POINTS` sorted points, adding dropped weights to the next kept point."""
    if len(points) > SKETCH_POINTS:
        cum_weights = weights.cumsum()
        indexes = np.unique(
            cum_weights.searchsorted(
                np.linspace(0, cum_weights[-1], SKETCH_POINTS + 1)[1:]
            )
        )
        points, weights = points[indexes], np.diff(cum_weights[indexes], prepend=0)
    packed = [[values.astype(float).tobytes()] for values in (points, weights)]
    return pa.table(
        [[name], np.int32([feature_index]), *packed],
        ["name", "feature", "points", "weights"],
    )


def _round_half_up(points: np.ndarray) -> np.ndarray:
    """Round each value's shortest decimal representation half away from zero, matching Spark."""
    step = Decimal(10) ** -_DECIMALS
    return np.array(
        [
            (
                float(Decimal(repr(x)).quantize(step, ROUND_HALF_UP))
                if abs(x) < 2**53
                else x
            )
            for x in points.tolist()
        ]
    )
