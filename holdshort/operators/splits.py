"""Train/validation splits, stratified folds and class weights for labelled data."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.operators.numbering import add_row_numbers
from holdshort.operators.profiling import aggregate_as_rows
from holdshort.operators.slicing import FULL_PRECISION_OPTIONS, Sample
from holdshort.sources.folders import materialize

TRAIN, VALIDATION = "train", "validation"


def count_rows_per_day(df: DataFrame, date_col: str) -> dict[date, int]:
    """Collect row counts per non-null date. The result size depends only on the number of dates."""
    return dict(
        df.filter(F.col(date_col).isNotNull()).groupBy(date_col).count().collect()
    )


def quantile_day(daily_counts: Mapping[date, int], percentile: int) -> date | None:
    """Return the interpolated, row-weighted date percentile, rounded down, or None if empty."""
    if not daily_counts:
        return None
    days = sorted(daily_counts)
    cumulative_counts = list(accumulate(daily_counts[day] for day in days))
    position, remainder = divmod((cumulative_counts[-1] - 1) * percentile, 100)
    lower = days[bisect_right(cumulative_counts, position)]
    upper = days[bisect_right(cumulative_counts, position + (remainder > 0))]
    return lower + timedelta(days=(upper - lower).days * remainder // 100)


def split_name(day: Column, last_training_day: date | None) -> Column:
    """Return `TRAIN` through `last_training_day` and `VALIDATION` after it; no day spans both."""
    return F.when(day <= F.lit(last_training_day), TRAIN).when(
        day.isNotNull(), VALIDATION
    )


def assign_stratified_folds(
    df: DataFrame,
    label_col: str,
    order: Sequence[str],
    folds: int = 2,
    sample: Sample | None = None,
) -> DataFrame:
    """Add a zero-based `fold` that splits each class by `order` into even, contiguous folds."""
    fold = F.floor((F.col("position") - 1) * folds / F.col("group_rows")).cast("int")
    return add_row_numbers(df, order, [label_col], sample).select(
        *df.columns, fold.alias("fold")
    )


def assign_folds_by_boundaries(
    df: DataFrame, label_col: str, order: Sequence[str], folds: int = 2
) -> DataFrame:
    """Assign folds like `assign_stratified_folds`, for a wide stored table that is read repeatedly.

    Only `label_col` and `order` are shuffled to find the fold boundaries, which then determine each
    row's fold. The table is materialized again only if a boundary splits rows that tie on `order`.
    """
    keys_df = df.select(*dict.fromkeys([label_col, *order]))
    key_schema = keys_df.schema.toNullable()
    sort_key = F.struct(*keys_df.columns).cast(key_schema)
    fold_bounds = (
        assign_stratified_folds(keys_df, label_col, order, folds)
        .groupBy(label_col, "fold")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .orderBy(label_col, "fold")
        .select(
            "fold",
            *(
                F.to_json(name, FULL_PRECISION_OPTIONS).alias(name)
                for name in ("first", "last")
            )
        )
        .collect()
    )
    if any(
        previous.last == current.first for previous, current in pairwise(fold_bounds)
    ):
        return materialize(
            assign_stratified_folds(df, label_col, order, folds), "folds"
        )
    fold = F.lit(0)
    for bounds in fold_bounds:
        lower_bound = F.from_json(
            F.lit(bounds.first), key_schema, FULL_PRECISION_OPTIONS
        )
        fold = F.when(sort_key >= lower_bound, bounds.fold).otherwise(fold)
    return df.withColumn("fold", fold)


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Compute a `class_weight` for labels 0 and 1 that gives both classes equal total weight."""

    def build_weight_exprs(label: int) -> dict[str, Column]:
        class_rows = F.count_if(F.col(label_col) == label)
        total_rows = F.count(label_col)
        weight = F.try_divide(total_rows, 2 * class_rows)
        return {
            "class_rows": class_rows,
            "total_rows": total_rows,
            "class_weight": weight,
        }

    return aggregate_as_rows(
        df, label_col, {label: build_weight_exprs(label) for label in (0, 1)}
    )
