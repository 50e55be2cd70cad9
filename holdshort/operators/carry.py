"""Combine each key's per-slice summaries into the carry-over state that each slice needs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdshort.operators.slicing import RANGE, SLICE

# Identifies the slice, series and run that a summary and its carry-over state belong to.
RUN_ID_FIELDS = {RANGE: "int", SLICE: "int", "_series": "int", "_run": "int"}
SUMMARY_FIELDS = {
    "_count": "bigint",  # number of observations in the run
    "_total": "double",  # sum of the values
    "_low": "double",  # minimum value
    "_high": "double",  # maximum value
    "_tail": "array<double>",  # values of the last few rows, newest first
    "_decay": "double",  # fraction of the exponential smoothing level retained per new value
    "_first": "double",  # first value
    "_gain": "double",  # level at the end of the run, assuming an initial level of 0
}

# Slices whose weight has decayed below this threshold are excluded from the smoothing level.
NEGLIGIBLE_WEIGHT = 1e-40


def carry_across_slices(
    summaries: DataFrame, keys: Sequence[str], lookback: int, max_decay: float | None
) -> DataFrame:
    """Compute the carry-over state for each summary whose key spans multiple slices.

    Each row has its `RUN_ID_FIELDS` and the state from preceding slices: `_count_before`,
    `_total_before`, the last `lookback` values in `_tail` and the exponential smoothing `_level`.
    It also has `_count`, `_low` and `_high` over all slices. If `summaries` has rows with no slice
    that hold a key's `_members` count, that count is propagated to all of the key's slices.
    """
    # The hash comes first because Spark's sort compares its first column much faster.
    key_window = Window.partitionBy("_key_hash", "_series", *keys)
    ordered_window = key_window.orderBy(RANGE, SLICE)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_cols = {
        "_count_before": F.coalesce(F.sum("_count").over(preceding_window), F.lit(0)),
        "_total_before": F.sum("_total").over(preceding_window),
        "_count": F.sum("_count").over(full_window),
        "_low": F.min("_low").over(full_window),
        "_high": F.max("_high").over(full_window),
    }
    if lookback:
        # Every tail has at least one value, so a window of `lookback` slices is sufficient.
        tails = F.collect_list("_tail").over(ordered_window.rowsBetween(-lookback, -1))
        state_cols["_tail"] = F.slice(F.flatten(F.reverse(tails)), 1, lookback)
    if "_members" in summaries.columns:
        state_cols["_members"] = F.max("_members").over(full_window)
    helper_cols = {
        "_own_count": F.col("_count"),
        "_first": F.first("_first", ignorenulls=True).over(full_window),
        "_slices": F.count(RANGE).over(full_window),
    }
    carry_df = (
        summaries.withColumn("_key_hash", F.xxhash64("_series", *keys))
        .withColumns(state_cols | helper_cols)
        .filter(f"_slices > 1 AND {RANGE} IS NOT NULL")
    )
    if max_decay is None:
        return carry_df.select(*RUN_ID_FIELDS, *state_cols)
    return _add_exponential_level(carry_df, key_window, max_decay).select(
        *RUN_ID_FIELDS, *state_cols, "_level"
    )


def _add_exponential_level(
    carry_df: DataFrame, key_window: WindowSpec, max_decay: float
) -> DataFrame:
    """Add `_level`, the key's exponential smoothing level at the start of the slice.

    The level after n values is the first value, decayed n times, plus each slice's `_gain`, decayed
    once for every value since the end of that slice.
    """

    def apply_decay(value: Column, position: Column) -> Column:
        return value * F.pow("_decay", F.col("_seen") - position)

    count_window = key_window.orderBy("_seen")
    preceding_window = count_window.rangeBetween(Window.unboundedPreceding, -1)
    horizon = math.ceil(math.log(NEGLIGIBLE_WEIGHT, max_decay))
    has_values = F.col("_own_count") > 0
    gain = F.when(has_values & F.col("_gain").isNotNull(), F.struct("_seen", "_gain"))
    end_level = F.aggregate(
        "_gains",
        apply_decay(F.col("_first"), F.lit(0)),
        lambda acc, x: acc + apply_decay(x["_gain"], x["_seen"]),
    )
    start_level = F.when(
        has_values, F.last("_closing").over(preceding_window)
    ).otherwise(F.col("_closing"))
    return (
        carry_df.withColumn("_seen", F.col("_count_before") + F.col("_own_count"))
        .withColumn(
            "_gains", F.collect_list(gain).over(count_window.rangeBetween(-horizon, 0))
        )
        .withColumn("_closing", end_level)
        .withColumn("_level", start_level)
    )
