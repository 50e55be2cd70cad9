"""Distributed quantiles that never collect a column's values into a single task or the driver.

Exact quantiles are interpolated: the value at zero-based position `percent / 100 * (n - 1)` among
the n values in ascending order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.operators.reshaping import stack_columns
from holdshort.operators.slicing import RANGE, Sample, Slicer
from holdshort.sources.readers import create_local_table

RANK_ERROR = 0.0005

# Ranges used only for counting can be smaller than those that become tasks.
_RANGES_PER_SLICE = 8
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute `quantile_value` per `feature` and `quantile_pct`, ignoring nulls and NaN.

    The result is null for a column with no values. The first pass counts the values in each range
    to find the few ranges that contain a requested position. The second pass sorts only those.
    Both scan `df`, so it should be materialized.
    """

    def unpivot(wide_df: DataFrame) -> DataFrame:
        return stack_columns(wide_df, columns, "double").na.drop(subset="value")

    sample = Sample.draw(df, fan_out=len(columns), fineness=_RANGES_PER_SLICE)
    values = Slicer.fit(sample.transform(unpivot), ["feature", "value"]).label_ranges(
        unpivot(df)
    )

    cumulative_window = Window.partitionBy("feature").orderBy(RANGE)
    lower, upper, _ = _interpolation_bounds(F.col("total"), F.col("quantile_pct"))
    # Small enough to broadcast: at most two rows for each column and percent.
    target_ranges = (
        values.groupBy("feature", RANGE)
        .count()
        .withColumn("through", F.sum("count").over(cumulative_window))
        .withColumn(
            "total",
            F.sum("count").over(cumulative_window.rowsBetween(*_UNBOUNDED_FRAME)),
        )
        .withColumn("offset", F.col("through") - F.col("count"))
        .withColumn("quantile_pct", F.explode(F.lit(list(percents))))
        .filter((upper >= F.col("offset")) & (lower < F.col("through")))
        .select("feature", RANGE, "quantile_pct", "offset", "total")
    )
    in_range_window = Window.partitionBy("feature", RANGE, "quantile_pct").orderBy(
        "value"
    )

    def value_at(position: Column) -> Column:
        cum_count = F.col("through")
        return F.when(
            position.between(cum_count - F.col("count"), cum_count - 1), F.col("value")
        )

    quantiles = (
        values.join(F.broadcast(target_ranges), ["feature", RANGE])
        .groupBy(*target_ranges.columns, "value")
        .count()
        .withColumn("through", F.col("offset") + F.sum("count").over(in_range_window))
        .groupBy("feature", "quantile_pct")
        .agg(
            _interpolate(value_at, F.col("total"), F.col("quantile_pct")).alias(
                "quantile_value"
            )
        )
    )
    requested = [(column, percent) for column in columns for percent in percents]
    key_schema = {"feature": "string", "quantile_pct": "int"}
    return create_local_table(df.sparkSession, requested, key_schema).join(
        quantiles, list(key_schema), "left"
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = RANK_ERROR,
) -> dict[str, list[float]]:
    """Return values from each column whose rank is within `rank_error * n` of each percentile.

    One pass builds a sketch per task and merges them with a tree aggregation. A column with no
    values gets an empty list.
    """
    numeric_df = df.select(*(F.col(column).cast("double") for column in columns))
    quantiles = numeric_df.approxQuantile(
        list(columns), [p / 100 for p in percents], rank_error
    )
    return dict(zip(columns, quantiles, strict=True))


def size_quantiles(
    sizes: DataFrame, by: str, size: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute row-weighted quantiles of group size from a table with one row per group.

    The aggregation buffer has one entry per distinct size, which is at most sqrt(2n) for n rows.
    """
    return sizes.groupBy(by).agg(
        *(
            F.percentile(size, p / 100, F.col(size)).alias(name)
            for name, p in percents.items()
        )
    )


def running_size_quantiles(
    sizes: DataFrame, by: str, size: str, percents: Mapping[str, int]
) -> DataFrame:
    """Like `size_quantiles`, for the count of earlier rows in a row's group, excluding first rows.

    A group of s rows contributes each of 1 to s - 1 once. All values between two consecutive group
    sizes therefore have the same frequency, so any position can be found without the source rows.
    """
    window = Window.partitionBy(by).orderBy("top")
    bin_count = (F.col("top") - F.col("bottom")) * F.col("copies")
    histogram = (
        sizes.filter(F.col(size) > 1)
        .groupBy(by, (F.col(size) - 1).alias("top"))
        .count()
        .withColumn("bottom", F.lag("top", default=0).over(window))
        .withColumn("copies", F.sum("count").over(window.orderBy(F.desc("top"))))
        .withColumn("offset", F.sum(bin_count).over(window) - bin_count)
        .withColumn(
            "total", F.sum(bin_count).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        )
    )

    def value_at(position: Column) -> Column:
        position_in_bin = position - F.col("offset")
        value = F.col("bottom") + 1 + F.floor(position_in_bin / F.col("copies"))
        return F.when(position_in_bin.between(0, bin_count - 1), value)

    return histogram.groupBy(by).agg(
        *(
            _interpolate(value_at, F.col("total"), F.lit(p)).alias(name)
            for name, p in percents.items()
        )
    )


def _interpolation_bounds(
    count: Column, percent: Column
) -> tuple[Column, Column, Column]:
    """Return a quantile's lower and upper positions and the interpolation fraction between them."""
    scaled_position = (count - 1) * percent
    remainder = scaled_position % 100
    lower = ((scaled_position - remainder) / 100).cast("bigint")
    return lower, lower + (remainder > 0).cast("int"), remainder / 100


def _interpolate(
    value_at: Callable[[Column], Column], count: Column, percent: Column
) -> Column:
    """Build the quantile aggregate. `value_at` is null except on the row covering a position."""
    lower, upper, fraction = _interpolation_bounds(count, percent)
    below = F.max(value_at(lower))
    above = F.max(value_at(upper))
    return F.when(below == above, below).otherwise(
        below + (above - below) * F.max(fraction)
    )
