"""Assign row numbers, globally or per group, without sending a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdshort.operators.slicing import RANGE, Sample, Slicer


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sample: Sample | None = None,
) -> DataFrame:
    """Add a 1-based row number, `position`, within each `by` group, and its size, `group_rows`.

    Rows are numbered within each range, then offset by the group's row count in earlier ranges.
    Null keys form their own group. The sort columns `order_by` follow the rules of `Slicer`.
    """
    slicer = Slicer.fit(sample or Sample.draw(df), [*by, *order_by])
    ranged_df = slicer.label_ranges(df).withColumn(
        "_group", F.struct(*by) if by else F.lit(0)
    )

    cumulative_window = Window.partitionBy("_group").orderBy(RANGE)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        ranged_df.groupBy("_group", RANGE)
        .count()
        .select(
            "_group",
            RANGE,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    in_range_window = Window.partitionBy("_group", RANGE).orderBy(*order_by)
    return (
        slicer.distribute(ranged_df)
        .withColumn("_place", F.row_number().over(in_range_window))
        .join(slicer.distribute(offsets), ["_group", RANGE])
        .select(
            *df.columns,
            (F.col("_offset") + F.col("_place")).alias("position"),
            "group_rows"
        )
    )
