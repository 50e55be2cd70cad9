"""Profile many columns at once: null counts, value distributions and mean label by value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdshort.functions.binning import count_cuts_below
from holdshort.operators.numbering import add_row_numbers
from holdshort.operators.reshaping import stack_columns
from holdshort.sources.folders import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace nulls and NaN in numeric columns. Other columns keep their nulls."""
    return df.na.fill(value, numeric_columns(df))


def aggregate_as_rows(
    df: DataFrame, label_col: str, agg_sets: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute several named sets of aggregates in one pass, and return each set as a row."""
    records = [
        F.struct(
            F.lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        for label, aggs in agg_sets.items()
    ]
    return df.agg(F.array(*records).alias("_records")).select(F.inline("_records"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the null count, `missing_rows`, and the `total_rows` for each `column_name`."""
    null_count_exprs = (
        f"count(*) - count(`{column}`) AS `{column}`" for column in df.columns
    )
    counts = df.selectExpr(*null_count_exprs, "count(*) AS total_rows")
    output_cols = ("column_name", "missing_rows")
    return stack_columns(
        counts, df.columns, "bigint", ["total_rows"], output_cols
    ).select(*output_cols, "total_rows")


def approx_distinct_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each `feature`'s non-null values: the exact `filled_rows` and a `distinct_estimate`."""

    def build_count_aggs(feature: str) -> dict[str, Column]:
        # Hash the values first, because the sketch would skip empty strings.
        hashed = F.when(F.col(feature).isNotNull(), F.xxhash64(feature))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))
        return {"filled_rows": F.count(feature), "distinct_estimate": estimate}

    return aggregate_as_rows(
        df, "feature", {feature: build_count_aggs(feature) for feature in features}
    )


def value_counts(df: DataFrame, features: Sequence[str], measure: Column) -> DataFrame:
    """Compute `row_count` and `measure_total` per `feature` and non-null `feature_value` string.

    `value_rank` ranks a feature's values from 1: numbers numerically and strings by code point.
    """
    key_cols = ("feature", "feature_value")
    counts = materialize(
        stack_columns(
            df.withColumn("_measure", measure),
            features,
            "string",
            ["_measure"],
            key_cols,
        )
        .filter(F.col("feature_value").isNotNull())
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"), F.sum("_measure").alias("measure_total")),
        "value-counts",
    )
    number = F.when(F.col("feature").isin(numeric_columns(df)), F.col("feature_value"))
    # Sort by both: doubles lose precision on large integers, and decimal(38) has no fractions.
    sort_keys = {
        "_size": number.try_cast("double"),
        "_exact_size": number.try_cast("decimal(38)"),
    }
    ranked = add_row_numbers(
        counts.withColumns(sort_keys), [*sort_keys, "feature_value"], by=["feature"]
    )
    return ranked.select(*counts.columns, F.col("position").alias("value_rank"))


def oneway_profile(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Compute the `value_counts` of the labelled rows, with the `mean_target` of each value."""
    counts = value_counts(
        df.filter(F.col(label_col).isNotNull()), features, F.col(label_col)
    )
    mean = F.col("measure_total") / F.col("row_count")
    return counts.select(
        "feature", "feature_value", "value_rank", "row_count", mean.alias("mean_target")
    )


def bucket_profile(
    df: DataFrame, cut_points: Mapping[str, Sequence[float]], label_col: str
) -> DataFrame:
    """Compute the one-way profile of continuous features, each bucketed at its own `cut_points`.

    A value on a cut point is in the lower bucket. `bucket_number` numbers non-empty buckets from 1.
    """
    bucket_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            count_cuts_below(F.col(feature).cast("double"), edges).alias("bucket"),
            F.col(feature).cast("double").alias("value"),
        )
        for feature, edges in cut_points.items()
    ]
    bucket_stats = (
        df.select(label_col, F.inline(F.array(*bucket_structs)))
        .na.drop(subset="value")
        .groupBy("feature", "bucket")
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.count("*").alias("row_count"),
            F.avg(label_col).alias("mean_target"),
        )
    )
    bucket_number = F.row_number().over(Window.partitionBy("feature").orderBy("bucket"))
    return bucket_stats.withColumn("bucket", bucket_number).withColumnRenamed(
        "bucket", "bucket_number"
    )
