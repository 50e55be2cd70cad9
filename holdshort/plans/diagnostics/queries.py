"""Jobs that profile features before training, with missing numeric values filled with 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.operators import drift, profiling, quantiles
from holdshort.operators.evaluation import column_metrics
from holdshort.operators.splits import TRAIN, VALIDATION
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.cleaning.rules import CODES
from holdshort.plans.datasets.split import DateSplit
from holdshort.plans.features import catalog
from holdshort.plans.features.table import build_feature_table
from holdshort.session import limit_codegen_method_size
from holdshort.sources.folders import materialize, scratch_scope
from holdshort.sources.outputs import open_output_folder
from holdshort.sources.readers import read_table, create_local_table

ONEWAY_FEATURES = (
    *CODES,
    "season",
    "distance_bins",
    "carrier_month",
    "hour_of_day",
    "month_of_year",
    "recreated_day_of_week",
    "distance",
)
CONTINUOUS_FEATURES = (
    "distance",
    "origin_airport_busyness",
    "carrier_delay_rate",
    "origin_airport_delay_rate",
    "route_delay_rate",
)
BASELINE_FEATURES = (
    "carrier_delay_rate",
    "origin_airport_delay_rate",
    "route_delay_rate",
    "carrier_route_time_delay_rate",
    "moving_average_delay_7day",
)


def oneway_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = ONEWAY_FEATURES,
) -> DataFrame:
    """Report the delay rate for each value of each feature.

    Publishes one report per feature, sorted by value, as `oneway/feature=<name>`.
    """
    df = _build_filled_features(Flights.read(spark, data_dir), ["target", *features])
    report = profiling.oneway_profile(df, features, "target")
    report = report.withColumnRenamed("row_count", "flight_count").orderBy(
        "feature", "value_rank"
    )
    output_folder = open_output_folder(spark, output, "oneway_report")
    return output_folder.publish_table("oneway", report, partition_by="feature")


def feature_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature before and after zero-filling numeric columns."""
    features_df = build_feature_table(Flights.read(spark, data_dir))
    is_numeric = F.col("column_name").isin(profiling.numeric_columns(features_df))
    missing_count = F.col("missing_rows")
    return (
        profiling.missing_counts(features_df)
        .filter(missing_count > 0)
        .select(
            "column_name",
            is_numeric.alias("is_numeric"),
            missing_count.alias("missing_before_fill"),
            F.when(is_numeric, 0).otherwise(missing_count).alias("missing_after_fill"),
        )
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen numeric features by their univariate ROC AUC on the training set."""
    features = [name for name in catalog.NUMERIC if name != catalog.NOISE]
    train_df, _ = _split_train_validation(Flights.read(spark, data_dir), features)
    return _evaluate_features_as_scores(train_df, features).select(
        "feature", F.col("roc_auc").alias("auc")
    )


def history_rate_baselines(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BASELINE_FEATURES
) -> DataFrame:
    """Evaluate historical delay rates as baseline predictions on the validation set."""
    _, validation_df = _split_train_validation(Flights.read(spark, data_dir), features)
    metrics = _evaluate_features_as_scores(validation_df, features).drop(
        "positives", "negatives", "log_loss"
    )
    return metrics.na.fill(0, ["tn", "fp", "fn", "tp", "f1"])


def feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CONTINUOUS_FEATURES,
    percents: Sequence[int] = (25, 80, 90),
) -> DataFrame:
    """Compute exact, interpolated quantiles of continuous features, for use as thresholds."""
    df = materialize(
        _build_filled_features(Flights.read(spark, data_dir), features), "features"
    )
    return quantiles.exact_quantiles(df, features, percents)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CONTINUOUS_FEATURES
) -> DataFrame:
    """Estimate percentiles 1 to 99 of continuous features in one pass, within 0.05% rank error."""
    percents = range(1, 100)
    df = _build_filled_features(Flights.read(spark, data_dir), features)
    estimates = [
        (feature, percent, values[index] if values else None)
        for feature, values in quantiles.approx_quantiles(
            df, features, percents
        ).items()
        for index, percent in enumerate(percents)
    ]
    schema = {"feature": "string", "quantile_pct": "int", "quantile_value": "double"}
    return create_local_table(spark, estimates, schema)


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical feature, to size the encoders."""
    df = build_feature_table(Flights.read(spark, data_dir), catalog.CATEGORICAL)
    return profiling.approx_distinct_counts(df, catalog.CATEGORICAL)


def approx_oneway_deciles(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CONTINUOUS_FEATURES
) -> DataFrame:
    """Report the delay rate by approximate decile of each continuous feature."""
    df = materialize(
        _build_filled_features(Flights.read(spark, data_dir), ["target", *features]),
        "features",
    )
    bin_edges = quantiles.approx_quantiles(df, features, range(10, 100, 10))
    profile = profiling.bucket_profile(df, bin_edges, "target")
    return profile.withColumnRenamed("row_count", "flight_count")


def _build_filled_features(flights: Flights, columns: Sequence[str]) -> DataFrame:
    return profiling.fill_numeric(build_feature_table(flights, columns))


def _split_train_validation(
    flights: Flights, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    return DateSplit(flights).sides(
        _build_filled_features(flights, ["continuous_date", "target", *features])
    )


def _evaluate_features_as_scores(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return `column_metrics` for each feature. All metrics are null if the input is empty."""
    feature_names_df = create_local_table(
        rows.sparkSession, zip(features), {"feature": "string"}
    )
    return feature_names_df.join(column_metrics(rows, features), "feature", "left")
