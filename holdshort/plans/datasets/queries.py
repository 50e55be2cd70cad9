"""Jobs that prepare model training inputs from the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.operators import splits
from holdshort.operators.categories import CategoryTable
from holdshort.operators.profiling import fill_numeric, value_counts
from holdshort.operators.scan import add_statistics
from holdshort.operators.statistics import prior_mean
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.cleaning.rules import FLIGHT_ORDER
from holdshort.plans.datasets.split import DateSplit
from holdshort.plans.features.catalog import CATEGORICAL, MODEL_FEATURES
from holdshort.plans.features.table import build_feature_table
from holdshort.session import final_write_scope, temporary_defaults
from holdshort.sources.outputs import open_output_folder
from holdshort.sources.readers import create_local_table

# Concurrent writers keep a file open per split, so tasks can skip sorting wide rows by partition.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def training_and_validation_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the feature table by date and return each flight's split assignment.

    Publishes `sets/split_name=train` and `sets/split_name=validation`, each with the id, the label
    and the model features, and `feature_columns`, which flags the categorical features.
    """
    flights = Flights.read(spark, data_dir)
    split_col = DateSplit(flights).name()
    features_df = fill_numeric(build_feature_table(flights))
    flags = [(name, name in CATEGORICAL) for name in MODEL_FEATURES]
    schema_df = create_local_table(
        spark, flags, {"feature": "string", "is_categorical": "boolean"}
    )
    with open_output_folder(
        spark, output, "training_and_validation_sets"
    ).publish() as version:
        splits_df = features_df.select("row_id", "target", *MODEL_FEATURES, split_col)
        with final_write_scope(spark), temporary_defaults(spark, _UNSORTED_WRITE_CONF):
            version.write("sets", splits_df, partition_by="split_name")
        version.write("feature_columns", schema_df)
    return flights.clean().select("row_id", "continuous_date", "target", split_col)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and date range of the training and validation sets."""
    return DateSplit(Flights.read(spark, data_dir)).summary()


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance delayed and on-time flights."""
    return splits.class_weights(Flights.read(spark, data_dir).usable, "target")


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Assign training flights to chronological folds, stratified by label."""
    flights = Flights.read(spark, data_dir)

    def filter_training(df: DataFrame) -> DataFrame:
        return flights.with_dates(df).filter(DateSplit(flights).is_training())

    train_df = filter_training(flights.usable)
    sample = flights.sample.transform(filter_training)
    folds_df = splits.assign_stratified_folds(
        train_df, "target", FLIGHT_ORDER, folds, sample
    )
    return folds_df.select("row_id", "target", "fold")


def category_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ordinal-encode categorical features, with per-split counts to show values unseen in training.

    Publishes the `dictionary` and `flight_codes`, which holds each flight's twelve category codes.
    """
    flights = Flights.read(spark, data_dir)
    df = build_feature_table(flights, ["row_id", "continuous_date", *CATEGORICAL])
    is_training = DateSplit(flights).is_training().cast("int")
    dictionary_df = value_counts(df, CATEGORICAL, is_training).select(
        "feature",
        "feature_value",
        (F.col("value_rank") - 1).cast("int").alias("category_code"),
        F.col("measure_total").alias("train_rows"),
        (F.col("row_count") - F.col("measure_total")).alias("validation_rows"),
    )
    with open_output_folder(spark, output, "category_dictionary").publish() as version:
        dictionary_df = version.write("dictionary", dictionary_df)
        codes_df = CategoryTable(dictionary_df, "category_code").replace(
            df, CATEGORICAL, "row_id"
        )
        version.write("flight_codes", codes_df.select("row_id", *CATEGORICAL))
    return dictionary_df


def category_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode categorical features with each category's delay rate in prior training flights.

    Validation labels are masked first. All training flights precede the validation flights, so the
    same cumulative mean gives validation flights the category's rate over the full training set.
    """
    flights = Flights.read(spark, data_dir)
    split = DateSplit(flights)
    df = build_feature_table(
        flights, [*FLIGHT_ORDER, "continuous_date", "target", *CATEGORICAL]
    )
    masked_target = F.when(split.is_training(), F.col("target"))
    df = df.withColumns({"split_name": split.name(), "target": masked_target})
    encodings = {
        f"{name}_encoded": prior_mean("target", [name]) for name in CATEGORICAL
    }
    return add_statistics(
        df, FLIGHT_ORDER, encodings, ["row_id", "split_name"], flights.sample
    )
