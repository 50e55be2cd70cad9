"""Jobs that load, validate and clean raw flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.parsing import (
    format_hhmm,
    hhmm_to_timestamp,
    greedy_hhmm,
    prefixed_int,
    valid_hhmm,
)
from holdshort.operators.numbering import add_row_numbers
from holdshort.operators.slicing import Sample
from holdshort.plans.cleaning import exports
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.cleaning.rules import CleaningRules, flight_date
from holdshort.sources.folders import materialize
from holdshort.sources.outputs import open_output_folder
from holdshort.sources.readers import read_table


def clean_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean raw flights into typed, dated, complete rows for downstream features and models.

    Publishes `clean_flights`, plus `missing_values` computed before incomplete rows are dropped.
    """
    flights = Flights.read(spark, data_dir)
    with open_output_folder(spark, output, "clean_flights").publish() as version:
        version.write("missing_values", flights.missing_values())
        return version.write("clean_flights", flights.clean())


def clean_flights_legacy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean flights with legacy time parsing (130 is 13:00) to reproduce historical results."""
    flights = Flights.read(spark, data_dir, CleaningRules(legacy_times=True))
    folder = open_output_folder(spark, output, "clean_flights_legacy")
    return folder.publish_table("clean_flights", flights.clean())


def load_flight_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exported text lines into a `flights` table, routing malformed lines to `quarantine`.

    Returns every loaded or quarantined line with its status.
    """
    parsed_df = materialize(
        exports.parse_lines(read_table(spark, data_dir, "flight_lines")), "lines"
    )
    exports.store_lines(
        parsed_df, open_output_folder(spark, output, "load_flight_files")
    )
    return parsed_df.drop("line_text")


def rejected_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that fail cleaning, each with a reason, so they can be fixed upstream."""
    rejected_df = CleaningRules().rejected(read_table(spark, data_dir, "flights"))
    return open_output_folder(spark, output, "rejected_flights").publish_table(
        "quarantine", rejected_df
    )


def departure_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List `dep_time` values where the legacy and current parsers disagree, with flight counts."""
    raw_time = F.col("dep_time")
    return (
        read_table(spark, data_dir, "flights")
        .filter(~valid_hhmm(raw_time).eqNullSafe(greedy_hhmm(raw_time)))
        .groupBy(raw_time)
        .agg(
            format_hhmm(valid_hhmm(raw_time)).alias("corrected_time"),
            format_hhmm(greedy_hhmm(raw_time)).alias("legacy_time"),
            F.count("*").alias("flight_count"),
            F.count_if("dep_delayed_15min").alias("delayed_count"),
        )
    )


def continuous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dates to seasonal flights, starting a new year after each gap of over 180 days."""
    flights = Flights(read_table(spark, data_dir, "seasonal_flights"))
    return flights.with_dates(flights.rules.dated(flights.raw)).select(
        "row_id",
        F.col("flight_date").alias("base_date"),
        "continuous_date",
        "recreated_day_of_week",
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all raw records from 1 by month, day and time, sorting unparseable values last."""
    parsed_fields = {
        "month_of_year": prefixed_int(F.col("month_of_year")),
        "day_of_month": prefixed_int(F.col("day_of_month")),
        "dep_time": CleaningRules().departure(),
    }
    nulls_last_sentinel = F.lit(2**31)
    sort_keys = {
        f"{name}_key": F.coalesce(value, nulls_last_sentinel)
        for name, value in parsed_fields.items()
    }

    def prepare_sort_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(sort_keys | parsed_fields).select(
            "row_id", *parsed_fields, *sort_keys
        )

    raw_df = read_table(spark, data_dir, "flights")
    sample = Sample.draw(raw_df).transform(prepare_sort_columns)
    numbered_df = add_row_numbers(
        prepare_sort_columns(raw_df), [*sort_keys, "row_id"], sample=sample
    )
    numbered_df = numbered_df.withColumn(
        "dep_time", hhmm_to_timestamp(F.col("dep_time"))
    )
    return numbered_df.select(
        "row_id", *parsed_fields, F.col("position").alias("flight_position")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values per column just before incomplete flights are dropped."""
    return Flights.read(spark, data_dir).missing_values()
