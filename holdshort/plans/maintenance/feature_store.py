"""Shared helpers for stored history feature tables.

These tables keep every record, including unusable ones, whose IDs must stay reserved and whose
dates still fill calendar gaps. Dates are stored in the base year and the final year is resolved on
read, so adding or removing a gap does not require a rewrite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.functions import dates
from holdshort.operators.slicing import Sample
from holdshort.operators.splits import count_rows_per_day
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.cleaning.rules import (
    CLEAN_COLUMNS,
    CODES,
    CleaningRules,
    flight_date,
)
from holdshort.plans.features import context
from holdshort.sources.schemas import Columns

RECORD_COLUMNS = {
    "row_id": "bigint",
    "usable": "boolean",
    "flight_date": "date",
    **{
        name: CLEAN_COLUMNS[name]
        for name in ("dep_time", "hour_of_day", *CODES, "target")
    },
}


def feature_columns(features: Sequence[str]) -> Columns:
    return {name: context.STATISTICS[name].dtype for name in features}


def parse_records(raw_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Parse every raw record into `RECORD_COLUMNS`, retaining `passthrough_cols`."""
    rules = CleaningRules()
    typed_cols = {
        "flight_date": flight_date(),
        "usable": rules.is_complete(),
        **rules.typed_columns(),
    }
    is_usable = F.col("usable") & F.col("flight_date").isNotNull()
    return (
        raw_df.withColumns(typed_cols)
        .withColumn("usable", is_usable)
        .select(*RECORD_COLUMNS, *passthrough_cols)
    )


def build_initial_rows(raw_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return all records for the initial load, with features computed for the usable ones."""
    flights = Flights(raw_df)
    usable_df = context.add_context_features(
        flights.usable.drop("distance"), features, sample=flights.sample
    )
    unusable_df = (
        parse_records(raw_df).filter(~F.col("usable")).hint("rebalance", "flight_date")
    )
    return usable_df.withColumn("usable", F.lit(True)).unionByName(
        unusable_df, allowMissingColumns=True
    )


def compute_changed_rows(
    df: DataFrame, features: Sequence[str], sample: Sample, weight: str | None = None
) -> DataFrame:
    """Recompute features for usable rows and return only the rows whose features changed.

    New rows start with null features, so they always count as changed if any feature is never null.
    """
    previous_df = df.withColumn("_before", F.struct(*features)).drop(*features)
    recomputed_df = context.add_context_features(
        previous_df, features, sample=sample, weight=weight
    )
    return recomputed_df.filter(F.struct(*features) != F.col("_before")).drop("_before")


def usable_rows(stored: DataFrame) -> DataFrame:
    """Filter a stored table to usable flights and add `continuous_date`."""
    year_starts = dates.year_starts(count_rows_per_day(stored, "flight_date"))
    continuous_date = dates.continuous_date(F.col("flight_date"), year_starts)
    return stored.filter("usable").withColumn("continuous_date", continuous_date)
