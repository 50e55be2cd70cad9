"""Parsing and validation rules for raw flight records, for batch and streaming DataFrames.

Column expressions are immutable and slow to build from Python, so the larger ones are cached.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions import dates, parsing

# Raw records have no year. Parse them against a leap year so that 29 February is valid.
BASE_YEAR = 2000

ROUTE = ("origin", "dest")
CODES = ("unique_carrier", *ROUTE)
# Chronological sort key for flights; row_id is only a tiebreaker.
FLIGHT_ORDER = ("flight_date", "dep_time", "row_id")

CLEAN_COLUMNS = {
    "row_id": "bigint",
    "month_of_year": "int",
    "day_of_month": "int",
    "dep_time": "timestamp_ntz",
    "unique_carrier": "string",
    "origin": "string",
    "dest": "string",
    "distance": "bigint",
    "target": "int",
    "hour_of_day": "int",
    "continuous_date": "date",
    "recreated_day_of_week": "int",
}


@cache
def flight_date() -> Column:
    """Parse the raw month and day into a date in `BASE_YEAR`, or null if invalid."""
    month, day = (
        parsing.prefixed_int(F.col(name)) for name in ("month_of_year", "day_of_month")
    )
    return parsing.date_from_parts(BASE_YEAR, month, day)


def date_columns(date_col: Column) -> dict[str, Column]:
    """Return the four columns derived from a cleaned flight's final date."""
    return {
        "continuous_date": date_col,
        "month_of_year": F.month(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "recreated_day_of_week": dates.iso_weekday(date_col),
    }


@dataclass(frozen=True)
class CleaningRules:
    """Configurable rules for parsing and validating raw flights.

    `legacy_times` parses unpadded times from the left. This misparses most times before 02:40 and
    exists to reproduce legacy results. Set `labelled` to False for flights that have not yet flown.
    `extras` lists additional pass-through columns, which must not be null.
    """

    legacy_times: bool = False
    labelled: bool = True
    extras: tuple[str, ...] = ()

    @cache
    def departure(self) -> Column:
        """Parse the raw departure time as HHMM, or null if invalid."""
        parse_time = parsing.greedy_hhmm if self.legacy_times else parsing.valid_hhmm
        return parse_time(F.col("dep_time"))

    @cache
    def typed_columns(self) -> Mapping[str, Column]:
        """Return typed expressions for the departure time, label and departure hour."""
        label = F.col("dep_delayed_15min") if self.labelled else F.lit(None)
        return {
            "dep_time": parsing.hhmm_to_timestamp(self.departure()),
            "target": parsing.binary_label(label),
            "hour_of_day": parsing.hhmm_to_hour(self.departure()),
        }

    def required(self) -> dict[str, Column]:
        """Return the required non-null fields other than the date, keyed by rejection reason."""
        return {
            "bad_time": self.departure(),
            "missing_carrier": F.col("unique_carrier"),
            "missing_origin": F.col("origin"),
            "missing_dest": F.col("dest"),
            "missing_distance": F.col("distance"),
            **({"missing_label": F.col("dep_delayed_15min")} if self.labelled else {}),
            **{f"missing_{name}": F.col(name) for name in self.extras},
        }

    @cache
    def is_complete(self) -> Column:
        """Return a predicate that is true when all `required` fields are non-null."""
        return reduce(
            lambda a, b: a & b,
            (field.isNotNull() for field in self.required().values()),
        )

    def dated(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw records into typed rows, keeping those with a valid `flight_date`."""
        # Predicate pushdown would inline the date parsing into the filter and evaluate it twice.
        # Producing the column with a generator (explode) prevents that.
        date_col = F.explode(F.array(flight_date())).alias("flight_date")
        typed_cols = (
            column.alias(name) for name, column in self.typed_columns().items()
        )
        typed_df = raw_df.select(
            "row_id", date_col, *CODES, "distance", *typed_cols, *self.extras
        )
        return typed_df.filter("flight_date IS NOT NULL")

    def usable(self, raw_df: DataFrame) -> DataFrame:
        """Return typed rows that have a valid date and all required fields."""
        return self.dated(raw_df.filter(self.is_complete()))

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return invalid records unchanged, with the first failed check as `reason`."""
        required = {"bad_date": flight_date(), **self.required()}
        reason = F.coalesce(
            *(F.when(field.isNull(), error) for error, field in required.items())
        )
        fields = raw_df.drop("row_id").columns
        return raw_df.select("row_id", reason.alias("reason"), *fields).filter(
            "reason IS NOT NULL"
        )
