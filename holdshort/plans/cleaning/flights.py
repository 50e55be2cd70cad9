"""A raw flights table and the table-level statistics that jobs need."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdshort.functions import dates
from holdshort.operators.profiling import numeric_columns
from holdshort.operators.slicing import Sample
from holdshort.plans.cleaning.rules import (
    CLEAN_COLUMNS,
    CODES,
    CleaningRules,
    date_columns,
    flight_date,
)
from holdshort.sources.readers import enforce_schema, read_table, create_local_table
from holdshort.sources.schemas import TABLES


@dataclass(frozen=True)
class Flights:
    """Raw flights and their cleaning rules. Table statistics are computed lazily and cached."""

    raw: DataFrame
    rules: CleaningRules = CleaningRules()
    extra_sources: tuple[str, ...] = ()

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
    ) -> "Flights":
        """Read the `flights` table from `data_dir`."""
        return cls(read_table(spark, data_dir, "flights"), rules)

    @classmethod
    def with_extras(
        cls, source_df: DataFrame, rules: CleaningRules = CleaningRules()
    ) -> "Flights":
        """Create `Flights`, keeping numeric columns outside the schema and replacing NaN with null.

        The extra columns are renamed `extra_0`, `extra_1` and so on to avoid name collisions.
        """
        schema = TABLES["flights"]
        extra_cols = tuple(
            name for name in numeric_columns(source_df) if name not in schema
        )
        aliases = {name: f"extra_{i}" for i, name in enumerate(extra_cols)}
        source_df = source_df.drop(
            *(name for name in source_df.columns if name not in {*schema, *extra_cols})
        )
        source_df = source_df.toDF(
            *(aliases.get(name, name) for name in source_df.columns)
        )
        extra_types = {
            name: dtype for name, dtype in source_df.dtypes if name not in schema
        }
        raw_df = enforce_schema(source_df, {**schema, **extra_types}).replace(
            math.nan, None
        )
        return cls(raw_df, replace(rules, extras=tuple(aliases.values())), extra_cols)

    @cached_property
    def usable(self) -> DataFrame:
        """Typed, complete rows with dates in the base year.

        Assigning the final year changes neither date order nor which flights share a day, so
        logic that depends only on those can use this DataFrame and avoid an extra table scan.
        """
        return self.rules.usable(self.raw)

    @cached_property
    def sample(self) -> Sample:
        """A sample of `usable`, drawn from the raw table so that only sampled rows are parsed."""
        return Sample.draw(self.raw).transform(self.rules.usable)

    @cached_property
    def _calendar(self) -> list[Row]:
        """Row counts, non-null counts and min/max distance per valid date (at most 366 rows).

        Dates are parsed after grouping, once per distinct raw value rather than once per flight.
        """
        distance = F.when(self.rules.is_complete(), F.col("distance"))
        fields = {
            name: F.col(name) for name in (*CODES, "distance", *self.rules.extras)
        }
        fields |= {
            name: self.rules.typed_columns()[name] for name in ("hour_of_day", "target")
        }
        cols_to_count = {"records": F.lit(1), "flights": distance, **fields}
        daily_stats_df = (
            self.raw.groupBy("month_of_year", "day_of_month")
            .agg(
                F.min(distance).alias("shortest"),
                F.max(distance).alias("longest"),
                *(F.count(value).alias(name) for name, value in cols_to_count.items()),
            )
            .groupBy(flight_date().alias("day"))
            .agg(
                F.min("shortest").alias("shortest"),
                F.max("longest").alias("longest"),
                *(F.sum(name).alias(name) for name in cols_to_count),
            )
        )
        return [row for row in daily_stats_df.collect() if row.day is not None]

    @cached_property
    def year_starts(self) -> list[date]:
        """The base-year dates that start a new year. Incomplete records are also considered."""
        return dates.year_starts(row.day for row in self._calendar)

    @property
    def flights_per_day(self) -> dict[date, int]:
        """The number of usable flights per continuous date, omitting dates with none."""
        return {
            dates.to_continuous_date(row.day, self.year_starts): row.flights
            for row in self._calendar
            if row.flights
        }

    @property
    def distance_range(self) -> tuple[int, int]:
        """The minimum and maximum distance of usable flights, or `(0, 0)` if there are none."""
        days_with_flights = [row for row in self._calendar if row.flights]
        return (
            min((row.shortest for row in days_with_flights), default=0),
            max((row.longest for row in days_with_flights), default=0),
        )

    def continuous_date(self) -> Column:
        """Return `flight_date` shifted from the base year to its inferred year."""
        return dates.continuous_date(F.col("flight_date"), self.year_starts)

    def with_dates(self, df: DataFrame) -> DataFrame:
        """Add `continuous_date` and its month, day and weekday to rows with a `flight_date`."""
        return df.withColumns(date_columns(self.continuous_date()))

    def clean(self) -> DataFrame:
        """Return the cleaned table of usable flights with their continuous dates."""
        return self.with_dates(self.usable).select(*CLEAN_COLUMNS, *self.rules.extras)

    def missing_values(
        self, display_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Count nulls per cleaned column over all records with a valid date, complete or not.

        `display_names` maps extra columns to the names to use in the report.
        """
        total_rows = sum(row.records for row in self._calendar)

        def count_nulls(column: str) -> int:
            field = "hour_of_day" if column == "dep_time" else column
            return sum(
                row.records - row[field] for row in self._calendar if field in row
            )

        columns = [
            name for name in (*CLEAN_COLUMNS, *self.rules.extras) if name != "row_id"
        ]
        return create_local_table(
            self.raw.sparkSession,
            [
                ((display_names or {}).get(name, name), count_nulls(name), total_rows)
                for name in columns
            ],
            {"column_name": "string", "missing_rows": "bigint", "total_rows": "bigint"},
        )
