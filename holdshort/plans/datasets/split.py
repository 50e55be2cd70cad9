"""Date-based split of flights into a training set and a later validation set."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.operators.splits import TRAIN, VALIDATION, quantile_day, split_name
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.features.catalog import MODEL_FEATURES
from holdshort.sources.readers import create_local_table

TRAINING_PERCENT = 80

_SUMMARY_COLUMNS = {
    "split_name": "string",
    "row_count": "bigint",
    "first_date": "date",
    "last_date": "date",
    "total_rows": "bigint",
    "split_date": "date",
    "feature_count": "int",
}


@dataclass(frozen=True)
class DateSplit:
    """Chronological split that trains on all days through the `percent` quantile of flight dates.

    Split after building the features, so that validation flights keep their history.
    """

    flights: Flights
    percent: int = TRAINING_PERCENT

    @property
    def last_training_day(self) -> date | None:
        return quantile_day(self.flights.flights_per_day, self.percent)

    def is_training(self) -> Column:
        """Return a predicate that is true when `continuous_date` is in the training period."""
        return F.col("continuous_date") <= F.lit(self.last_training_day)

    def name(self) -> Column:
        """Return each row's split assignment as the `split_name` column."""
        return split_name(F.col("continuous_date"), self.last_training_day).alias(
            "split_name"
        )

    def sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into training and validation DataFrames."""
        return df.filter(self.is_training()), df.filter(~self.is_training())

    def summary(self) -> DataFrame:
        """Return the row count and date range of each split."""
        counts = self.flights.flights_per_day
        cutoff_date = self.last_training_day
        days_by_split = {
            TRAIN: [day for day in counts if day <= cutoff_date],
            VALIDATION: [day for day in counts if day > cutoff_date],
        }
        common_fields = (sum(counts.values()), cutoff_date, len(MODEL_FEATURES))
        rows = [
            (
                name,
                sum(map(counts.get, days)),
                min(days, default=None),
                max(days, default=None),
            )
            + common_fields
            for name, days in days_by_split.items()
        ]
        return create_local_table(self.flights.raw.sparkSession, rows, _SUMMARY_COLUMNS)
