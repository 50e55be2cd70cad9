"""Calendar and time-of-day expressions, and year inference for dates that lack a year."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the four calendar quarters.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (iso_weekday(day) >= 6).cast("int")


def season(day: Column) -> Column:
    """Return the season name for the date's calendar quarter."""
    return F.get(F.lit(SEASONS), F.quarter(day) - 1)


def within_hours(hour: Column, start_hour: int, end_hour: int) -> Column:
    """Return 1 if the hour is in the inclusive range, otherwise 0. The range may span midnight."""
    return (F.pmod(hour - start_hour, F.lit(24)) <= (end_hour - start_hour) % 24).cast(
        "int"
    )


def year_starts(days: Iterable[date], gap_days: int = 180) -> list[date]:
    """Infer year boundaries as the dates that follow a gap of more than `gap_days`."""
    return [
        day
        for prev_day, day in pairwise(sorted(days))
        if (day - prev_day).days > gap_days
    ]


def continuous_date(day: Column, start_dates: Sequence[date]) -> Column:
    """Shift a date forward one year for each `year_starts` boundary on or before it."""
    if not start_dates:
        return day
    return F.add_months(
        day, 12 * sum((day >= start).cast("int") for start in start_dates)
    )


def to_continuous_date(day: date, start_dates: Sequence[date]) -> date:
    """Apply the `continuous_date` shift to a Python date."""
    return day.replace(year=day.year + sum(day >= start for start in start_dates))
