"""Parse raw string and numeric columns. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder date for time-of-day values, which have no date component.
CLOCK_BASE_DATE = (1900, 1, 1)


def parse_integer(text: Column, dtype: str = "int", padding: str = r"\s") -> Column:
    """Parse an optional sign and ASCII digits, surrounded by any amount of `padding`.

    A plain cast is too permissive because it also trims control characters.
    """
    return F.when(
        text.rlike(rf"\A{padding}*[+-]?[0-9]+{padding}*\z"), text.try_cast(dtype)
    )


def prefixed_int(text: Column, token: str = "c-") -> Column:
    """Parse an integer from a value such as `c-8`, after removing every occurrence of `token`.

    Common month and day values take a fast path that skips the regex match.
    """
    stripped = F.replace(text, F.lit(token), F.lit(""))
    is_common = text.isin([f"{token}{number}" for number in range(1, 32)])
    return F.when(is_common, stripped.cast("int")).otherwise(parse_integer(stripped))


def date_from_parts(year: int, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if the date is invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(F.lit(year), month, day, zero, zero, zero).cast(
        "date"
    )


def valid_hhmm(number: Column) -> Column:
    """Return the number if it is a valid HHMM time (130 is 01:30), otherwise null."""
    return F.when(number.between(0, 2359) & (number % 100 < 60), number)


def greedy_hhmm(number: Column) -> Column:
    """Parse unpadded digits left to right, like a `%H%M` pattern, and normalize them to HHMM.

    The hour consumes two digits whenever one remains for the minute, so 130 is 13:00, 45 is 04:05,
    and a single digit gives null. For values of 240 and above this matches `valid_hhmm`.
    """
    single_digit_minute_hhmm = F.floor(number / 10) * 100 + number % 10
    return F.when(number >= 240, valid_hhmm(number)).when(
        number >= 10, single_digit_minute_hhmm
    )


def hhmm_to_hour(hhmm: Column) -> Column:
    """Extract the hour from a valid HHMM value."""
    return (hhmm / 100).cast("int")


def hhmm_to_timestamp(hhmm: Column) -> Column:
    """Convert a valid HHMM value to a timestamp without time zone on `CLOCK_BASE_DATE`."""
    minute = (hhmm % 100).cast("int")
    return F.make_timestamp_ntz(
        *map(F.lit, CLOCK_BASE_DATE), hhmm_to_hour(hhmm), minute, F.lit(0)
    )


def format_hhmm(hhmm: Column) -> Column:
    """Format a valid HHMM value as `HH:MM`."""
    return F.overlay(F.lpad(hhmm.cast("string"), 4, "0"), F.lit(":"), 3, 0)


def parse_boolean(text: Column) -> Column:
    """Parse `Y`/`true` and `N`/`false` as booleans, ignoring ASCII case and surrounding spaces."""
    return F.when(text.rlike(r"(?i)\A *(y|true) *\z"), True).when(
        text.rlike(r"(?i)\A *(n|false) *\z"), False
    )


def binary_label(flag: Column) -> Column:
    """Convert a boolean to a 0/1 label."""
    return flag.cast("int")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)
