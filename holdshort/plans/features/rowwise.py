"""Row-level features. Each function returns a mapping of column names to expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdshort.functions import dates
from holdshort.functions.binning import EqualWidthBins, bin_by_edges
from holdshort.functions.interactions import (
    cross_features,
    power,
    product,
    uniform_noise,
)

# Inclusive departure hour range of each daypart.
DAYPARTS = {"morning": (6, 9), "evening": (18, 21), "night": (22, 5)}
# Bin edges (in miles) and labels for the distance bands.
DISTANCE_EDGES = (0, 500, 1000, math.inf)
DISTANCE_BANDS = ("Short", "Medium", "Long")
# Maps each entity kind to the column that holds its code.
ENTITIES = {"carrier": "unique_carrier", "origin": "origin", "dest": "dest"}
NOISE_SEED = 1


def calendar() -> dict[str, Column]:
    """Derive calendar features from `continuous_date`, using ISO week numbers."""
    date_col = F.col("continuous_date")
    return {
        "day_of_year": F.dayofyear(date_col),
        "week_of_year": F.weekofyear(date_col),
        "quarter_of_year": F.quarter(date_col),
        "is_weekend": dates.is_weekend(date_col),
        "season": dates.season(date_col),
    }


def crosses() -> dict[str, Column]:
    """Cross carrier, origin and destination with the weekday (Monday = 0) and with the month."""
    periods = {
        "day_of_week": F.weekday("continuous_date"),
        "month": F.month("continuous_date"),
    }
    return {
        f"{entity}_{period_name}": cross_features(F.col(code_col), period)
        for period_name, period in periods.items()
        for entity, code_col in ENTITIES.items()
    }


def daypart_flags() -> dict[str, Column]:
    """Return a 0/1 flag for each of the `DAYPARTS`. All flags are 0 for hours 10 to 17."""
    return {
        f"is_{daypart}_flight": dates.within_hours(
            F.col("hour_of_day"), start_hour, end_hour
        )
        for daypart, (start_hour, end_hour) in DAYPARTS.items()
    }


def distance_terms() -> dict[str, Column]:
    """Return the distance band (null if distance <= 0) and quadratic terms of distance and hour."""
    distance = F.col("distance")
    hour = F.col("hour_of_day").cast("bigint")
    return {
        "distance_bins": bin_by_edges(distance, DISTANCE_EDGES, DISTANCE_BANDS),
        "distance_times_time_of_day": product(distance, hour),
        "distance_squared": power(distance, 2),
        "hour_squared": power(hour, 2),
    }


def carrier_distance(bins: EqualWidthBins) -> dict[str, Column]:
    """Cross the carrier with the flight's distance bin label."""
    return {
        "carrier_distance": cross_features(
            F.col("unique_carrier"), bins.label(F.col("distance"))
        )
    }


def noise(seed: int = NOISE_SEED) -> dict[str, Column]:
    """Return a random noise feature to use as a feature importance baseline."""
    return {"random_feature": uniform_noise(F.col("row_id"), seed)}
