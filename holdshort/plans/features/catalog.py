"""Names of the 67 model features, grouped by family."""

from holdshort.plans.cleaning.rules import CODES
from holdshort.plans.features import context

DATE_PARTS = ("month_of_year", "day_of_month", "recreated_day_of_week")
CALENDAR = ("day_of_year", "week_of_year", "quarter_of_year", "is_weekend", "season")
TIME_AND_DISTANCE = (
    "is_morning_flight",
    "is_evening_flight",
    "is_night_flight",
    "distance_bins",
    "distance_times_time_of_day",
    "distance_squared",
    "hour_squared",
)
FEATURE_CROSSES = (
    "carrier_day_of_week",
    "origin_day_of_week",
    "dest_day_of_week",
    "carrier_month",
    "origin_month",
    "dest_month",
)
NOISE = "random_feature"
RATE_POWERS = ("delay_rate_squared", "delay_rate_cubed")
CONGESTION = (
    "flights_departing_same_hour",
    "flights_arriving_same_hour",
    "total_flights_for_day",
)
COMPETITION = ("carriers_on_route", "carrier_market_share_on_route")
FIRST_AND_LAST = ("is_first_flight", "is_last_flight")
SIZE_FLAGS = (
    "is_small_airline",
    "is_small_origin_airport",
    "is_small_dest_airport",
    "is_hub_airport",
)
SIZE_INTERACTIONS = (
    "small_airport_route",
    "carrier_small_airport_interaction",
    "small_airline_delay_impact",
)

# Derived from a single flight record, with no dependency on other flights.
ROW_LEVEL_FEATURES = (
    *CODES,
    "distance",
    "hour_of_day",
    *DATE_PARTS,
    *CALENDAR,
    *TIME_AND_DISTANCE,
    *FEATURE_CROSSES,
)
MODEL_FEATURES = (
    *ROW_LEVEL_FEATURES,
    "carrier_distance",
    *context.CARRIER_HISTORY,
    *context.AIRPORT_HISTORY,
    *context.ROUTE_HISTORY,
    *RATE_POWERS,
    *context.ROUTE_RECENT,
    *context.DAYPART_HISTORY,
    "previous_flight_delay",
    *CONGESTION,
    *COMPETITION,
    *FIRST_AND_LAST,
    *context.HOURLY_TRAFFIC,
    *SIZE_FLAGS,
    *SIZE_INTERACTIONS,
    NOISE,
)
CATEGORICAL = (*CODES, "season", "distance_bins", *FEATURE_CROSSES, "carrier_distance")
NUMERIC = tuple(name for name in MODEL_FEATURES if name not in CATEGORICAL)

FEATURE_TABLE_COLUMNS = ("row_id", "continuous_date", "target", *MODEL_FEATURES)
