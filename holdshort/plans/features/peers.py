"""Same-day peer features, for use when no history features are requested.

These do not depend on row order, so they are computed as aggregates and joined back to the flights.
The full feature table gets the same values from the scan it already performs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.lookups import Lookup, aggregate_by_key
from holdshort.operators.reshaping import stack_columns
from holdshort.plans.cleaning.rules import CODES, ROUTE
from holdshort.plans.features import catalog, context

_DAY, _HOUR = "flight_date", "hour_of_day"


def build_congestion_features(flights: DataFrame) -> DataFrame:
    unpivoted_df = stack_columns(
        flights, ROUTE, "string", [_DAY, _HOUR], names=("end", "airport")
    )
    count_exprs = {
        f"{end}_hour_flights": F.count_if(F.col("end") == end) for end in ROUTE
    }
    hourly_df = aggregate_by_key(
        unpivoted_df, ["airport", _DAY, _HOUR], **count_exprs
    ).table
    lookups = [
        aggregate_by_key(hourly_df, [_DAY], day_flights=F.sum("origin_hour_flights"))
    ]
    for end, count in zip(ROUTE, count_exprs, strict=True):
        lookup_df = hourly_df.filter(F.col(count) > 0).select(
            F.col("airport").alias(end), _DAY, _HOUR, count
        )
        lookups.append(Lookup(lookup_df, [end, _DAY, _HOUR]))
    return _join_lookup_features(flights, lookups, catalog.CONGESTION)


def build_competition_features(flights: DataFrame) -> DataFrame:
    carrier_counts = aggregate_by_key(
        flights, [*CODES, _DAY], carrier_flights=F.count("*")
    )
    route_counts = aggregate_by_key(
        carrier_counts.table,
        [*ROUTE, _DAY],
        route_flights=F.sum("carrier_flights"),
        route_carriers=F.count("*"),
    )
    return _join_lookup_features(
        flights, [carrier_counts, route_counts], catalog.COMPETITION
    )


def build_first_and_last_flags(flights: DataFrame) -> DataFrame:
    keys = ["unique_carrier", "origin", _DAY]
    hour_bounds = aggregate_by_key(
        flights, keys, first_hour=F.min(_HOUR), last_hour=F.max(_HOUR)
    )
    return _join_lookup_features(flights, [hour_bounds], catalog.FIRST_AND_LAST)


def _join_lookup_features(
    flights: DataFrame, lookups: list[Lookup], features: tuple[str, ...]
) -> DataFrame:
    joined_df = Lookup.join_all(flights, lookups, "row_id")
    return joined_df.select("row_id", *map(context.from_statistics, features))
