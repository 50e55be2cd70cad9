"""Context features computed over prior flights, same-day flights or the full dataset.

All requested features are computed in one call to `add_statistics`, so they share a single shuffle.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.interactions import power, share_of_others
from holdshort.operators import statistics as S
from holdshort.operators.scan import add_statistics
from holdshort.operators.slicing import Sample
from holdshort.plans.cleaning.rules import CODES, FLIGHT_ORDER, ROUTE
from holdshort.plans.features.rowwise import DAYPARTS, ENTITIES, daypart_flags

# Lookback sizes for route features. These count flights, even though the column names say "day".
ROLLING_WINDOW_SIZES = (7, 30)
LAG_OFFSETS = (1, 7, 30)
TREND_WINDOW_SIZE = 7
EXPONENTIAL_SPAN = 7

_CARRIER = "unique_carrier"
_DAY = "flight_date"
_HOUR = "hour_of_day"

CARRIER_HISTORY = {
    "carrier_delay_rate": S.prior_mean("target", [_CARRIER]),
    "carrier_origin_delay_rate": S.prior_mean("target", [_CARRIER, "origin"]),
    "carrier_route_delay_rate": S.prior_mean("target", CODES),
    "carrier_route_time_delay_rate": S.prior_mean("target", [*CODES, _HOUR]),
}
AIRPORT_HISTORY = {
    **{f"{end}_airport_busyness": S.prior_count("target", [end]) for end in ROUTE},
    **{f"{end}_airport_delay_rate": S.prior_mean("target", [end]) for end in ROUTE},
}
ROUTE_HISTORY = {
    "route_popularity": S.prior_count("target", ROUTE),
    "route_delay_rate": S.prior_mean("target", ROUTE),
}
# A flight outside a daypart gets the delay rate of the carrier's prior flights outside it.
DAYPART_HISTORY = {
    f"{daypart}_delay_rate": S.prior_mean("target", [_CARRIER, f"is_{daypart}_flight"])
    for daypart in DAYPARTS
}
ROUTE_AVERAGES = {
    f"moving_average_delay_{window_size}day": S.rolling_mean(
        "target", ROUTE, window_size
    )
    for window_size in ROLLING_WINDOW_SIZES
}
ROUTE_LAGS = {
    f"previous_delay_rate_{offset}": S.lagged("target", ROUTE, offset)
    for offset in LAG_OFFSETS
}
ROUTE_RECENT = {
    **ROUTE_AVERAGES,
    "exponential_moving_average_delay": S.exponential_mean(
        "target", ROUTE, EXPONENTIAL_SPAN
    ),
    "delay_trend": S.trend("target", ROUTE, TREND_WINDOW_SIZE),
    **ROUTE_LAGS,
}
HOURLY_TRAFFIC = {
    f"{end}_airport_hourly_traffic": S.group_count([end, _HOUR], "target")
    for end in ROUTE
}

# These use only counts and sums, so historical flights can be replaced by pre-aggregated totals.
ADDITIVE_STATISTICS = {
    **CARRIER_HISTORY,
    **AIRPORT_HISTORY,
    **ROUTE_HISTORY,
    **DAYPART_HISTORY,
    **HOURLY_TRAFFIC,
    **{
        f"{entity}_size": S.group_count([key], "target")
        for entity, key in ENTITIES.items()
    },
    **{
        f"{entity}_so_far": S.prior_count("target", [key])
        for entity, key in ENTITIES.items()
    },
}
STATISTICS = {
    **ADDITIVE_STATISTICS,
    **ROUTE_RECENT,
    "previous_flight_delay": S.lagged("target", [_CARRIER, _DAY]),
    "origin_hour_flights": S.group_count(["origin", _DAY, _HOUR]),
    "dest_hour_flights": S.group_count(["dest", _DAY, _HOUR]),
    "day_flights": S.group_count([_DAY]),
    "route_flights": S.group_count([*ROUTE, _DAY]),
    "carrier_flights": S.group_count([*CODES, _DAY]),
    "route_carriers": S.group_distinct(_CARRIER, [*ROUTE, _DAY]),
    "first_hour": S.group_min(_HOUR, [_CARRIER, "origin", _DAY]),
    "last_hour": S.group_max(_HOUR, [_CARRIER, "origin", _DAY]),
}

# Features derived from statistics: name -> (formula, input statistic names).
FORMULAS: dict[str, tuple[Callable[..., Column], list[str]]] = {
    "delay_rate_squared": (lambda rate: power(rate, 2), ["route_delay_rate"]),
    "delay_rate_cubed": (lambda rate: power(rate, 3), ["route_delay_rate"]),
    "flights_departing_same_hour": (lambda count: count - 1, ["origin_hour_flights"]),
    "flights_arriving_same_hour": (lambda count: count - 1, ["dest_hour_flights"]),
    "total_flights_for_day": (lambda count: count - 1, ["day_flights"]),
    "carriers_on_route": (lambda count: count.cast("int"), ["route_carriers"]),
    "carrier_market_share_on_route": (
        share_of_others,
        ["carrier_flights", "route_flights"],
    ),
    "is_first_flight": (lambda hour: hour == F.col(_HOUR), ["first_hour"]),
    "is_last_flight": (lambda hour: hour == F.col(_HOUR), ["last_hour"]),
    **{
        f"{entity}_lagged_size": (F.nullifzero, [f"{entity}_so_far"])
        for entity in ENTITIES
    },
}

# Cumulative rates per key. Each is a ratio of two counts, which take far less space to store.
_RATES = {name for name in ADDITIVE_STATISTICS if name.endswith("_delay_rate")}


def add_context_features(
    flights: DataFrame,
    features: Collection[str],
    keep: Sequence[str] | None = None,
    sample: Sample | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add the requested features to valid flights, retaining the `keep` columns (all by default).

    `features` are keys of `STATISTICS` or `FORMULAS`. The optional `weight` column holds the number
    of labelled flights each row represents in `ADDITIVE_STATISTICS`; see
    `aggregate_opening_totals`.
    """
    keep = list(flights.columns if keep is None else keep)
    statistics = _get_required_statistics(features)
    if weight:
        statistics |= {
            n: ADDITIVE_STATISTICS[n].weighted(weight)
            for n in statistics
            if n in ADDITIVE_STATISTICS
        }
    return _add_flight_statistics(flights, statistics, keep, sample).select(
        *keep, *map(from_statistics, features)
    )


def add_counts(
    flights: DataFrame, features: Collection[str], sample: Sample
) -> DataFrame:
    """Add the statistics needed for `features` to valid flights, with rates stored as counts.

    Use `derive_features_from_counts` to reconstruct the features.
    """
    statistics = {}
    for name, statistic in _get_required_statistics(features).items():
        if name in _RATES:
            keys = statistic.series.keys
            statistics[f"{name}_delayed"] = S.prior_sum("target", keys, "bigint")
            statistics[_get_denominator_name(name)] = S.prior_count("target", keys)
        else:
            statistics[name] = statistic
    return _add_flight_statistics(flights, statistics, flights.columns, sample)


def derive_features_from_counts(
    counts_df: DataFrame, features: Collection[str]
) -> DataFrame:
    """Derive features from `add_counts` output, matching `add_context_features` bit for bit."""
    rates = [name for name in _get_required_statistics(features) if name in _RATES]
    df = counts_df.withColumns(
        {n: F.try_divide(f"{n}_delayed", _get_denominator_name(n)) for n in rates}
    )
    return df.withColumns(
        {name: from_statistics(name) for name in features if name in FORMULAS}
    )


def from_statistics(name: str) -> Column:
    """Build a feature's expression from its input statistic columns, which must already exist."""
    formula, inputs = _get_formula(name)
    return formula(*map(F.col, inputs)).alias(name)


def aggregate_opening_totals(
    flights: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Aggregate historical flights by `keys` into opening totals to prepend to later flights.

    The rows have no date or `row_id`, so they sort first and fall outside every daily group.
    """
    return flights.groupBy(*keys).agg(
        F.count("target").alias(weight), F.sum("target").alias("target")
    )


def _add_flight_statistics(
    flights: DataFrame,
    statistics: dict[str, S.Statistic],
    keep: list[str],
    sample: Sample | None,
) -> DataFrame:
    keys = {key for statistic in statistics.values() for key in statistic.series.keys}
    if not keys.isdisjoint(f"is_{daypart}_flight" for daypart in DAYPARTS):
        flights = flights.withColumns(daypart_flags())
        sample = sample and sample.transform(lambda df: df.withColumns(daypart_flags()))
    needs_hour_col = (
        _HOUR not in keep and {"first_hour", "last_hour"} & statistics.keys()
    )
    passthrough_cols = [*keep, _HOUR] if needs_hour_col else keep
    return add_statistics(flights, FLIGHT_ORDER, statistics, passthrough_cols, sample)


def _get_required_statistics(features: Collection[str]) -> dict[str, S.Statistic]:
    return {
        stat: STATISTICS[stat] for name in features for stat in _get_formula(name)[1]
    }


def _get_denominator_name(rate: str) -> str:
    """Return the name of a rate's denominator column, reusing an existing statistic if possible."""
    count = S.prior_count("target", STATISTICS[rate].series.keys)
    return next(
        (name for name, stat in STATISTICS.items() if stat == count), f"{rate}_flights"
    )


def _get_formula(name: str) -> tuple[Callable[..., Column], list[str]]:
    return FORMULAS.get(name, (lambda statistic: statistic, [name]))
