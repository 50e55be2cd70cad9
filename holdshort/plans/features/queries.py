"""Jobs that build the full feature table or a single feature group.

Unless stated otherwise, each job returns one row per clean flight. "Prior" flights are defined by
ordering on date, departure time and `row_id`. A flight's own label and later labels never leak
into its features, and features with no history are null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdshort.functions.binning import EqualWidthBins
from holdshort.operators.lookups import Lookup
from holdshort.operators.profiling import fill_numeric
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.cleaning.rules import ROUTE, CleaningRules
from holdshort.plans.features import catalog, context, peers, rowwise, sizes
from holdshort.plans.features.rowwise import ENTITIES
from holdshort.plans.features.sizes import SizeBasis
from holdshort.plans.features.table import build_feature_table
from holdshort.sources.folders import materialize
from holdshort.sources.readers import read_table


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each clean flight's date, label and 67 model features, filling numeric nulls with 0."""
    return fill_numeric(build_feature_table(Flights.read(spark, data_dir)))


def flight_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for older models, with legacy time parsing and all size flags set to 0."""
    flights = Flights.read(spark, data_dir, CleaningRules(legacy_times=True))
    return fill_numeric(build_feature_table(flights, basis=SizeBasis.NONE))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of year, ISO week, month, quarter, weekday, weekend flag and season."""
    year_cols = ["day_of_year", "week_of_year", "month_of_year", "quarter_of_year"]
    week_cols = ["recreated_day_of_week", "is_weekend"]
    return _build_flight_features(
        spark, data_dir, ["continuous_date", *year_cols, *week_cols, "season"]
    )


def time_and_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time-of-day flags, distance bands, and products and squares of hour and distance."""
    return _build_flight_features(spark, data_dir, catalog.TIME_AND_DISTANCE)


def carrier_distance_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split distance into five equal-width bins and cross the bin with the carrier."""
    flights = Flights.read(spark, data_dir)
    bins = EqualWidthBins(*flights.distance_range)
    columns = {
        "bin_number": bins.number(F.col("distance")),
        **rowwise.carrier_distance(bins),
    }
    return flights.usable.withColumns(columns).select("row_id", *columns)


def category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross carrier, origin and destination with the weekday (Monday = 0) and with the month."""
    return _build_flight_features(spark, data_dir, catalog.FEATURE_CROSSES)


def noise_feature(
    spark: SparkSession, data_dir: str, seed: int = rowwise.NOISE_SEED
) -> DataFrame:
    """Generate deterministic uniform noise per flight as a feature importance baseline."""
    flights = Flights.read(spark, data_dir).usable
    return flights.withColumns(rowwise.noise(seed)).select("row_id", catalog.NOISE)


def congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other flights on the same day, and in the same departure hour at each airport."""
    return peers.build_congestion_features(Flights.read(spark, data_dir).usable)


def airport_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights across all dates by departure hour, for each flight's origin and destination.

    The counts fit in a small lookup table, which avoids shuffling the flights.
    """
    flights = Flights.read(spark, data_dir).usable
    lookup_keys = {
        f"{airport_col}_airport_hourly_traffic": F.concat_ws(
            " ", F.lit(airport_col), "hour_of_day", airport_col
        )
        for airport_col in ROUTE
    }
    slots_df = flights.select(F.explode(F.array(*lookup_keys.values())).alias("slot"))
    lookup = Lookup(
        materialize(slots_df.groupBy("slot").count(), "hourly-traffic"), ["slot"]
    )
    return lookup.fetch(flights, lookup_keys, "row_id").select("row_id", *lookup_keys)


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carrier count per route and day, and the carrier's share of the other flights."""
    return peers.build_competition_features(Flights.read(spark, data_dir).usable)


def first_last_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the flights in a carrier's first and last departure hour at an airport each day."""
    return peers.build_first_and_last_flags(Flights.read(spark, data_dir).usable)


def entity_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count per carrier and airport, with the small and hub thresholds."""
    counts = sizes.count_by_entity(Flights.read(spark, data_dir).usable)
    counts = materialize(counts, "entity-sizes")
    for name, thresholds in sizes.compute_size_thresholds(
        counts, SizeBasis.TOTAL
    ).items():
        threshold_exprs = (
            F.when(F.col("entity_kind") == kind, thresholds.get(kind))
            for kind in ENTITIES
        )
        counts = counts.withColumn(name, F.coalesce(*threshold_exprs).cast("double"))
    return counts


def size_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag small airlines, small airports and hubs by total traffic, and add interaction terms."""
    return _build_flight_features(
        spark, data_dir, [*catalog.SIZE_FLAGS, *catalog.SIZE_INTERACTIONS]
    )


def point_in_time_size_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag small airlines, small airports and hubs by cumulative rather than total traffic."""
    columns = ["row_id", *SizeBasis.SO_FAR.size_columns.values(), *catalog.SIZE_FLAGS]
    return build_feature_table(Flights.read(spark, data_dir), columns, SizeBasis.SO_FAR)


def carrier_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carrier's historical delay rate overall, by origin, by route and by hour."""
    return _build_flight_features(spark, data_dir, context.CARRIER_HISTORY)


def airport_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and delay rate of prior flights from the origin and to the destination."""
    return _build_flight_features(spark, data_dir, context.AIRPORT_HISTORY)


def route_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route's prior flight count and delay rate, plus the rate squared and cubed."""
    return _build_flight_features(
        spark, data_dir, [*context.ROUTE_HISTORY, *catalog.RATE_POWERS]
    )


def route_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate over the previous 7 and 30 flights on the route."""
    return _build_flight_features(spark, data_dir, context.ROUTE_AVERAGES)


def route_exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of the route's prior labels (alpha = 0.25)."""
    return _build_flight_features(spark, data_dir, ["exponential_moving_average_delay"])


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route's delay trend as the mean of its last 7 consecutive label differences."""
    return _build_flight_features(spark, data_dir, ["delay_trend"])


def route_lagged_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route's labels lagged by 1, 7 and 30 flights."""
    return _build_flight_features(spark, data_dir, context.ROUTE_LAGS)


def carrier_previous_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of the carrier's previous departure on the same day."""
    return _build_flight_features(spark, data_dir, ["previous_flight_delay"])


def daypart_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carrier's historical delay rate by morning, evening and night flag."""
    return _build_flight_features(spark, data_dir, context.DAYPART_HISTORY)


def route_calendar_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route's flight count and delay rate over the preceding 7 and 30 calendar days.

    The windows run over daily aggregates, so each route partition has at most 366 rows.
    """
    flights = Flights.read(spark, data_dir)
    keys = [*ROUTE, "continuous_date"]
    route_window = Window.partitionBy(*ROUTE).orderBy(F.unix_date("continuous_date"))
    counts, rates = {}, {}
    for lookback_days in (7, 30):
        lookback_window = route_window.rangeBetween(-lookback_days, -1)
        flight_count = F.sum("flights").over(lookback_window)
        counts[f"flights_{lookback_days}_days"] = F.coalesce(flight_count, F.lit(0))
        rates[f"delay_rate_{lookback_days}_days"] = (
            F.sum("delayed").over(lookback_window) / flight_count
        )

    dated_df = flights.with_dates(flights.usable)
    daily_df = dated_df.groupBy(*keys).agg(
        F.count("*").alias("flights"), F.sum("target").alias("delayed")
    )
    rolling_df = daily_df.withColumns(counts | rates).drop("flights", "delayed")
    lookup = Lookup(materialize(rolling_df, "route-days"), keys)
    return lookup.join(dated_df, "row_id").select("row_id", *counts, *rates)


def _build_flight_features(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    return build_feature_table(Flights.read(spark, data_dir), ["row_id", *columns])
