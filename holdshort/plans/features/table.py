"""Build a table of selected features for every usable flight."""

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.binning import EqualWidthBins
from holdshort.parallel import run_in_parallel
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.cleaning.rules import FLIGHT_ORDER, date_columns
from holdshort.plans.features import catalog, context, rowwise, sizes
from holdshort.plans.features.sizes import SizeBasis
from holdshort.session import add_codegen_boundary
from holdshort.sources.folders import materialize_compactly

PARTITION_COLUMN = "stored_part"

_DAY = "continuous_date"
_DATE_FEATURES = {
    _DAY,
    *catalog.DATE_PARTS,
    *catalog.CALENDAR,
    *catalog.FEATURE_CROSSES,
}
_SIZE_FEATURES = {*catalog.SIZE_FLAGS, *catalog.SIZE_INTERACTIONS}
_ROW_DERIVED_FEATURES = {
    *_DATE_FEATURES,
    *catalog.TIME_AND_DISTANCE,
    "carrier_distance",
}
# Above this column count, fusing two steps can generate a method too large to JIT-compile.
_WIDE_TABLE_THRESHOLD = 40


def build_feature_table(
    flights: Flights,
    columns: Sequence[str] = catalog.FEATURE_TABLE_COLUMNS,
    basis: SizeBasis = SizeBasis.TOTAL,
) -> DataFrame:
    """Build `columns` with one row per usable flight, leaving nulls where a key has no history.

    Only the table scans required by the requested columns are run.
    """
    passthrough_cols = flights.usable.columns
    if _ROW_DERIVED_FEATURES.isdisjoint(columns):
        passthrough_cols = [
            name for name in passthrough_cols if name == "row_id" or name in columns
        ]

    def build_context() -> DataFrame:
        if context_features := get_required_context(columns, basis):
            return context.add_context_features(
                flights.usable, context_features, passthrough_cols, flights.sample
            )
        return flights.usable

    # The tasks are independent and both start with short table scans, so run them concurrently.
    tasks = [
        build_context,
        lambda: build_row_feature_steps(
            columns, flights, flights.continuous_date, basis
        ),
    ]
    df, steps = run_in_parallel(flights.raw.sparkSession, operator.call, tasks)
    return _split_codegen_if_wide(apply_steps(df, steps).select(*columns))


def materialize_feature_table(
    flights: Flights,
    columns: Sequence[str],
    basis: SizeBasis,
    partition_fn: Callable[[], Column],
) -> DataFrame:
    """Materialize the feature table for reuse, with partition pruning on `PARTITION_COLUMN`.

    Only the flights and the counts behind their context features are stored. Row-level features are
    derived on read. `partition_fn` returns a partition expression based on `continuous_date`.
    """
    context_features = get_required_context(columns, basis)

    def build_counts() -> DataFrame:
        if context_features:
            return context.add_counts(flights.usable, context_features, flights.sample)
        return flights.usable

    tasks = [
        build_counts,
        lambda: build_row_feature_steps(columns, flights, lambda: F.col(_DAY), basis),
    ]
    df, steps = run_in_parallel(flights.raw.sparkSession, operator.call, tasks)
    df = df.withColumn(_DAY, flights.continuous_date()).withColumn(
        PARTITION_COLUMN, partition_fn()
    )
    # This order suits delta encoding: a carrier's counts increase by at most one per row.
    sort_cols = ["unique_carrier", *FLIGHT_ORDER] if context_features else []
    stored = materialize_compactly(df, "features", PARTITION_COLUMN, sort_cols)
    df = _split_codegen_if_wide(
        context.derive_features_from_counts(stored, context_features)
    )
    return _split_codegen_if_wide(
        apply_steps(df, steps).select(*columns, PARTITION_COLUMN)
    )


def get_required_context(columns: Sequence[str], basis: SizeBasis) -> list[str]:
    """List the features that `add_context_features` must provide to build `columns`."""
    required = [
        name
        for name in columns
        if name in context.STATISTICS or name in context.FORMULAS
    ]
    if _SIZE_FEATURES.intersection(columns):
        required += basis.size_columns.values()
    if "small_airline_delay_impact" in columns:
        required.append("carrier_delay_rate")
    return list(dict.fromkeys(required))


def build_row_feature_steps(
    columns: Sequence[str],
    history: Flights,
    date_fn: Callable[[], Column],
    basis: SizeBasis = SizeBasis.TOTAL,
) -> list[dict[str, Column]]:
    """Build the row-level steps that add `columns` to flights that already have context features.

    Bin edges and size thresholds are computed from `history`. `date_fn` returns the continuous date
    expression and is only called if a requested column needs it.
    """

    def build_carrier_distance() -> dict[str, Column]:
        return rowwise.carrier_distance(EqualWidthBins(*history.distance_range))

    step_builders = [
        (_DATE_FEATURES, lambda: date_columns(date_fn())),
        (catalog.CALENDAR, rowwise.calendar),
        (catalog.FEATURE_CROSSES, rowwise.crosses),
        (catalog.TIME_AND_DISTANCE, rowwise.daypart_flags),
        (catalog.TIME_AND_DISTANCE, rowwise.distance_terms),
        (["carrier_distance"], build_carrier_distance),
        (_SIZE_FEATURES, lambda: sizes.size_flags(history.usable, basis)),
        (["small_airline_delay_impact"], sizes.small_airline_impact),
        ([catalog.NOISE], rowwise.noise),
    ]
    return [
        build_step()
        for required_by, build_step in step_builders
        if set(required_by).intersection(columns)
    ]


def apply_steps(df: DataFrame, steps: Iterable[dict[str, Column]]) -> DataFrame:
    """Add each step's columns in order, so later steps can reference earlier columns."""
    for step in steps:
        df = df.withColumns(step)
    return df


def _split_codegen_if_wide(df: DataFrame) -> DataFrame:
    return add_codegen_boundary(df) if len(df.columns) > _WIDE_TABLE_THRESHOLD else df
