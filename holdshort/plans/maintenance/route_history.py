"""Stored route history features, refreshed when flights are corrected, moved or withdrawn."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.lookups import skew_safe_semi_join, with_ids, without_ids
from holdshort.operators.slicing import Sample
from holdshort.plans.cleaning.rules import ROUTE
from holdshort.plans.features import context
from holdshort.plans.maintenance import corrections, feature_store
from holdshort.plans.maintenance.corrections import CHANGE_ORDER
from holdshort.plans.maintenance.feature_store import RECORD_COLUMNS
from holdshort.sources.folders import materialize, scratch_scope
from holdshort.sources.keyed_table import KeyedTable
from holdshort.sources.outputs import OutputFolder
from holdshort.sources.schemas import CHANGE_FIELDS, FLIGHT_FIELDS

FEATURES = (
    *context.ROUTE_HISTORY,
    *context.ROUTE_AVERAGES,
    "exponential_moving_average_delay",
    "delay_trend",
)


@dataclass(frozen=True)
class RouteHistory:
    """Route feature table in an output folder. Each update is one atomic, idempotent write."""

    folder: OutputFolder

    @property
    def table(self) -> KeyedTable:
        change_schema = {name: CHANGE_FIELDS[name] for name in CHANGE_ORDER}
        schema = {
            **RECORD_COLUMNS,
            **change_schema,
            **feature_store.feature_columns(FEATURES),
        }
        # Use few buckets to avoid small files, since every task can write to each bucket.
        return KeyedTable(self.folder / "routes", schema, ["row_id"], buckets=8)

    def build(self, raw_df: DataFrame) -> None:
        """Run the initial load from raw flights, unless the table already exists."""
        if not self.table.exists():
            initial_df = corrections.to_initial_versions(
                feature_store.build_initial_rows(raw_df, FEATURES)
            )
            self.table.upsert(initial_df, clustered=True)

    @scratch_scope()
    def refresh(self, log: DataFrame) -> None:
        """Apply a correction log.

        Only the old and new routes of corrected flights are recomputed, and only changed rows are
        written.
        """
        stored = self.table.read()
        candidates_df = self.table.read(near=log)
        # Withdrawn flights become tombstones with null fields: unusable and filling no calendar gap.
        masked_cols = {
            name: F.when(~F.col("withdrawn"), F.col(name)) for name in FLIGHT_FIELDS
        }
        changes = corrections.effective_changes(log, candidates_df).withColumns(
            masked_cols
        )
        new_df = materialize(
            feature_store.parse_records(changes, CHANGE_ORDER), "corrected-flights"
        )
        if new_df.isEmpty():
            return

        old_df = with_ids(candidates_df, new_df, ["row_id"])
        affected_df = old_df.unionByName(new_df, allowMissingColumns=True).filter(
            "usable"
        )
        route_flights_df = skew_safe_semi_join(
            stored.filter("usable"), affected_df, ROUTE, "row_id"
        )
        uncorrected_df = without_ids(route_flights_df, new_df, ["row_id"])

        new_usable_df = new_df.filter("usable")
        input_df = uncorrected_df.unionByName(new_usable_df, allowMissingColumns=True)
        sample = Sample.draw(
            route_flights_df.unionByName(new_usable_df, allowMissingColumns=True)
        )
        changed_df = feature_store.compute_changed_rows(input_df, FEATURES, sample)
        changed_df = changed_df.unionByName(
            new_df.filter("NOT usable"), allowMissingColumns=True
        )
        self.table.upsert(changed_df, clustered=True)

    def read(self) -> DataFrame:
        """Return the features of every usable flight."""
        flights = feature_store.usable_rows(self.table.read())
        return flights.select("row_id", *ROUTE, "continuous_date", *FEATURES)
