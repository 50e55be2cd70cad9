"""Stored carrier and airport history features, updated incrementally as flights are reported."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.slicing import Sample
from holdshort.plans.cleaning.rules import CODES
from holdshort.plans.features import context
from holdshort.plans.maintenance import feature_store
from holdshort.plans.maintenance.feature_store import RECORD_COLUMNS
from holdshort.sources.folders import materialize, scratch_scope
from holdshort.sources.keyed_table import KeyedTable
from holdshort.sources.outputs import OutputFolder

FEATURES = (
    "carrier_delay_rate",
    "carrier_origin_delay_rate",
    "origin_airport_busyness",
    "origin_airport_delay_rate",
    "dest_airport_busyness",
    "dest_airport_delay_rate",
)


@dataclass(frozen=True)
class TrafficHistory:
    """Traffic feature table in an output folder. Each update is one atomic, idempotent write."""

    folder: OutputFolder

    @property
    def table(self) -> KeyedTable:
        schema = {**RECORD_COLUMNS, **feature_store.feature_columns(FEATURES)}
        return KeyedTable(
            self.folder / "history", schema, ["row_id"], day="flight_date"
        )

    def build(self, raw_df: DataFrame) -> None:
        """Run the initial load from raw flights, unless the table already exists."""
        if not self.table.exists():
            # These features have no common partition key, so they are computed by time range.
            self.table.upsert(
                feature_store.build_initial_rows(raw_df, FEATURES), clustered=True
            )

    @scratch_scope()
    def append(self, feed_df: DataFrame) -> None:
        """Insert flights that are not stored yet and update the features of subsequent rows.

        Days before the earliest new flight are only aggregated into opening totals. Later rows are
        recomputed from those totals and written only if they changed.
        """
        stored = self.table.read()
        incoming_df = feature_store.parse_records(feed_df).distinct()
        new_df = materialize(
            incoming_df.join(stored, "row_id", "left_anti"), "new-flights"
        )
        start_date = new_df.filter("usable").agg(F.min("flight_date")).collect()[0][0]

        changed_df = (
            stored.limit(0)
            if start_date is None
            else _recompute_from_day(stored, new_df, start_date)
        )
        unusable_df = new_df.filter("NOT usable").hint("rebalance", "flight_date")
        self.table.upsert(
            changed_df.unionByName(unusable_df, allowMissingColumns=True),
            clustered=True,
        )

    def read(self) -> DataFrame:
        """Return the features of every usable flight."""
        flights = feature_store.usable_rows(self.table.read())
        return flights.select("row_id", "continuous_date", *FEATURES)


def _recompute_from_day(
    stored: DataFrame, new_df: DataFrame, start_date: date
) -> DataFrame:
    """Recompute features from `start_date` onward and return the new or changed usable flights."""
    flights = stored.unionByName(new_df, allowMissingColumns=True).filter("usable")
    is_before_start = F.col("flight_date") < start_date
    opening_totals = context.aggregate_opening_totals(
        flights.filter(is_before_start), CODES, "flights"
    )
    replay_df = flights.filter(~is_before_start).withColumn("flights", F.lit(1))
    input_df = replay_df.unionByName(opening_totals, allowMissingColumns=True)
    changed_df = feature_store.compute_changed_rows(
        input_df, FEATURES, Sample.draw(replay_df), weight="flights"
    )
    return changed_df.filter("row_id IS NOT NULL").withColumn(
        "target", F.col("target").cast("int")
    )
