"""Apply a correction log to a stored table, handling at-least-once and out-of-order delivery.

Each stored row records the change that produced it, and withdrawn flights are kept as tombstones.
This prevents a stale or duplicate change from overwriting a newer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.reshaping import get_latest_per_key
from holdshort.sources.keyed_table import KeyedTable
from holdshort.sources.outputs import OutputFolder
from holdshort.sources.schemas import CHANGE_FIELDS, TABLES

# The latest change wins. Nulls sort first, so any change supersedes an uncorrected flight.
CHANGE_ORDER = ("changed_at", "change_id")


def open_flight_versions(folder: OutputFolder) -> KeyedTable:
    """Open the table that stores each flight's latest raw record and its change metadata."""
    return KeyedTable(folder / "flights", TABLES["flight_corrections"], ["row_id"])


def to_initial_versions(raw_df: DataFrame) -> DataFrame:
    """Initialize raw flights with null change metadata and `withdrawn` set to false."""
    null_change_cols = {
        name: F.lit(None).cast(CHANGE_FIELDS[name]) for name in CHANGE_ORDER
    }
    return raw_df.withColumns({**null_change_cols, "withdrawn": F.lit(False)})


def effective_changes(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each flight's latest change in `log`, unless `stored` has the same or a newer one."""
    stored_versions = stored.select("row_id", F.struct(*CHANGE_ORDER).alias("_known"))
    latest_changes = get_latest_per_key(log, ["row_id"], CHANGE_ORDER)
    return (
        latest_changes.join(
            stored_versions.filter("_known.change_id IS NOT NULL"), "row_id", "left"
        )
        .filter(F.col("_known").isNull() | (F.struct(*CHANGE_ORDER) > F.col("_known")))
        .drop("_known")
        .na.fill({"withdrawn": False})
    )


def apply_corrections(table: KeyedTable, log: DataFrame) -> None:
    """Idempotently apply the log's updates, inserts and soft deletes."""
    table.upsert(effective_changes(log, table.read(near=log)))


def read_current_flights(table: KeyedTable) -> DataFrame:
    """Read the flights that have not been withdrawn, using the raw table's schema."""
    return table.read().filter(~F.col("withdrawn")).select(*TABLES["flights"])
