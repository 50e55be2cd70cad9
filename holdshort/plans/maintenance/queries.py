"""Table maintenance jobs. Rerun a job with the same `output` to resume it or update its table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.features.sizes import explode_by_entity
from holdshort.plans.maintenance import corrections
from holdshort.plans.maintenance.route_history import RouteHistory
from holdshort.plans.maintenance.traffic_history import TrafficHistory
from holdshort.sources.outputs import open_output_folder
from holdshort.sources.readers import read_table


def merge_flight_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the correction log into a stored copy of the flights and return the current flights."""
    table = corrections.open_flight_versions(
        open_output_folder(spark, output, "merge_flight_corrections")
    )
    if not table.exists():
        table.upsert(
            corrections.to_initial_versions(read_table(spark, data_dir, "flights"))
        )
    corrections.apply_corrections(
        table, read_table(spark, data_dir, "flight_corrections")
    )
    return corrections.read_current_flights(table)


def append_feed_to_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new flights to the history table, recomputing rows affected by late-arriving data."""
    history = TrafficHistory(
        open_output_folder(spark, output, "append_feed_to_history")
    )
    history.build(read_table(spark, data_dir, "flights"))
    history.append(read_table(spark, data_dir, "flight_feed"))
    return history.read()


def refresh_route_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh stored route features from the correction log."""
    history = RouteHistory(open_output_folder(spark, output, "refresh_route_features"))
    history.build(read_table(spark, data_dir, "flights"))
    history.refresh(read_table(spark, data_dir, "flight_corrections"))
    return history.read()


def daily_history_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily and running totals per carrier and airport for point-in-time lookups.

    The window runs over daily aggregates, so each entity partition has at most 366 rows.
    """
    flights = Flights.read(spark, data_dir).clean()
    cumulative_window = Window.partitionBy("entity_kind", "code").orderBy(
        "continuous_date"
    )
    snapshots = (
        explode_by_entity(flights, keep=["continuous_date", "target"])
        .groupBy("entity_kind", "code", "continuous_date")
        .agg(F.count("*").alias("day_flights"), F.sum("target").alias("day_delayed"))
        .withColumn("total_flights", F.sum("day_flights").over(cumulative_window))
        .withColumn("total_delayed", F.sum("day_delayed").over(cumulative_window))
        .withColumn("delay_rate", F.col("total_delayed") / F.col("total_flights"))
    )
    folder = open_output_folder(spark, output, "daily_history_snapshots")
    return folder.publish_table("snapshots", snapshots)
