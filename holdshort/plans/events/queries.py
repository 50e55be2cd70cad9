"""Jobs for the `events` table: high-cardinality keys, continuous values, nulls and duplicates."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.interactions import share_of_others
from holdshort.functions.parsing import finite_or_null
from holdshort.operators import statistics as S
from holdshort.operators.lookups import Lookup, aggregate_by_key
from holdshort.operators.scan import add_statistics
from holdshort.sources.folders import materialize
from holdshort.sources.readers import read_table


def event_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, moving averages and lag of the user's prior values for each event.

    Each user's events are ordered by timestamp, id and value, with nulls last. Events with a null
    user get no features.
    """
    null_flags = {"no_ts": F.col("ts").isNull(), "no_value": F.col("value").isNull()}
    events = (
        _read_events(spark, data_dir)
        .withColumn("value", finite_or_null(F.col("value")))
        .withColumns(null_flags)
    )
    partition_keys = ["user_id"]
    return add_statistics(
        events,
        order=["no_ts", "ts", "event_id", "no_value", "value", "copy"],
        statistics={
            "prior_count": S.prior_count("value", partition_keys),
            "prior_mean": S.prior_mean("value", partition_keys),
            "rolling_mean_7": S.rolling_mean("value", partition_keys, places=7),
            "lag_1": S.lagged("value", partition_keys),
            "exponential_mean": S.exponential_mean("value", partition_keys, span=7),
        },
        keep=["event_id", "user_id", "ts", "value"],
    )


def event_peer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and per-user peer features among events of the same type and day.

    Events with a null type or timestamp get no features.
    """
    events = _read_events(spark, data_dir).withColumns(
        {"day": F.to_date("ts"), "hour": F.hour("ts")}
    )
    group_keys = ["event_type", "day"]
    base_counts = aggregate_by_key(
        events, [*group_keys, "hour", "user_id"], rows=F.count("*")
    ).table
    hourly_counts = aggregate_by_key(
        base_counts, [*group_keys, "hour"], hour_rows=F.sum("rows")
    )
    user_counts = aggregate_by_key(
        base_counts, [*group_keys, "user_id"], user_rows=F.sum("rows")
    )
    group_stats = aggregate_by_key(
        base_counts,
        group_keys,
        group_rows=F.sum("rows"),
        distinct_users=F.count_distinct("user_id"),
        first_hour=F.min("hour"),
        last_hour=F.max("hour"),
    )
    return Lookup.join_all(
        events, [group_stats, hourly_counts, user_counts], "copy"
    ).select(
        "event_id",
        "user_id",
        "event_type",
        "ts",
        (F.col("hour_rows") - 1).alias("same_hour_peers"),
        "distinct_users",
        share_of_others(F.col("user_rows"), F.col("group_rows")).alias("user_share"),
        (F.col("hour") == F.col("first_hour")).alias("is_first_hour"),
        (F.col("hour") == F.col("last_hour")).alias("is_last_hour"),
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events and add `copy`, a deterministic salt to spread duplicates across partitions.

    The salt hashes the Parquet file path and row index. Other sources, such as views, are
    materialized first.
    """
    events = read_table(spark, data_dir, "events")
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return events.withColumn("copy", salt)
    except AnalysisException:
        return materialize(events, "events").withColumn("copy", salt)
