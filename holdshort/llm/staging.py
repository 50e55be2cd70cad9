"""Intermediate tables on shared storage, and joins against them that spread hot keys."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.session import temporary_defaults
from holdshort.sources.folders import materialize, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A key is hot once it holds more than this many rows, and a quarter of an even shuffle partition.
MIN_HOT_KEY_ROWS = 128


def transient_shuffles(spark: SparkSession) -> AbstractContextManager:
    """Have each action in the block free its shuffle files as soon as it ends."""
    return temporary_defaults(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below `spark.checkpoint.dir` and read it back.

    Later steps recover from it if an executor is lost, so the shuffles behind it can go.
    """
    with transient_shuffles(df.sparkSession):
        return materialize(df, purpose)


def staged(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function stage its result, and then remove the tables that it staged on the way."""

    @wraps(build)
    def run(*arguments, **options) -> DataFrame:
        outside = copy_context()
        with scratch_scope():
            return outside.run(
                stage, build(*arguments, **options), build.__name__.strip("_")
            )

    return run


def total(df: DataFrame, value: Column | str) -> int:
    return df.agg(F.sum(value)).collect()[0][0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """`name`, changed if necessary so that no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    n_rows: str,
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a staged `table` with one row per key, whose column `n_rows` counts them.

    The rows of a hot key are dealt over several tasks by a hash of `spread_by`. Only the hashes of
    the hot keys are collected, and there are at most four of them per shuffle partition. If `table`
    may lack a hot key, give the `counts` of all keys; `n_rows` is then read from those.
    """
    counts = table if counts is None else counts
    all_rows, most_rows = counts.agg(F.sum(n_rows), F.max(n_rows)).collect()[0]
    limit = max(
        MIN_HOT_KEY_ROWS, (all_rows or 0) // (4 * get_shuffle_partitions(table))
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    n_salts = F.lit(1)
    if (most_rows or 0) > limit:
        hot = (
            counts.filter(F.col(n_rows) > limit).selectExpr(key_hash, n_rows).collect()
        )
        by_power = defaultdict(list)
        for value, count in hot:
            by_power[(count // limit).bit_length()].append(str(value))
        for power, values in by_power.items():
            listed = F.expr(f"{key_hash} IN ({', '.join(values)})")
            n_salts = F.when(listed, 2**power).otherwise(n_salts)

    salt = unique_column_name(rows, "salt")
    dealt = rows.withColumn(salt, F.pmod(F.hash(*spread_by), n_salts))
    copies = table.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return dealt.join(copies, [*keys, salt], how).drop(salt)
