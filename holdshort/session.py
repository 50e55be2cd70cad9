"""Default Spark configuration for the jobs. User-provided values are never overridden."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile larger methods, making 70-column rows several times slower.
_METHOD_SIZE_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
DEFAULTS = {
    **_METHOD_SIZE_CONF,
    # Any lower value makes Spark check the batch size after every row. The row limit still applies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULTS
) -> list[str]:
    """Apply defaults to unset config keys and return those keys. They only affect performance."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults as in `apply_defaults`, then unset them when the context exits."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def add_codegen_boundary(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitions.

    Unlike `limit_codegen_method_size`, this works regardless of session config. Coalescing to the
    maximum partition count merges nothing, but Spark does not fuse generated code across it.
    """
    return df.coalesce(2**31 - 1)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit generated methods to a JIT-compilable size for queries run within the context."""
    return temporary_defaults(spark, _METHOD_SIZE_CONF)


def final_write_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply `DEFAULTS` and enable shuffle file cleanup for wide writes within the context."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return temporary_defaults(spark, DEFAULTS | cleanup_conf)
