"""Read input tables and validate them against their declared schemas."""

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdshort.sources.schemas import TABLES, Columns, to_ddl

CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def enforce_schema(df: DataFrame, columns: Columns, source: str = "input") -> DataFrame:
    """Select the declared columns, or raise `SchemaMismatchError` listing every mismatch.

    Writers differ on whether timestamps include a time zone, so both types are accepted and cast
    to the declared type.
    """
    actual_types = {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')} (expected {dtype})"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype.removesuffix("_ntz")
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source}: {'; '.join(mismatches)}")
    columns_to_cast = {name for name, dtype in df.dtypes if dtype != columns.get(name)}
    return df.select(
        *(
            df[name].cast(columns[name]) if name in columns_to_cast else name
            for name in columns
        )
    )


def open_source(spark: SparkSession, source: str) -> DataFrame:
    """Read all columns from a Parquet path, or from a catalog table if `source` is not a path."""
    is_path = "/" in source or source.endswith(".parquet")
    return spark.read.parquet(source) if is_path else spark.read.table(source)


def read_source(spark: SparkSession, source: str, columns: Columns) -> DataFrame:
    """Read a Parquet path or catalog table and enforce the declared schema."""
    return enforce_schema(open_source(spark, source), columns, source)


def resolve_table_source(data_dir: str, name: str) -> str:
    """Return the table location, `<data_dir>/<name>.parquet`, which may be a file or a directory.

    If `data_dir` is `catalog:<database>`, return the qualified table name instead.
    """
    if _in_catalog(data_dir):
        return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `TABLES`."""
    return read_source(spark, resolve_table_source(data_dir, name), TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a table declared in `TABLES`, processing files as they arrive, oldest first."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    columns = read_table(spark, data_dir, name).columns
    if _in_catalog(data_dir):
        return reader.table(resolve_table_source(data_dir, name)).select(*columns)
    # Spark's file source requires a directory or glob. Use a glob so a single file also matches.
    return reader.schema(to_ddl(TABLES[name])).parquet(
        resolve_table_source(data_dir, f"{{{name}}}")
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a local relation (embedded in the plan) for a small result, e.g. one row per model."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _in_catalog(data_dir: str) -> bool:
    return str(data_dir).startswith(CATALOG_PREFIX)
