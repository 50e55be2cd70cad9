"""Helpers to build small tables and to compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from holdshort.definitions import build_definition_sql
from holdshort.sources import folders, outputs
from holdshort.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_flight(row_id: int, month: int = 1, day: int = 10, **overrides) -> dict:
    """Build a valid raw flight record with optional field overrides."""
    return {
        "row_id": row_id,
        "month_of_year": f"c-{month}",
        "day_of_month": f"c-{day}",
        "day_of_week": "c-1",
        "dep_time": 900,
        "unique_carrier": "C1",
        "origin": "X",
        "dest": "Y",
        "distance": 700,
        "dep_delayed_15min": False,
    } | overrides


def write_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Append rows to a table as a new Parquet file and return the data directory."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a temp file and rename atomically so a running stream never reads a partial file.
    temp_path = table_dir / ".unfinished"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(part_path)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition on `data_dir` in DuckDB, treating missing tables as empty."""
    with duckdb.connect() as conn:
        for table_name, columns in TABLES.items():
            path = Path(data_dir, f"{table_name}.parquet")
            schema = pa.schema(
                {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
            )
            conn.register(
                table_name,
                pq.read_table(path) if path.exists() else schema.empty_table(),
            )
        return conn.sql(build_definition_sql(name)).to_arrow_table()


@contextmanager
def stop_at_next_publish(completed: bool) -> Iterator[None]:
    """Inject a failure when the next version is published and assert that the block raises.

    The failure occurs just after the marker is written if `completed`, otherwise just before.
    """

    def inject_failure(*args):
        if completed:
            folders.create_marker(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(outputs, "create_marker", inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def compute_roc_auc(scored_df: DataFrame) -> float:
    pdf = scored_df.select("target", "score").toPandas()
    is_delayed = pdf.target == 1
    return (pdf.score.rank()[is_delayed].mean() - (is_delayed.sum() + 1) / 2) / (
        ~is_delayed
    ).sum()


def collect_column(df: DataFrame, column: str, order_by: str = "row_id") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-12 float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            diffs = {
                n: (actual_row[n], expected_row[n])
                for n in actual_row
                if not _is_close(actual_row[n], expected_row[n])
            }
            assert not diffs, f"(got, wanted) = {diffs} in {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
