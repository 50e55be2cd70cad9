"""Unpivot columns into rows, deduplicate by key and select the latest rows per key."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stack_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    dtype: str,
    id_cols: Sequence[str] = (),
    names: tuple[str, str] = ("feature", "value"),
) -> DataFrame:
    """Unpivot to one row per input row and column, so one aggregation can cover all columns.

    Each row has `id_cols`, the column's name and its value cast to `dtype`. If `columns` is a
    mapping, its keys are used in place of the column names.
    """
    if not columns:
        null_cols = [F.lit(None).cast(col_type) for col_type in ("string", dtype)]
        return df.select(*id_cols, *null_cols).toDF(*id_cols, *names).limit(0)
    labelled = (
        columns.items() if isinstance(columns, Mapping) else zip(columns, columns)
    )
    stack_args = ", ".join(
        f"'{label}', CAST(`{column}` AS {dtype})" for label, column in labelled
    )
    return df.select(
        *id_cols, F.expr(f"stack({len(columns)}, {stack_args})").alias(*names)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key` in a stream where rows with the same key are exact duplicates.

    On a stream, `dropDuplicates` shuffles every duplicate. Each Arrow batch is therefore
    deduplicated first, so that a heavily repeated record does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`, with nulls first.

    Using an aggregate lets Spark reduce a hot key map-side, before the shuffle.
    """
    latest = F.max_by(F.struct(*df.columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select("_latest.*")


def collect_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Collect each key's last `limit` rows by `order_by` into struct array `latest`, oldest first.

    Spark also applies the `row_number` limit in each task before the shuffle, so a hot key
    shuffles at most `limit` rows per task.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    row_struct = F.struct(*order_by, *df.drop(*keys, *order_by).columns)
    return (
        df.withColumn("_age", F.row_number().over(recency_window))
        .filter(F.col("_age") <= limit)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(row_struct)).alias("latest"))
    )
