"""Count labels per distinct value of multiple columns, and range-partition the counts by value.

Counts are shuffled as packed arrays. With one row per value, a high-cardinality column would
shuffle about as many rows as the whole table has.
"""

import sys
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from holdshort.sources.folders import materialize

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_VALUES = 2_000_000
# Spark reads thousands of rows per batch, so each packed row must stay small.
ROW_VALUES = 1_000
_BATCHES_PER_COUNT = 25
_PACKED_SCHEMA = "column int, scores binary, counts binary"


def counts_by_range(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group packed label counts by column index (`column`) and ascending value range (`part`).

    Each group holds about `RANGE_VALUES` values and can be decoded with `unpack_value_counts`.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _BATCHES_PER_COUNT)):
            labels, *value_arrays = pa.Table.from_batches(buffered_batches).columns
            class_masks = [labels.to_numpy() == label for label in (0, 1)]
            for col_idx, values in enumerate(value_arrays):
                scores, counts = _count(
                    values.cast(pa.float64(), safe=False).to_numpy(), class_masks
                )
                offsets = range(0, len(scores), ROW_VALUES)
                chunks = [
                    (scores[i : i + ROW_VALUES], counts[i : i + ROW_VALUES])
                    for i in offsets
                ]
                scores_hash = zlib.crc32(scores)
                samples = [
                    chunk_scores[scores_hash % len(chunk_scores)]
                    for chunk_scores, _ in chunks
                ]
                yield pa.record_batch(
                    _pack_value_counts([col_idx] * len(chunks), chunks)
                    | {"mark": samples}
                )

    def split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for column, *packed in zip(*batch.columns, strict=True):
                col_idx, (scores, counts) = column.as_py(), _decode_arrays(*packed)
                first_range, last_range = boundaries[col_idx].searchsorted(
                    scores[[0, -1]], "right"
                )
                offsets = [
                    0,
                    *scores.searchsorted(boundaries[col_idx][first_range:last_range]),
                    len(scores),
                ]
                for range_id, (start, end) in enumerate(pairwise(offsets), first_range):
                    if start < end:
                        records.append(
                            (col_idx, range_id, (scores[start:end], counts[start:end]))
                        )
            col_indices, range_ids, chunks = zip(*records, strict=True)
            yield pa.record_batch(
                _pack_value_counts(col_indices, chunks) | {"part": np.int32(range_ids)}
            )

    counts_df = df.select("target", *columns).mapInArrow(
        count_values, f"{_PACKED_SCHEMA}, mark double"
    )
    counts_df = materialize(counts_df, "value-counts")
    boundaries = _compute_range_boundaries(counts_df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    chunks_df = counts_df.drop("mark").mapInArrow(
        split_by_range, f"{_PACKED_SCHEMA}, part int"
    )
    num_partitions = max(parallelism, sum(map(len, boundaries.values())))
    return chunks_df.repartition(num_partitions, "column", "part").groupBy(
        "column", "part"
    )


def unpack_value_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a range's distinct values, ascending, and their negative and positive label counts."""
    chunks = map(_decode_arrays, group["scores"], group["counts"])
    scores, counts = map(np.concatenate, zip(*chunks, strict=True))
    scores, inverse_indices = np.unique(scores, return_inverse=True)
    return scores, *(
        np.bincount(inverse_indices, class_counts) for class_counts in counts.T
    )


def _count(
    values: np.ndarray, class_masks: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.unique(values)
    cumulative_counts = [
        np.searchsorted(np.sort(values[mask]), scores, "right") for mask in class_masks
    ]
    counts = np.diff(cumulative_counts, prepend=0).T
    return scores, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _pack_value_counts(
    numbers: Sequence[int], chunks: Sequence[tuple[np.ndarray, np.ndarray]]
) -> dict:
    scores, counts = (
        [array.tobytes() for array in arrays] for arrays in zip(*chunks, strict=True)
    )
    return {"column": np.int32(numbers), "scores": scores, "counts": counts}


def _decode_arrays(
    scores: pa.BinaryScalar, counts: pa.BinaryScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed row. Counts use the smallest dtype that fits, inferred from byte length."""
    values = np.frombuffer(scores.as_py())
    count_bytes = counts.as_py()
    return values, np.frombuffer(
        count_bytes, f"u{len(count_bytes) // len(values) // 2}"
    ).reshape(-1, 2)


def _compute_range_boundaries(counts_df: DataFrame) -> dict[int, np.ndarray]:
    """Estimate each column's range boundaries from one sampled value (`mark`) per packed row.

    The boundaries affect only partition balance, not the totals.
    """
    by_column = counts_df.groupBy("column")
    range_counts = dict(
        by_column.agg(F.ceil(F.count("*") * ROW_VALUES / RANGE_VALUES)).collect()
    )
    num_quantiles = 4 * max(range_counts.values(), default=1)
    percentiles_sql = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles))
    quantiles_df = by_column.agg(
        F.expr(
            f"percentile_approx(mark, array({percentiles_sql}), {10 * num_quantiles})"
        )
    )
    return {
        col_idx: np.take(
            quantiles,
            np.arange(1, range_counts[col_idx])
            * num_quantiles
            // range_counts[col_idx],
        )
        for col_idx, quantiles in quantiles_df.collect()
    }
