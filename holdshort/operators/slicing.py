"""Range-partition a table into contiguous, evenly sized slices, regardless of key skew.

A window partitioned by a key sends all of that key's rows to one task. Partitioning by sort order
instead balances the work across tasks, even if one key, day or minute accounts for most of the
table. The range boundaries are sampled once and embedded in the plan as literals, so every query
branch and task retry assigns a row to the same slice. `repartitionByRange` resamples for each
branch and cannot guarantee this.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# A range is one shuffle partition. A slice is the part of a range that is held in memory at once.
RANGE = "_range"
SLICE = "_slice"

SLICE_ROWS = 500_000
MIN_RANGE_ROWS = 1_000
# A larger `spark.sql.shuffle.partitions` raises this limit.
MAX_RANGES = 8_192
SAMPLE_ROWS_PER_RANGE = 512
MAX_SAMPLE_ROWS = 1_000_000

FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Sample:
    """A bounded random sample of a table, with the table's row count and target range count."""

    rows: DataFrame
    table_rows: int
    ranges: int

    @classmethod
    def draw(cls, df: DataFrame, fan_out: int = 1, fineness: int = 1) -> "Sample":
        """Count `df` and sample about `SAMPLE_ROWS_PER_RANGE` rows per range.

        `fan_out` is the number of rows each input row expands to before partitioning.
        `fineness` is a multiplier on the default number of ranges.
        """
        spark = df.sparkSession
        table_rows = df.count() * fan_out
        parallelism = spark.sparkContext.defaultParallelism
        base_ranges = parallelism * math.ceil(table_rows / SLICE_ROWS / parallelism)
        max_ranges = max(
            MAX_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        num_ranges = max(
            1, min(base_ranges * fineness, table_rows // MIN_RANGE_ROWS, max_ranges)
        )
        sample_size = min(num_ranges * SAMPLE_ROWS_PER_RANGE, MAX_SAMPLE_ROWS)
        return cls(
            df.sample(sample_size / max(table_rows, sample_size), seed=0),
            table_rows,
            num_ranges,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sample":
        """Return a new sample with the row-wise transformation `func` applied to its rows."""
        return Sample(func(self.rows), self.table_rows, self.ranges)


@dataclass(frozen=True)
class Slicer:
    """Range partitioner over the `order` columns (ascending, nulls first, NaN not allowed).

    Sample quality affects only partition balance, not correctness. Rows that tie on every sort
    column are assigned to the same range, so end `order` with a unique ID.
    """

    order: tuple[str, ...]
    cuts: tuple[str, ...]
    range_fits_in_slice: bool

    @classmethod
    def fit(cls, sample: Sample, order: Sequence[str]) -> "Slicer":
        """Select evenly spaced rows of the sorted sample as JSON-encoded range boundaries.

        If the first sort column alone gives balanced ranges, the rest are dropped from `order`.
        """
        quantiles = []
        if sample.ranges > 1:
            quantiles = _compute_range_boundaries(sample.rows, order, 2 * sample.ranges)
        boundaries = tuple(dict.fromkeys(quantiles[1::2]))
        fits_in_slice = sample.table_rows <= (len(boundaries) + 1) * SLICE_ROWS
        if (max_repeats := max(Counter(quantiles).values(), default=0)) > 1:
            # Tied rows share one range, which may be much larger than average.
            fits_in_slice &= (
                sample.table_rows * (max_repeats + 3) <= 2 * sample.ranges * SLICE_ROWS
            )
        # A value repeats among the quantiles only if it fills at least half a range.
        first_col_values = {
            json.loads(quantile).get(order[0]) for quantile in quantiles
        }
        use_first_col_only = fits_in_slice and len(first_col_values) == len(quantiles)
        return cls(
            tuple(order[:1] if use_first_col_only else order), boundaries, fits_in_slice
        )

    def keeps_together(self, column: str) -> bool:
        """Return whether rows with the same `column` value are guaranteed to share a slice."""
        return self.range_fits_in_slice and self.order == (column,)

    def label_ranges(self, df: DataFrame) -> DataFrame:
        """Add `RANGE`, the number of boundaries less than or equal to the row's sort key.

        This runs as a binary search in generated code. Each step computes one bit of the range ID
        and embeds only the boundaries that it may need to compare against.
        """
        key_schema = df.select(*self.order).schema.toNullable()
        search_df = df.withColumns(
            {"_point": F.struct(*self.order).cast(key_schema), "_bits": F.lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            boundaries_json = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            boundaries = F.from_json(
                F.lit(f"[{boundaries_json}]"),
                ArrayType(key_schema),
                FULL_PRECISION_OPTIONS,
            )
            next_bit = F.when(
                F.get(boundaries, "_bits") <= search_df["_point"], 1
            ).otherwise(0)
            search_df = search_df.withColumn("_bits", 2 * search_df["_bits"] + next_bit)
        # The optimizer traces join keys back through projections, which would double the
        # expression size at every step. The `explode` generator acts as an optimization barrier.
        return search_df.select(*df.columns, F.explode(F.array("_bits")).alias(RANGE))

    def distribute(self, df: DataFrame) -> DataFrame:
        """Put each `RANGE` in its own partition, so results cogroup without another shuffle."""
        return df.repartitionById(len(self.cuts) + 1, RANGE)

    def cut(self, df: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
        """Shuffle the rows into their ranges and add `RANGE` and `SLICE`.

        Ranges can exceed `SLICE_ROWS` once the range count reaches its limit. They are then split
        into slices by row number, so slice size stays bounded regardless of table size.
        """
        partitioned_df = self.distribute(self.label_ranges(df))
        if self.range_fits_in_slice:
            return partitioned_df.withColumn(SLICE, F.lit(0))
        row_number = F.row_number().over(
            Window.partitionBy(RANGE).orderBy(*self.order, *tie_breakers)
        )
        return partitioned_df.withColumn(
            SLICE, ((row_number - 1) / SLICE_ROWS).cast("int")
        )


def _compute_range_boundaries(
    sample: DataFrame, order: Sequence[str], num_ranges: int
) -> list[str]:
    """Return JSON boundaries that split the sorted sample evenly, or `[]` if it is empty."""
    sorted_keys_df = sample.agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("points")
    )
    boundaries = F.expr(
        f"transform(sequence(1L, {num_ranges - 1}), n -> get(points, int(n * size(points) div {num_ranges})))"
    )
    boundaries_json = F.transform(
        F.array_compact(boundaries), lambda key: F.to_json(key, FULL_PRECISION_OPTIONS)
    )
    return sorted_keys_df.select(boundaries_json).collect()[0][0]
