"""Vectorized operations that each task applies to its own slice. See `holdshort.operators.scan`.

A run is the rows of one key within one slice, in time order. Missing values are NaN here.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Series:
    """The values of one column, tracked separately for each combination of `keys`.

    A row counts as one observation if it has a value, or if there is no value column. With a
    `weight` column it represents that many observations, and its value is their sum. `decay`
    enables an exponential moving average, and `member` tracks that column's distinct values.
    """

    keys: tuple[str, ...]
    value: str | None = None
    weight: str | None = None
    decay: float | None = None
    member: str | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *filter(None, [self.value, self.weight, self.member])]


class Slice:
    """One slice's rows, with the sort order and key encodings cached for reuse across series."""

    def __init__(self, table: pa.Table, order: list[str]):
        self.table, self.order = table, order
        self._codes: dict[str, np.ndarray] = {}

    @cached_property
    def timeline(self) -> np.ndarray:
        """The row indices in time order."""
        sort_keys = [(column, "ascending") for column in self.order]
        sort_table = self.table.select(self.order).combine_chunks()
        return pc.sort_indices(
            sort_table, sort_keys, null_placement="at_start"
        ).to_numpy()

    def codes(self, column: str) -> np.ndarray:
        """Encode each row as its rank among the column's distinct values, or -1 for null."""
        if column not in self._codes:
            distinct = pc.unique(self.table[column]).drop_null().sort()
            self._codes[column] = (
                pc.index_in(self.table[column], distinct).fill_null(-1).to_numpy()
            )
        return self._codes[column]

    def numbers(self, column: str) -> np.ndarray:
        values = self.table[column].cast(pa.float64(), safe=False).to_numpy()
        return np.where(np.isfinite(values), values, np.nan)

    def group(self, keys: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices sorted by key and time, and each key's start; null keys are dropped."""
        indices = self.timeline
        for column in keys:
            indices = indices[self.codes(column)[indices] >= 0]
        group_ids = np.zeros(len(indices), np.int64)
        for column in keys:
            group_ids = (
                group_ids * (self.codes(column).max(initial=0) + 1)
                + self.codes(column)[indices]
            )
            if group_ids.max(initial=0) >= 2**31:
                group_ids = np.unique(group_ids, return_inverse=True)[1]
        packed = np.sort(group_ids << 32 | np.arange(len(indices)))
        return indices[packed & 0xFFFFFFFF], np.flatnonzero(
            np.diff(packed >> 32, prepend=-1)
        )


class Runs:
    """A series within a slice. Arrays have one entry per row, in run order, unless noted."""

    def __init__(self, data_slice: Slice, series: Series):
        self.piece, self.series = data_slice, series
        self.rows, self.starts = data_slice.group(series.keys)
        self.sizes = np.diff(self.starts, append=len(self.rows))
        self.ends = self.starts + self.sizes - 1
        self.run = np.repeat(np.arange(len(self.starts)), self.sizes)
        self.values = self._column(series.value, np.ones(len(self.rows)))
        self.present = ~np.isnan(self.values)
        self.amounts = np.where(self.present, self.values, 0.0)
        self.weights = np.nan_to_num(
            self._column(series.weight, self.present.astype(float))
        )

    def _column(self, name: str | None, default: np.ndarray) -> np.ndarray:
        return self.piece.numbers(name)[self.rows] if name else default

    @cached_property
    def place(self) -> np.ndarray:
        """Each row's zero-based position within its run."""
        return np.arange(len(self.rows)) - self.starts[self.run]

    def per_run(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each run to a single value."""
        return ufunc.reduceat(values, self.starts)

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """Return the cumulative sum within each run, excluding the current row."""
        if np.abs(values).sum() < 2**53 and (values == np.rint(values)).all():
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[self.starts][self.run]
        # A cumulative sum over the whole slice would lose precision in each run's own sum.
        return self.previous(self._recurrence(np.ones(len(values)), values, 0.0), 0.0)

    def previous(self, values: np.ndarray, initial: np.ndarray | float) -> np.ndarray:
        """Lag `values` by one row; each run's first row gets that run's `initial` value."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = initial
        return shifted

    def levels(self, initial: np.ndarray | float) -> np.ndarray:
        """Return the exponential moving average after each row, seeding each run with `initial`."""
        decay = self.series.decay
        coeffs = np.where(self.present, decay, 1.0)
        return self._recurrence(coeffs, (1 - decay) * self.amounts, initial)

    def _recurrence(self, coeffs: np.ndarray, terms: np.ndarray, initial) -> np.ndarray:
        """Solve x[i] = coeffs[i] * x[i - 1] + terms[i] per run, doubling the stride each pass."""
        coeffs, result = coeffs.copy(), terms.copy()
        result[self.starts] += coeffs[self.starts] * initial
        coeffs[self.starts] = 0.0
        stride = 1
        while coeffs.any():
            result[stride:] += coeffs[stride:] * result[:-stride]
            coeffs[stride:] = coeffs[stride:] * coeffs[:-stride]
            stride *= 2
        return result

    def first_values(self) -> np.ndarray:
        """Return the first non-missing value of each run."""
        num_rows = len(self.rows)
        first_idx = self.per_run(
            np.minimum, np.where(self.present, np.arange(num_rows), num_rows)
        )
        return np.append(self.values, np.nan)[first_idx]

    def tails(self, depth: int) -> pa.ListArray:
        """Return the last `depth` values of each run, newest first."""
        lags = np.arange(depth)
        in_run = lags < self.sizes[:, None]
        offsets = np.append(0, in_run.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(
            offsets, self.values[(self.ends[:, None] - lags)[in_run]]
        )

    def distinct_members(self) -> np.ndarray:
        """Count the distinct non-null values of the member column in each run."""
        members = self.piece.codes(self.series.member)[self.rows]
        pairs = np.sort((self.run << 32 | members)[members >= 0])
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=len(self.starts)
        )

    def at_edges(self, leading_col: str) -> np.ndarray:
        """Return the indices of the runs with the slice's minimum or maximum `leading_col`."""
        codes = self.piece.codes(leading_col)
        return np.flatnonzero(
            np.isin(codes[self.rows[self.starts]], [0, codes.max(initial=0)])
        )


class CarryState:
    """State carried over from other slices, with one table row per run index in `shared`."""

    def __init__(
        self,
        runs: Runs,
        table: pa.Table | None = None,
        shared: np.ndarray | None = None,
    ):
        self.runs = runs
        self.table = table
        self.shared = shared

    def per_run(self, field: str, default: np.ndarray | float) -> np.ndarray:
        """Return a state field for each run, using `default` for runs with no carried value."""
        values = np.full(len(self.runs.starts), np.nan)
        if self.table is not None:
            values[self.shared] = self.table[field].to_numpy()
        return np.where(np.isnan(values), default, values)

    def per_row(self, field: str, default: np.ndarray | float) -> np.ndarray:
        return self.per_run(field, default)[self.runs.run]

    @cached_property
    def _tails(self) -> np.ndarray:
        """The values preceding each run, newest first, padded with at least one NaN."""
        if self.table is None:
            return np.full((len(self.runs.starts), 1), np.nan)
        tails = self.table["_tail"].combine_chunks()
        lengths = pc.list_value_length(tails).fill_null(0).to_numpy()
        row_idx, tail_idx = np.nonzero(
            np.arange(lengths.max(initial=0)) < lengths[:, None]
        )
        padded = np.full((len(self.runs.starts), lengths.max(initial=0) + 1), np.nan)
        padded[self.shared[row_idx], tail_idx] = tails.flatten().to_numpy()
        return padded

    def lag(self, offset: int) -> np.ndarray:
        """Return the value `offset` rows earlier, using state from earlier slices where needed."""
        runs = self.runs
        lagged = np.roll(runs.values, offset)
        head_idx = np.flatnonzero(runs.place < offset)
        tail_idx = np.minimum(
            offset - 1 - runs.place[head_idx], self._tails.shape[1] - 1
        )
        lagged[head_idx] = self._tails[runs.run[head_idx], tail_idx]
        return lagged
