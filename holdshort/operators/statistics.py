"""Per-key statistics for use with `holdshort.operators.scan.add_statistics`.

History statistics use only a key's strictly preceding rows, which prevents target leakage.
Group statistics use all of the key's rows. Null, NaN and infinite values are treated as missing,
and the mean of no values is null. Rows with a null key belong to no group and get a null result.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from holdshort.operators.runs import CarryState, Runs, Series


@dataclass(frozen=True)
class Statistic:
    """Definition of a column computed from a series' runs and the carry state from other slices.

    `depth` is the number of most recent values per key that the carry state must include.
    """

    series: Series
    dtype: str
    compute: Callable[[Runs, CarryState], np.ndarray]
    depth: int = 0

    def weighted(self, weight: str) -> "Statistic":
        """Count each row as `weight` observations, so historical rows can be pre-aggregated.

        This applies to `prior_count`, `prior_mean` and `group_count`.
        """
        return replace(self, series=replace(self.series, weight=weight))


def prior_count(value: str, by: Sequence[str]) -> Statistic:
    """Count the preceding rows with a non-missing value."""
    return Statistic(Series(tuple(by), value), "bigint", _count_before)


def prior_sum(value: str, by: Sequence[str], dtype: str = "double") -> Statistic:
    """Compute the sum of all preceding values, or 0 if there are none."""
    return Statistic(Series(tuple(by), value), dtype, _total_before)


def prior_mean(value: str, by: Sequence[str]) -> Statistic:
    """Compute the mean of all preceding values."""

    def compute(runs: Runs, carry: CarryState) -> np.ndarray:
        return _safe_divide(_total_before(runs, carry), _count_before(runs, carry))

    return Statistic(Series(tuple(by), value), "double", compute)


def lagged(value: str, by: Sequence[str], places: int = 1) -> Statistic:
    """Get the value exactly `places` rows before the current row."""
    _require_positive(places)
    return Statistic(
        Series(tuple(by), value), "double", lambda _, carry: carry.lag(places), places
    )


def rolling_mean(value: str, by: Sequence[str], places: int) -> Statistic:
    """Compute the mean over a window of up to `places` preceding rows."""
    _require_positive(places)

    def compute(_: Runs, carry: CarryState) -> np.ndarray:
        return _mean(map(carry.lag, range(1, places + 1)))

    return Statistic(Series(tuple(by), value), "double", compute, places)


def trend(value: str, by: Sequence[str], places: int) -> Statistic:
    """Compute the mean of the last `places` differences between consecutive preceding rows."""
    _require_positive(places)

    def compute(_: Runs, carry: CarryState) -> np.ndarray:
        lags = map(carry.lag, range(1, places + 2))
        return _mean(newer - older for newer, older in pairwise(lags))

    return Statistic(Series(tuple(by), value), "double", compute, places + 1)


def exponential_mean(value: str, by: Sequence[str], span: float) -> Statistic:
    """Compute the exponentially weighted moving average (EWMA) of the preceding values.

    The average is initialized to the first value and uses a smoothing factor of 2 / (span + 1).
    """
    if span <= 1:
        raise ValueError(f"span must be above 1, not {span}")

    def compute(runs: Runs, carry: CarryState) -> np.ndarray:
        initial_ewma = carry.per_run("_level", np.nan_to_num(runs.first_values()))
        prior_ewma = runs.previous(runs.levels(initial_ewma), initial_ewma)
        return np.where(_count_before(runs, carry) > 0, prior_ewma, np.nan)

    return Statistic(
        Series(tuple(by), value, decay=1 - 2 / (span + 1)), "double", compute
    )


def group_count(by: Sequence[str], value: str | None = None) -> Statistic:
    """Count the group's rows, including the current one. With `value`, skip rows that lack it."""

    def compute(runs: Runs, carry: CarryState) -> np.ndarray:
        return carry.per_row("_count", runs.per_run(np.add, runs.weights))

    return Statistic(Series(tuple(by), value), "bigint", compute)


def group_min(value: str, by: Sequence[str]) -> Statistic:
    """Compute the minimum value in each group."""
    return _group_extreme(value, by, "_low", np.fmin)


def group_max(value: str, by: Sequence[str]) -> Statistic:
    """Compute the maximum value in each group."""
    return _group_extreme(value, by, "_high", np.fmax)


def group_distinct(member: str, by: Sequence[str]) -> Statistic:
    """Compute the exact count of distinct non-null `member` values in each group."""

    def compute(runs: Runs, carry: CarryState) -> np.ndarray:
        return carry.per_row("_members", runs.distinct_members())

    return Statistic(Series(tuple(by), member=member), "bigint", compute)


def _require_positive(places: int) -> None:
    if places < 1:
        raise ValueError(f"places must be at least 1, not {places}")


def _group_extreme(
    value: str, by: Sequence[str], carry_field: str, reducer: np.ufunc
) -> Statistic:
    def compute(runs: Runs, carry: CarryState) -> np.ndarray:
        return carry.per_row(carry_field, runs.per_run(reducer, runs.values))

    return Statistic(Series(tuple(by), value), "double", compute)


def _count_before(runs: Runs, carry: CarryState) -> np.ndarray:
    return carry.per_row("_count_before", 0) + runs.sum_before(runs.weights)


def _total_before(runs: Runs, carry: CarryState) -> np.ndarray:
    return carry.per_row("_total_before", 0) + runs.sum_before(runs.amounts)


def _mean(arrays: Iterable[np.ndarray]) -> np.ndarray:
    total = count = 0
    for values in arrays:
        is_valid = ~np.isnan(values)
        total = total + np.where(is_valid, values, 0.0)
        count = count + is_valid
    return _safe_divide(total, count)


def _safe_divide(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    return total / np.where(count > 0, count, np.nan)
