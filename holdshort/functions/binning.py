"""Right-closed binning: a value on an edge belongs to the lower bin.

Spark's built-in `width_bucket` and `Bucketizer` use left-closed bins.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import count, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_by_edges(value: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the value's bin `(edges[i], edges[i + 1]]`, or null if out of range."""
    label_expr = F.when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        label_expr = label_expr.when(value <= upper, label)
    return label_expr


def count_cuts_below(value: Column, cuts: Sequence[float | Decimal]) -> Column:
    """Count the cut points strictly below the value."""
    return sum(
        ((value > cut).cast("int") for cut in cuts), F.when(value.isNotNull(), 0)
    )


def ceil_grid_index(fraction: Column, steps: int) -> Column:
    """Return the smallest k such that `fraction` is at most the double nearest to k / steps.

    `ceil(fraction * steps)` would be wrong at bin edges: 0.07 * 100 evaluates to slightly over 7.
    """
    nearest = F.rint(fraction * steps)
    return (nearest + (fraction > nearest / steps).cast("int")).cast("int")


@dataclass(frozen=True)
class EqualWidthBins:
    """Divide the range from `low` to `high` into `bins` equal-width bins.

    Edges are exact fractions, so arbitrarily large integers are binned correctly.
    """

    low: int | float
    high: int | float
    bins: int = 5

    @property
    def edges(self) -> list[Fraction]:
        """Bin edges, with the first lowered by 0.1% of the range to include `low`."""
        low, high = Fraction(self.low), Fraction(self.high)
        margin = (high - low) / 1000
        if low == high:
            padding = (abs(low) or Fraction(1)) / 1000
            low, high = low - padding, high + padding
        width = (high - low) / self.bins
        return [low - margin, *(low + width * step for step in range(1, self.bins + 1))]

    @property
    def labels(self) -> list[str]:
        """Texts like `(97.1, 680.0]`, with three decimals, or more if edges would look alike."""
        edges = self.edges
        candidates = (
            [_format_decimal(edge, places) for edge in edges] for places in count(3)
        )
        edge_labels = next(
            formatted for formatted in candidates if len(set(formatted)) == len(edges)
        )
        return [f"({lower}, {upper}]" for lower, upper in pairwise(edge_labels)]

    def number(self, value: Column) -> Column:
        """Return the 1-based bin number. Out-of-range values are clamped to the nearest bin."""
        is_int = isinstance(self.low, int)
        cuts = [
            Decimal(math.floor(edge)) if is_int else float(edge)
            for edge in self.edges[1:-1]
        ]
        return count_cuts_below(value, cuts) + 1

    def label(self, value: Column) -> Column:
        """Return the label of the value's bin."""
        return F.get(F.lit(self.labels), self.number(value) - 1)


def _format_decimal(number: Fraction, places: int) -> str:
    scaled = round(number * 10**places)
    integer_part, fractional_part = divmod(abs(scaled), 10**places)
    decimals = f"{fractional_part:0{places}d}".rstrip("0") or "0"
    return f"{'-' if scaled < 0 else ''}{integer_part}.{decimals}"
