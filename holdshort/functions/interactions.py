"""Feature interaction expressions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def cross_features(left: Column, right: Column, separator: str = "_") -> Column:
    """Concatenate two columns into a categorical feature cross; null if either is null."""
    return F.concat(left.cast("string"), F.lit(separator), right.cast("string"))


def product(*factors: Column) -> Column:
    """Multiply columns, preserving their type. Integer results are exact, or null on overflow."""
    return reduce(F.try_multiply, factors)


def power(base: Column, degree: int) -> Column:
    """Raise `base` to a positive integer power, with the same semantics as `product`."""
    return product(*[base] * degree)


def share_of_others(own_rows: Column, all_rows: Column) -> Column:
    """Return a member's leave-one-out share of its group's rows; null for a single-row group."""
    return F.try_divide(own_rows - 1, all_rows - 1)


def uniform_noise(row_key: Column, seed: int) -> Column:
    """Generate deterministic uniform noise in [0, 1) from `row_key` and the seed.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)
