"""Encode categorical columns using a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.operators.lookups import Lookup


@dataclass(frozen=True)
class CategoryTable:
    """A materialized lookup table that maps (`feature`, `feature_value`) to a `payload` column."""

    table: DataFrame
    payload: str

    def replace(self, df: DataFrame, features: Sequence[str], row_id: str) -> DataFrame:
        """Replace each feature value with its payload. Null and unknown values map to null."""
        join_keys = {
            f"_found_{name}": F.expr(f"'{name}=' || string(`{name}`)")
            for name in features
        }
        joined = self._lookup.fetch(df, join_keys, row_id)
        return joined.drop(*features).withColumnsRenamed(
            dict(zip(join_keys, features, strict=True))
        )

    @cached_property
    def _lookup(self) -> Lookup:
        columns = [
            "feature || '=' || feature_value AS _category",
            f"`{self.payload}` AS _payload",
        ]
        return Lookup(self.table.selectExpr(*columns), ["_category"])
