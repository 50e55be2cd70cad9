"""Many-to-one joins against a lookup table whose size is not known in advance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from holdshort.operators.slicing import SAMPLE_ROWS_PER_RANGE, Sample
from holdshort.parallel import run_in_parallel
from holdshort.sources.folders import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# A join key gets one salt bucket per this many of its rows in the sample.
SAMPLE_ROWS_PER_SALT = SAMPLE_ROWS_PER_RANGE // 16
# Bloom filter size in 64-bit words. With too many keys, more false positives reach the exact join.
FILTER_WORDS = 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per combination of `keys`.

    It is broadcast if its estimated size is at most `MAX_BROADCAST_BYTES`. Otherwise it uses a
    sort-merge join with the hot keys salted. Its columns may be atomic or arrays of numbers.
    """

    table: DataFrame
    keys: Sequence[str]

    @cached_property
    def is_small(self) -> bool:
        row_bytes = sum(map(_estimate_field_bytes, self.table.schema), F.lit(8))
        return (
            self.table.agg(F.sum(row_bytes)).collect()[0][0] or 0
        ) <= MAX_BROADCAST_BYTES

    def join(
        self, df: DataFrame, row_id: str, sample: Sample | None = None
    ) -> DataFrame:
        """Left join the table's non-key columns onto `df`, with nulls for unmatched keys."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(self.keys), "left")

        # Safe to collect: at most two numbers per `SAMPLE_ROWS_PER_SALT` rows of a bounded sample.
        key_hash = F.xxhash64(*self.keys)
        hot_keys = (
            (sample or Sample.draw(df))
            .rows.groupBy(key_hash.alias("_key_hash"))
            .agg(F.ceil(F.count("*") / SAMPLE_ROWS_PER_SALT).alias("_salts"))
            .filter("_salts > 1")
        )
        hot_keys = F.broadcast(
            df.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
        )
        num_salts = F.coalesce("_salts", F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            joined = side_df.withColumn("_key_hash", key_hash).join(
                hot_keys, "_key_hash", "left"
            )
            return joined.select(*side_df.columns, salt.alias("_salt"))

        salted_df = add_salt(df, F.pmod(F.xxhash64(row_id), num_salts))
        salted_lookup = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], "left"
        ).drop("_salt")

    @staticmethod
    def join_all(df: DataFrame, lookups: Sequence["Lookup"], row_id: str) -> DataFrame:
        """Join several lookup tables in turn, reusing one sample to detect all their hot keys."""
        broadcastable = run_in_parallel(
            df.sparkSession, lambda lookup: lookup.is_small, lookups
        )
        sample = None if all(broadcastable) else Sample.draw(df)
        for lookup in lookups:
            df = lookup.join(df, row_id, sample)
        return df

    def fetch(
        self, df: DataFrame, key_exprs: Mapping[str, Column], row_id: str
    ) -> DataFrame:
        """Look up each of `key_exprs` in a two-column key-value table, adding a column per name.

        The joins all have the same form, so a small table is broadcast only once.
        """
        (key_col,) = self.keys
        (value_col,) = self.table.drop(key_col).columns
        sample = None if self.is_small else Sample.draw(df)
        for output_col, key_expr in key_exprs.items():
            keyed_sample = sample and sample.transform(
                lambda rows, k=key_expr: rows.withColumn(key_col, k)
            )
            joined = self.join(df.withColumn(key_col, key_expr), row_id, keyed_sample)
            df = joined.drop(key_col).withColumnRenamed(value_col, output_col)
        return df


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> Lookup:
    """Materialize named aggregates per key, so they can be rolled up further and joined back."""
    totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return Lookup(materialize(totals, "totals"), keys)


def skew_safe_semi_join(
    df: DataFrame, right_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return the rows of `df` whose keys occur in `right_df`: a semi join that handles key skew."""
    distinct_keys = right_df.select(*keys, F.lit(True).alias("_present")).distinct()
    lookup = Lookup(materialize(distinct_keys, "keys"), keys)
    return lookup.join(df, row_id).filter("_present").select(*df.columns)


def with_ids(df: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join `df` with `few`, using a Bloom filter to shuffle only the candidate matches."""
    return _split_by_bloom_filter(df, few, keys)[0].join(
        few.select(*keys), list(keys), "left_semi"
    )


def without_ids(df: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join `df` with `few`, using a Bloom filter to shuffle only the candidate matches."""
    candidate_df, unmatched_df = _split_by_bloom_filter(df, few, keys)
    return unmatched_df.unionByName(
        candidate_df.join(few.select(*keys), list(keys), "left_anti")
    )


def _split_by_bloom_filter(
    df: DataFrame, few: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches with `few` and the rest, using a broadcast Bloom filter."""
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = F.pmod("_hash", F.lit(FILTER_WORDS))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(shiftright(_hash, {n})))" for n in (46, 52, 58))
    )
    bloom = few.select(key_hash.alias("_hash")).groupBy(word_index.alias("_word"))
    bloom = F.broadcast(bloom.agg(F.bit_or(mask).alias("_bits")))
    joined = (
        df.withColumn("_hash", key_hash)
        .withColumn("_word", word_index)
        .join(bloom, "_word", "left")
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return 16 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return F.lit(8)
