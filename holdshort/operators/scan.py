"""Add any number of per-key statistics to a DataFrame with a single shuffle of its rows.

Window functions need a shuffle and a sort for every set of keys, and send a hot key to one task.
This module instead runs a parallel prefix scan over evenly sized slices:

1. Shuffle the rows once into contiguous, time-ordered slices.
2. Aggregate each slice into per-key summaries: a count, a sum and the last few values.
3. Run a window over each key's summaries (at most one per slice) to compute the carry: the state
   that each slice needs from the other slices.
4. Cogroup each slice with its carry and compute the final statistics. Steps 2 and 4 read the same
   shuffle files.

Steps 2 and 3 are skipped when no key spans multiple slices.
"""

import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdshort.operators.carry import RUN_ID_FIELDS, SUMMARY_FIELDS, carry_across_slices
from holdshort.operators.runs import CarryState, Runs, Series, Slice
from holdshort.operators.slicing import RANGE, SLICE, Sample, Slicer
from holdshort.operators.statistics import Statistic
from holdshort.sources.schemas import to_ddl

# Pickle these modules by value so executors do not need this package installed.
for _module in (__name__, Runs.__module__, Statistic.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])


def add_statistics(
    df: DataFrame,
    order: Sequence[str],
    statistics: Mapping[str, Statistic],
    keep: Sequence[str] | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Return every row with the `keep` columns (default: all) plus one column per statistic.

    `order` lists the sort columns and must meet the requirements of `Slicer`. Sizing the slices
    eagerly counts and samples `df`; pass `sample` if a cheaper one is available.
    """
    keep = list(df.columns if keep is None else keep)
    all_series = list(
        dict.fromkeys(statistic.series for statistic in statistics.values())
    )
    input_cols = _unique(name for series in all_series for name in series.columns)
    sample = sample or Sample.draw(df)

    # If all series share some keys, sorting by their hash first keeps most groups in one slice.
    lead_col, lead_keys = order[0], {order[0]}
    if shared_keys := set.intersection(*(set(series.keys) for series in all_series)):
        lead_col, lead_keys = "_lead", shared_keys
        key_hash = F.xxhash64(*sorted(shared_keys))
        df = df.withColumn(lead_col, key_hash)
        sample = sample.transform(
            lambda sample_df: sample_df.withColumn(lead_col, key_hash)
        )

    slicer = Slicer.fit(sample, _unique([lead_col, *order]))
    sliced_df = slicer.cut(
        df.select(*_unique([*keep, lead_col, *order, *input_cols])),
        tie_breakers=input_cols,
    )
    value_cols = [series.value for series in all_series if series.value]
    lead_series = [series for series in all_series if lead_keys <= set(series.keys)]
    task = _SliceTask(
        order=_unique([*order, *value_cols]),
        lead=lead_col,
        statistics=dict(statistics),
        spanning=[series for series in all_series if series not in lead_series],
        at_edges=[] if slicer.keeps_together(lead_col) else lead_series,
    )

    stats_schema = StructType.fromDDL(
        to_ddl({name: stat.dtype for name, stat in statistics.items()})
    )
    schema = StructType([*df.select(*keep).schema.toNullable(), *stats_schema])
    finalize = partial(task.finish, to_arrow_schema(schema))
    grouped = sliced_df.groupBy(RANGE, SLICE)
    if not task.carried:
        return grouped.applyInArrow(lambda table: finalize(table, None), schema)
    grouped_carry = slicer.distribute(_compute_carry(sliced_df, task)).groupBy(
        RANGE, SLICE
    )
    return grouped.cogroup(grouped_carry).applyInArrow(
        lambda table, carry: finalize(table, carry), schema
    )


def _compute_carry(sliced_df: DataFrame, task: "_SliceTask") -> DataFrame:
    summary_df = _summarize_slices(sliced_df, task)
    for series in task.carried:
        if series.member:
            distinct_counts_df = _count_distinct_members(sliced_df, task, series)
            summary_df = summary_df.unionByName(
                distinct_counts_df, allowMissingColumns=True
            )
    max_depth = max(map(task.depth, task.carried))
    max_decay = max(
        (series.decay for series in task.carried if series.decay), default=None
    )
    return carry_across_slices(summary_df, task.keys, max_depth, max_decay)


def _summarize_slices(sliced_df: DataFrame, task: "_SliceTask") -> DataFrame:
    key_schema = sliced_df.select(*task.keys).schema.toNullable()
    schema = StructType(
        [*key_schema, *StructType.fromDDL(to_ddl(RUN_ID_FIELDS | SUMMARY_FIELDS))]
    )
    arrow_schema = to_arrow_schema(schema)
    return sliced_df.groupBy(RANGE, SLICE).applyInArrow(
        lambda table: task.summarize(table, arrow_schema), schema
    )


def _count_distinct_members(
    sliced_df: DataFrame, task: "_SliceTask", series: Series
) -> DataFrame:
    """Count distinct members per key with an aggregation, so no task collects all of them."""
    member_series = Series(tuple(_unique([*series.keys, series.member])))
    return (
        _summarize_slices(sliced_df, task.only(series, member_series))
        .groupBy(*series.keys)
        .agg(F.count_distinct(series.member).alias("_members"))
        .withColumn("_series", F.lit(task.carried.index(series)))
    )


@dataclass(frozen=True)
class _SliceTask:
    """Partial aggregation (step 2) and final computation (step 4) for a single slice.

    Any run of a `spanning` series may continue in another slice. Slices are partitioned by `lead`
    first, so if a series' keys determine `lead`, at most its runs at the slice boundaries can
    continue (`at_edges`). Only runs that may continue in another slice are summarized.
    """

    order: list[str]
    lead: str
    statistics: dict[str, Statistic]
    spanning: list[Series]
    at_edges: list[Series]

    @property
    def carried(self) -> list[Series]:
        return [*self.spanning, *self.at_edges]

    @property
    def keys(self) -> list[str]:
        return _unique(name for series in self.carried for name in series.keys)

    def depth(self, series: Series) -> int:
        return max(
            (s.depth for s in self.statistics.values() if s.series == series), default=0
        )

    def only(self, series: Series, finer_series: Series) -> "_SliceTask":
        """Return a task that summarizes only `finer_series`, over the same rows as `series`."""
        if series in self.spanning:
            return replace(self, spanning=[finer_series], at_edges=[])
        return replace(self, spanning=[], at_edges=[finer_series])

    def summarize(self, table: pa.Table, schema: pa.Schema) -> pa.Table:
        lead_bounds = pa.array(
            pc.min_max(table[self.lead]).values(), table[self.lead].type
        )
        boundary_slice = Slice(
            table.filter(pc.is_in(table[self.lead], lead_bounds)), self.order
        )
        full_slice = Slice(table, self.order)
        summaries = []
        for series_idx, series in enumerate(self.carried):
            runs = Runs(
                full_slice if series in self.spanning else boundary_slice, series
            )
            run_count = len(runs.starts)
            run_keys = runs.piece.table.select([RANGE, SLICE, *series.keys])
            run_keys = run_keys.take(runs.rows[runs.starts])
            columns = dict(
                zip(run_keys.column_names, run_keys.columns, strict=True)
            ) | {
                "_series": np.full(run_count, series_idx),
                "_run": np.arange(run_count),
                "_count": runs.per_run(np.add, runs.weights),
                "_total": runs.per_run(np.add, runs.amounts),
                "_low": runs.per_run(np.fmin, runs.values),
                "_high": runs.per_run(np.fmax, runs.values),
            }
            if depth := self.depth(series):
                columns["_tail"] = runs.tails(depth)
            if series.decay:
                columns["_decay"] = np.full(run_count, series.decay)
                columns["_first"] = runs.first_values()
                columns["_gain"] = runs.levels(0.0)[runs.ends]
            summaries.append(_to_arrow_table(columns, run_count, schema))
        return pa.concat_tables(summaries)

    def finish(
        self, schema: pa.Schema, table: pa.Table, carry_table: pa.Table | None
    ) -> pa.Table:
        full_slice = Slice(table, self.order)
        columns = dict(zip(table.column_names, table.columns, strict=True))
        for series in dict.fromkeys(
            statistic.series for statistic in self.statistics.values()
        ):
            runs = Runs(full_slice, series)
            carry = CarryState(runs)
            if series in self.carried:
                series_carry = carry_table.filter(
                    pc.equal(carry_table["_series"], self.carried.index(series))
                )
                # Step 2 numbered the runs it summarized in key order, matching the order here.
                run_ids = series_carry["_run"].to_numpy()
                run_indices = (
                    run_ids
                    if series in self.spanning
                    else runs.at_edges(self.lead)[run_ids]
                )
                carry = CarryState(runs, series_carry, run_indices)
            for name, statistic in self.statistics.items():
                if statistic.series == series:
                    columns[name] = np.full(len(table), np.nan)
                    columns[name][runs.rows] = statistic.compute(runs, carry)
        return _to_arrow_table(columns, len(table), schema)


def _to_arrow_table(
    columns: Mapping[str, object], num_rows: int, schema: pa.Schema
) -> pa.Table:
    """Build an Arrow table with `schema`. Missing columns and NaNs in NumPy arrays become null."""
    arrays = []
    for field in schema:
        column = columns.get(field.name, pa.nulls(num_rows))
        if isinstance(column, np.ndarray):
            column = pa.array(column, from_pandas=True)
        arrays.append(column.cast(field.type))
    return pa.Table.from_arrays(arrays, schema=schema)


def _unique(names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(names))
