"""Evaluate scores against labels, for many models, folds or segments at once.

Every function takes rows with a `target` of 0 or 1 and a non-null `score`, and groups them by the
columns `by`, which must not be null.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdshort.functions.binning import ceil_grid_index
from holdshort.functions.metrics import (
    CONFUSION_CELLS,
    DECISION_THRESHOLD,
    MIN_PROBABILITY,
    confusion_counts,
    error_rates,
    hard_prediction,
    log_loss_term,
)
from holdshort.operators.lookups import Lookup
from holdshort.operators.value_counts import counts_by_range, unpack_value_counts
from holdshort.sources.folders import materialize, scratch_scope
from holdshort.sources.schemas import to_ddl

# Widens the AUC bounds so that they stay valid despite floating-point rounding.
_ROUNDING_MARGIN = 1e-12
_RANGE_TOTAL_FIELDS = {
    **dict.fromkeys(["positives", "negatives", "tp", "fp"], "bigint"),
    **dict.fromkeys(["loss", "wins"], "double"),
}


def classification_metrics(
    scored_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the `total`, confusion matrix and `error_rates`, plus any `extra_aggs`.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    counts = confusion_counts(F.col("target"), F.col("score"))
    totals = scored_df.groupBy(*by).agg(
        F.count("*").alias("total"), *extra_aggs, *counts
    )
    return totals.withColumns(error_rates())


def score_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact `roc_auc`, `log_loss`, class counts, confusion matrix and `error_rates`.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. It is null if either class is absent.
    """
    return _metrics_from_counts(_class_counts(scored_df, [*by, "score"]), by)


def column_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `score_metrics` with each numeric column as the score, one row per `feature`.

    Each task pre-aggregates its value counts instead of unpivoting every cell. The counts are then
    shuffled by value range, so no column is ever sorted in a single task. This runs eagerly.
    """

    def aggregate_range(group: pa.Table) -> pa.Table:
        scores, negatives, positives = unpack_value_counts(group)
        pred_positive = ~(scores <= DECISION_THRESHOLD)
        counts = [
            positives,
            negatives,
            positives[pred_positive],
            negatives[pred_positive],
        ]
        likelihoods = np.maximum([scores, 1 - scores], MIN_PROBABILITY)
        loss = -(np.log(likelihoods) * [positives, negatives]).sum()
        concordant = (positives * (negatives.cumsum() - negatives / 2)).sum()
        totals = [*(int(count.sum()) for count in counts), loss, concordant]
        columns = {
            name: [value]
            for name, value in zip(_RANGE_TOTAL_FIELDS, totals, strict=True)
        }
        return pa.table(
            {name: group[name][:1] for name in ("column", "part")} | columns
        )

    schema = to_ddl({"column": "int", "part": "int", **_RANGE_TOTAL_FIELDS})
    feature = F.get(F.lit(list(columns)), "column").alias("feature")
    with scratch_scope():
        range_totals = counts_by_range(df, columns).applyInArrow(
            aggregate_range, schema
        )
        metrics = (
            _metrics_from_ranges(range_totals, ["column"])
            .select(feature, "*")
            .drop("column")
        )
        return df.sparkSession.createDataFrame(metrics.toArrow(), metrics.schema)


def approx_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    row_id: str,
    max_width: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Compute `auc_estimate`, with `auc_low` and `auc_high` as guaranteed bounds on the exact AUC.

    Scores from 0 to 1 are counted in fixed bins to keep the shuffle small. Only pairs within a bin
    that has unequal scores are uncertain. A group whose scores are so concentrated that the bounds
    are more than `max_width` apart falls back to the exact AUC.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_mixed = (F.min("score") < F.max("score")).cast("double").alias("mixed")
    binned = _class_counts(
        scored_df, [*by, ceil_grid_index(F.col("score"), bins).alias("bin")], is_mixed
    )
    estimates = materialize(
        binned.withColumn(
            "wins",
            _concordant_pairs(Window.partitionBy(*by).orderBy("bin"), tie_share=0.5),
        )
        .groupBy(*by)
        .agg(
            F.sum(F.col("mixed") * positives * negatives / 2).alias("doubt"),
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")),
        )
        .select(
            *by,
            (positives + negatives).alias("usable_rows"),
            _pair_fraction(F.col("wins")).alias("auc_estimate"),
            (_pair_fraction(F.col("doubt")) + _ROUNDING_MARGIN).alias("margin"),
        ),
        "auc-estimates",
    )

    too_wide = F.coalesce(2 * F.col("margin") > max_width, F.lit(False))
    fallback_groups = estimates.where(too_wide).select(*by, "usable_rows")
    if not fallback_groups.isEmpty():
        rows = (
            Lookup(fallback_groups, by)
            .join(scored_df, row_id)
            .where("usable_rows IS NOT NULL")
        )
        exact_auc = score_metrics(rows, fallback_groups.columns).select(
            *fallback_groups.columns, "roc_auc", F.lit(_ROUNDING_MARGIN)
        )
        estimates = estimates.where(~too_wide).union(exact_auc)

    auc = F.col("auc_estimate")
    margin = F.col("margin")
    return estimates.withColumns(
        {
            "auc_low": F.when(auc.isNotNull(), F.greatest(auc - margin, F.lit(0.0))),
            "auc_high": F.when(auc.isNotNull(), F.least(auc + margin, F.lit(1.0))),
        }
    ).drop("margin")


def threshold_sweep(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and error rates at each `threshold_pct` from 0 to 100.

    `is_best` marks the lowest threshold with the highest F1. Each row is counted once, at the first
    threshold that its score does not exceed; the results are then running sums over 101 rows.
    """
    step_counts = _class_counts(
        scored_df, [*by, ceil_grid_index(F.col("score"), 100).alias("step")]
    )
    map_entry = F.struct("step", F.struct("negatives", "positives"))
    cumulative_window = Window.partitionBy(*by).orderBy("threshold_pct")
    following_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)

    def sum_class_counts(class_name: str, window: WindowSpec) -> Column:
        step_count = F.try_element_at("by_step", "threshold_pct")[class_name]
        return F.coalesce(F.sum(step_count).over(window), F.lit(0))

    f1_rank_window = Window.partitionBy(*by).orderBy(F.desc("f1"), "threshold_pct")
    return (
        step_counts.groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_step"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .select(
            *by,
            "threshold_pct",
            sum_class_counts("negatives", cumulative_window).alias("tn"),
            sum_class_counts("negatives", following_window).alias("fp"),
            sum_class_counts("positives", cumulative_window).alias("fn"),
            sum_class_counts("positives", following_window).alias("tp"),
        )
        .withColumns(error_rates())
        .withColumn("is_best", F.row_number().over(f1_rank_window) == 1)
    )


def calibration(scored_df: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the mean score and mean label in each non-empty `score_bin`, numbered from 1.

    Bins are closed on the right, and the first also includes 0.
    """
    score_bin = F.greatest(ceil_grid_index(F.col("score"), bins), F.lit(1)).alias(
        "score_bin"
    )
    return scored_df.groupBy(*by, score_bin).agg(
        F.count("*").alias("scored_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("target").alias("mean_target"),
    )


def _metrics_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `score_metrics` from the `positives` and `negatives` at each distinct score.

    The scores are range-partitioned. Each partition counts its own concordant pairs in one pass
    over its sorted rows, and cross-partition pairs are derived from the partition totals, so no
    group is ever sorted in a single task.
    """
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    additive_cols = {
        "positives": positives,
        "negatives": negatives,
        "loss": positives * log_loss_term(score) + negatives * log_loss_term(1 - score),
        "tp": positives * hard_prediction(score),
        "fp": negatives * hard_prediction(score),
        "wins": 0.5 * positives * negatives,
    }
    keys = [*by, "part"]

    def merge_totals(sorted_pdf: pd.DataFrame) -> pd.DataFrame:
        negatives_below = (
            sorted_pdf.groupby(keys).negatives.cumsum() - sorted_pdf.negatives
        )
        concordant = sorted_pdf.wins + sorted_pdf.positives * negatives_below.astype(
            float
        )
        return sorted_pdf.assign(wins=concordant).groupby(keys, as_index=False).sum()

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if batch_totals := [merge_totals(batch) for batch in batches]:
            yield merge_totals(pd.concat(batch_totals, ignore_index=True))

    partitioned = (
        counts.repartitionByRange(*by, "score")
        .sortWithinPartitions("score")
        .withColumns({"part": F.spark_partition_id(), **additive_cols})
        .select(*keys, *additive_cols)
    )
    return _metrics_from_ranges(
        partitioned.mapInPandas(aggregate_partition, partitioned.schema), by
    )


def _metrics_from_ranges(range_totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `score_metrics` from the `_RANGE_TOTAL_FIELDS` of each `part`, in score order."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    range_window = Window.partitionBy(*by).orderBy("part")
    return (
        range_totals.withColumn(
            "wins", F.col("wins") + _concordant_pairs(range_window, tie_share=0.0)
        )
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in _RANGE_TOTAL_FIELDS))
        .withColumns({"tn": negatives - F.col("fp"), "fn": positives - F.col("tp")})
        .select(
            *by,
            positives,
            negatives,
            *CONFUSION_CELLS,
            *(rate.alias(name) for name, rate in error_rates().items()),
            _pair_fraction(F.col("wins")).alias("roc_auc"),
            (F.col("loss") / (positives + negatives)).alias("log_loss"),
        )
    )


def _class_counts(
    scored_df: DataFrame, by: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    return scored_df.groupBy(*by).agg(
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
        *extra_aggs,
    )


def _concordant_pairs(ascending_window: WindowSpec, tie_share: float) -> Column:
    """Count pairs of a row's positives and lower-scored negatives; weight ties by `tie_share`."""
    cum_negatives = F.sum("negatives").over(
        ascending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.col("positives") * (cum_negatives - (1 - tie_share) * F.col("negatives"))


def _pair_fraction(pair_count: Column) -> Column:
    return F.try_divide(
        pair_count, F.col("positives").cast("double") * F.col("negatives")
    )
