"""Jobs that evaluate every model in the score log. A score above 0.5 predicts a delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.metrics import CONFUSION_CELLS, error_rates
from holdshort.operators import evaluation
from holdshort.operators.reshaping import stack_columns
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.evaluation.scores import filter_valid_scores
from holdshort.sources.folders import materialize
from holdshort.sources.readers import read_table

SEGMENT_FEATURES = ("unique_carrier", "origin", "hour_of_day")
# Compare mean AUCs at this precision so that floating-point error does not break ties.
TIE_DECIMALS = 12


def compute_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, error rates, balanced accuracy and F1."""
    return evaluation.classification_metrics(
        _read_valid_scores(spark, data_dir), ["model_id"]
    )


def roc_auc_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and log loss."""
    metrics = evaluation.score_metrics(
        _read_valid_scores(spark, data_dir), ["model_id"]
    )
    return metrics.select("model_id", "positives", "negatives", "roc_auc", "log_loss")


def estimate_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC cheaply, with lower and upper bounds at most 0.005 apart."""
    return evaluation.approx_roc_auc(
        _read_valid_scores(spark, data_dir), ["model_id"], "row_id"
    )


def sweep_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at thresholds from 0% to 100% and flag the best threshold by F1."""
    return evaluation.threshold_sweep(
        _read_valid_scores(spark, data_dir), ["model_id"]
    ).drop("hard_label_auc")


def compute_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's probabilities with the observed delay rate in ten score bins."""
    return evaluation.calibration(_read_valid_scores(spark, data_dir), ["model_id"])


def select_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the logged trial with the highest mean ROC AUC across folds.

    A trial with a single-class fold has a null mean and is ineligible. Ties are broken by lowest
    tree depth, then learning rate, then model id.
    """
    scores = _read_valid_scores(spark, data_dir).filter(F.col("fold").isNotNull())
    mean_aucs = (
        evaluation.score_metrics(scores, ["model_id", "fold"])
        .groupBy("model_id")
        .agg(
            F.count("*").cast("int").alias("fold_count"),
            F.when(F.count("roc_auc") == F.count("*"), F.avg("roc_auc")).alias(
                "mean_auc"
            ),
        )
    )
    trials = read_table(spark, data_dir, "model_trials").join(
        mean_aucs, "model_id", "left"
    )
    trials = materialize(trials.na.fill({"fold_count": 0}), "trials")
    tie_breakers = map(F.asc_nulls_last, ["tree_depth", "learning_rate", "model_id"])
    best_trial = (
        trials.filter(F.col("mean_auc").isNotNull())
        .orderBy(F.round("mean_auc", TIE_DECIMALS).desc(), *tie_breakers)
        .limit(1)
        .select("model_id")
    )
    return trials.withColumn(
        "is_best", F.col("model_id").eqNullSafe(best_trial.scalar())
    )


def compute_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by carrier, origin and departure hour.

    Scores are pre-aggregated by flight and model, so a frequently logged pair joins only once.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("target", "score")]
    per_flight = evaluation.classification_metrics(
        _read_valid_scores(spark, data_dir), ["row_id", "model_id"], *sum_exprs
    )
    sum_cols = ["total", "target", "score", *CONFUSION_CELLS]
    flights = Flights.read(spark, data_dir).usable.select("row_id", *SEGMENT_FEATURES)
    segment_keys = ("feature", "feature_value")
    segments = stack_columns(
        per_flight.join(flights, "row_id"),
        SEGMENT_FEATURES,
        "string",
        ["model_id", *sum_cols],
        segment_keys,
    )
    return (
        segments.groupBy("model_id", *segment_keys)
        .agg(
            F.sum("total").alias("scored_rows"),
            (F.sum("target") / F.sum("total")).alias("mean_target"),
            (F.sum("score") / F.sum("total")).alias("mean_score"),
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
        )
        .withColumns(error_rates())
        .drop("hard_label_auc")
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "flight_scores"))
