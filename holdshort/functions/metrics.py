"""Binary classification metrics. Labels are 0 or 1 and scores are probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15

# Each cell of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def hard_prediction(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return (score > threshold).cast("int")


def confusion_counts(label: Column, score: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts tn, fp, fn and tp."""
    prediction = hard_prediction(score)
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def error_rates() -> dict[str, Column]:
    """Compute error rates and summary metrics from the columns tn, fp, fn and tp.

    A rate is null if its class is absent. `hard_label_auc` is the ROC AUC of 0/1 predictions,
    which equals balanced accuracy. `f1` is the positive-class F1 score, or 0 if undefined.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    fpr = F.try_divide(fp, tn + fp)
    fnr = F.try_divide(fn, fn + tp)
    return {
        "fpr": fpr,
        "fnr": fnr,
        "hard_label_auc": 1 - (fpr + fnr) / 2,
        "f1": F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)),
    }


def log_loss_term(probability: Column) -> Column:
    """Return the log loss given the observed outcome's probability, clipped to stay finite."""
    return -F.ln(F.greatest(probability, F.lit(MIN_PROBABILITY)))
