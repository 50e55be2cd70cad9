"""Validation of score log rows before evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a model id, a 0/1 label and a score in [0, 1]. Duplicates are retained."""
    return scores.filter(
        F.col("model_id").isNotNull()
        & F.col("target").isin(0, 1)
        & F.col("score").between(0, 1)
    )
