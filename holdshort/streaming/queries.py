"""Streaming jobs. Each writes its tables and checkpoints to `output` and returns its main table.

By default, a job processes all available data and stops; rerun it with the same `output` to resume
from the checkpoint. With a trigger `interval`, such as "1 minute", it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from holdshort.operators.evaluation import classification_metrics
from holdshort.operators.reshaping import deduplicate_stream, stack_columns
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.cleaning.rules import CLEAN_COLUMNS, ROUTE, CleaningRules
from holdshort.plans.evaluation.scores import filter_valid_scores
from holdshort.plans.features.context import ROUTE_AVERAGES
from holdshort.plans.features.sizes import explode_by_entity
from holdshort.plans.maintenance import corrections
from holdshort.sources.outputs import open_output_folder
from holdshort.sources.readers import stream_table
from holdshort.streaming.runner import StreamRunner


def stream_flight_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest change for each corrected flight, including withdrawals."""
    folder = open_output_folder(spark, output, "stream_flight_corrections")
    return StreamRunner(folder, interval).maintain(
        corrections.open_flight_versions(folder),
        stream_table(spark, data_dir, "flight_corrections"),
        corrections.effective_changes,
    )
