"""Jobs that train delay classifiers.

Unless stated otherwise, each job fits on the training set with all 67 features and uses validation
labels only for early stopping.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdshort.functions.metrics import CONFUSION_CELLS, error_rates
from holdshort.operators.evaluation import classification_metrics, score_metrics
from holdshort.operators.splits import class_weights, quantile_day
from holdshort.parallel import run_in_parallel
from holdshort.plans.cleaning.flights import Flights
from holdshort.plans.features.catalog import NOISE
from holdshort.sources.folders import scratch_scope
from holdshort.sources.outputs import open_output_folder
from holdshort.sources.readers import (
    read_table,
    create_local_table,
    resolve_table_source,
)
