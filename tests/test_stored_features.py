"""Tests for how the feature table is stored for training."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from holdshort.operators.profiling import fill_numeric
from holdshort.plans.datasets.queries import training_and_validation_sets
from holdshort.sources.outputs import Version


def stored_bytes(df) -> int:
    return sum(
        Path(unquote(urlparse(uri).path)).stat().st_size for uri in df.inputFiles()
    )


def test_writes_splits_concurrently_and_restores_session_config(
    spark, odd_data, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = Version.write
    max_writers = {}

    def spy_write(version, name, *args, **kwargs):
        max_writers[name] = int(spark.conf.get(conf_key))
        return original_write(version, name, *args, **kwargs)

    monkeypatch.setattr(Version, "write", spy_write)
    training_and_validation_sets(spark, odd_data)
    assert max_writers["sets"] > 2 and spark.conf.get(conf_key, None) is None
