"""Tests for schema validation and output consistency after an interrupted job."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from holdshort.sources.folders import materialize, scratch_scope, get_shared_folder
from holdshort.sources.outputs import OutputFolder
from holdshort.sources.readers import SchemaMismatchError, enforce_schema, read_table
from holdshort.sources.schemas import TABLES

KEY_VALUE_COLUMNS = {"key": "int", "value": "string"}


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, small_data):
    flights_df = read_table(spark, small_data, "flights")
    invalid_df = flights_df.drop("origin").withColumn(
        "distance", F.col("distance").cast("string")
    )
    with pytest.raises(
        SchemaMismatchError, match="origin is missing.*distance is string"
    ):
        enforce_schema(invalid_df, TABLES["flights"])


def test_interrupted_write_is_not_published(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(InterruptedError), folder.publish() as version:
        version.write("numbers", spark.range(1))
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        folder.latest()

    folder.publish_table("numbers", spark.range(2))
    folder.publish_table("numbers", spark.range(3))
    assert [version.read("numbers").count() for version in folder.versions()] == [2, 3]
    assert folder.latest().number == 2


def test_read_table_does_not_modify_session_config(spark, small_data):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    read_table(new_session, small_data, "flights")
    assert new_session.conf.getAll == original_conf


def test_scratch_tables_use_shared_storage_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        inner_file = Path(
            materialize(spark.range(3), "inner").inputFiles()[0].removeprefix("file://")
        )
        assert inner_file.exists() and inner_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not inner_file.parent.exists()
    assert outer_df.count() == 3
