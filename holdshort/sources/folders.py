"""Filesystem and materialization helpers for the cluster's shared storage."""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from holdshort.session import final_write_scope

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers. Small row groups let many tasks read one file in parallel.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 2**22,
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory (`spark.checkpoint.dir`).

    It may be unset only in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="holdshort-")
        filesystem, path = _resolve_hadoop_path(spark, folder)
        filesystem.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return posixpath.join(
        get_shared_folder(spark), "holdshort", f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame for reuse on shared storage, where it survives executor loss.

    It is written to a `scratch_folder` as Parquet, so readers can still prune columns and files.
    """
    with scratch_folder(df.sparkSession, purpose) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_compactly(
    df: DataFrame, purpose: str, partition_col: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Materialize with delta encoding, for integers that change little when sorted by `sort_cols`.

    Output is partitioned by `partition_col`, so reads of a single value can use all cores.
    """
    sorted_df = df.sortWithinPartitions(partition_col, *sort_cols)
    with scratch_folder(df.sparkSession, purpose) as folder, final_write_scope(
        df.sparkSession
    ):
        sorted_df.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(
            folder, partitionBy=partition_col
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path for temporary output.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = new_folder_path(spark, purpose)
    yield folder
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if scope := _scope.get():
        scope.callback(filesystem.delete, path, True)
    else:
        filesystem.deleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created within the context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def release_rdd(rdd: RDD) -> None:
    """Unpersist an RDD that this run created and no longer needs, and delete its checkpoint."""
    rdd.unpersist()
    if checkpoint := rdd.getCheckpointFile():
        filesystem, path = _resolve_hadoop_path(SparkSession.active(), checkpoint)
        filesystem.delete(path, True)


def find_folders_with_marker(
    spark: SparkSession, pattern: str, marker: str
) -> list[str]:
    """List folders that match a glob and contain the `marker` file. Paths omit the URI scheme."""
    filesystem, glob_path = _resolve_hadoop_path(spark, posixpath.join(pattern, marker))
    statuses = filesystem.globStatus(glob_path) or []
    return [
        posixpath.dirname(status.getPath().toUri().getPath()) for status in statuses
    ]


def write_json(spark: SparkSession, file_path: str, content: dict) -> None:
    """Write a small JSON file, failing if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, file_path)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, file_path: str) -> dict:
    filesystem, path = _resolve_hadoop_path(spark, file_path)
    with closing(filesystem.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def create_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, posixpath.join(folder, marker))
    filesystem.create(path, False).close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
