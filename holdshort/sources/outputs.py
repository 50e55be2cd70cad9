"""Versioned output folders that publish a set of tables atomically.

Each write goes to a new numbered version subfolder and is committed by adding a marker file, so
readers never see partial output from an interrupted job. Nothing is overwritten, deleted or
renamed, so this guarantee also holds on object stores. Each output folder supports only one writer
at a time.
"""

import logging
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdshort.sources.folders import (
    create_marker,
    find_folders_with_marker,
    new_folder_path,
    read_json,
    write_json,
)

COMPLETION_MARKER = "_COMPLETE"
_METADATA_FILE = "_note.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A set of tables stored in a subfolder named `<number>/<attempt>`."""

    spark: SparkSession
    folder: str

    @property
    def number(self) -> int:
        return int(self.folder.split("/")[-2])

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back to avoid recomputation."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        stored = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored.select(*df.columns) if partition_by else stored

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_note(self, metadata: dict) -> None:
        """Write metadata to a JSON sidecar file that can be read without a Spark job."""
        write_json(self.spark, self.path(_METADATA_FILE), metadata)

    def read_note(self) -> dict:
        return read_json(self.spark, self.path(_METADATA_FILE))

    def complete(self) -> None:
        """Commit this version, making it visible to readers."""
        create_marker(self.spark, self.folder, COMPLETION_MARKER)
        _log.info("Published %s", self.folder)


@dataclass(frozen=True)
class OutputFolder:
    """A folder of versioned outputs."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        return self.version(1) is not None

    def version(self, number: int) -> Version | None:
        return next(iter(self._matching(f"{number:09d}")), None)

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return self._matching("[0-9]" * 9)

    def latest(self) -> Version:
        if not (version := self.version(self._count())):
            raise FileNotFoundError(f"{self.path} holds no complete output")
        return version

    def draft(self) -> Version:
        """Return the next version, which stays uncommitted until `complete` is called."""
        attempt_path = posixpath.join(
            self.path, f"{self._count() + 1:09d}", uuid.uuid4().hex[:8]
        )
        return Version(self.spark, attempt_path)

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield the next version and commit it if the context exits without an error."""
        version = self.draft()
        yield version
        version.complete()

    def publish_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Publish a version containing a single table and return the stored table."""
        with self.publish() as version:
            return version.write(name, df, partition_by)

    def _count(self) -> int:
        """Count versions by binary search to avoid a listing. Numbers are contiguous from 1."""
        upper_bound = 1
        while self.version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self.version(n),
        )

    def _matching(self, pattern: str) -> list[Version]:
        folders = sorted(
            find_folders_with_marker(
                self.spark, posixpath.join(self.path, pattern, "*"), COMPLETION_MARKER
            )
        )
        return [
            Version(self.spark, posixpath.join(self.path, *f.split("/")[-2:]))
            for f in folders
        ]


def open_output_folder(spark: SparkSession, path: str | None, job: str) -> OutputFolder:
    """Open the output folder at `path`, or a new one on shared storage if no path is given."""
    return OutputFolder(spark, str(path) if path else new_folder_path(spark, job))
