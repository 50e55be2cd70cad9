"""Write streams to tables with exactly-once semantics across restarts."""

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from holdshort.session import temporary_defaults
from holdshort.sources.folders import read_json, scratch_scope
from holdshort.sources.keyed_table import Batch, KeyedTable
from holdshort.sources.outputs import OutputFolder

# Use RocksDB because state that never expires would outgrow the default on-heap state store.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a job's streaming queries, storing checkpoints alongside its tables in `folder`.

    Without an `interval`, the job processes all available data and returns; rerun it to resume.
    With a trigger `interval`, such as "1 minute", it runs until stopped.
    """

    folder: OutputFolder
    interval: str | None = None

    def append(self, streams: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append each stream to the Parquet table of the same name and return those tables."""
        paths = {name: posixpath.join(self.folder.path, name) for name in streams}
        self._run(
            {
                name: stream.writeStream.format("parquet").option("path", paths[name])
                for name, stream in streams.items()
            }
        )
        spark = self.folder.spark
        return {
            name: spark.read.schema(streams[name].schema).parquet(path)
            for name, path in paths.items()
        }

    def maintain(
        self,
        table: KeyedTable,
        stream: DataFrame,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert each micro-batch into `table` and return the table's contents.

        If `compute_changes` is given, upsert `compute_changes(batch_df, existing_df)` instead,
        where `existing_df` contains only the table partitions that the batch touches.
        """

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            if not table.has_applied(batch):
                changes_df = (
                    compute_changes(batch_df, table.read(near=batch_df))
                    if compute_changes
                    else batch_df
                )
                table.upsert(changes_df, batch)

        self.for_each_batch(stream, upsert_batch)
        return table.read()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, Batch], None]
    ) -> None:
        """Call `handler` with each batch's new or updated rows. A restart may replay a batch."""
        metadata_path = posixpath.join(self._checkpoint("batches"), "metadata")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Persist and count to fully evaluate the batch exactly once, committing stream state.
            batch_df.persist()
            try:
                if batch_df.count():
                    with scratch_scope():
                        handler(
                            batch_df,
                            Batch(
                                read_json(self.folder.spark, metadata_path)["id"],
                                batch_id,
                            ),
                        )
            finally:
                batch_df.unpersist()

        self._run(
            {
                "batches": stream.writeStream.outputMode("update").foreachBatch(
                    process_batch
                )
            }
        )

    def _checkpoint(self, name: str) -> str:
        return posixpath.join(self.folder.path, "checkpoints", name)

    def _run(self, writers: Mapping[str, DataStreamWriter]) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        active_queries = []
        try:
            # Queries capture the session config at startup, so it can be restored afterwards.
            with temporary_defaults(self.folder.spark, _STATE_STORE_CONF):
                for name, writer in writers.items():
                    writer = writer.trigger(**trigger)
                    active_queries.append(
                        writer.start(checkpointLocation=self._checkpoint(name))
                    )
            # Poll every query so that a failure in one is raised while the others are running.
            while not all([query.awaitTermination(1) for query in active_queries]):
                continue
        finally:
            for query in active_queries:
                query.stop()
