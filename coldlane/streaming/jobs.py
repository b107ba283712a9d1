"""Streaming jobs that persist their output and resume from checkpoints.

On restart, Spark replays at most the last micro-batch, with the same batch ID. Every job commits
its output under that ID, so replays are idempotent and do not create duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coldlane.session import overridden
from coldlane.sources import filesystem
from coldlane.sources.inputs import empty_table
from coldlane.sources.keyed_table import KeyedTable
from coldlane.streaming.arrivals import NEVER_SKIP_FILES

# Use RocksDB: the monitors never evict keys, so they outgrow Spark's default on-heap state store.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoints under ``root``.

    ``root`` must be on storage shared by the executors. If the stream reads another job's output,
    pass that job as ``upstream`` to run both together.
    """

    def __init__(
        self, stream: DataFrame, root: str, upstream: "StreamJob | None" = None
    ):
        self.spark = stream.sparkSession
        self.stream = stream
        self.root = root
        self.chain = [*upstream.chain, self] if upstream else [self]

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Process new files at the given trigger interval until the returned queries are stopped."""
        return [job._start(processingTime=every) for job in self.chain]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        for job in self.chain:
            job._start(availableNow=True).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored output as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer configured for this job's sink."""

    def _start(self, **trigger) -> StreamingQuery:
        writer = self._writer().option("checkpointLocation", f"{self.root}/progress")
        is_state_on_heap = "HDFSBacked" in self.spark.conf.get(
            f"{_STATE_STORE}.providerClass"
        )
        with overridden(self.spark, _STATE_ON_DISK if is_state_on_heap else {}):
            return writer.trigger(**trigger).start()


class Feed(StreamJob):
    """Streaming job that appends each row exactly once to a Parquet table."""

    def __init__(self, rows: DataFrame, root: str, partition_by: Sequence[str] = ()):
        super().__init__(rows, root)
        self.folder = f"{root}/rows"
        self.partition_by = partition_by

    def read(self):
        if not filesystem.exists(self.spark, self.folder):
            return empty_table(self.spark, self.stream.schema)
        return self.spark.read.schema(self.stream.schema).parquet(self.folder)

    def follow(self) -> DataFrame:
        """Read the stored rows as a streaming source for a downstream job."""
        filesystem.make_folder(self.spark, self.folder)
        reader = self.spark.readStream.schema(self.stream.schema)
        return reader.options(**NEVER_SKIP_FILES).parquet(self.folder)

    def _writer(self):
        sink = self.stream.writeStream.format("parquet").option("path", self.folder)
        return sink.partitionBy(*self.partition_by)


class LiveTable(StreamJob):
    """Streaming aggregate materialized as a table; each micro-batch upserts the changed keys."""

    def __init__(
        self,
        aggregate: DataFrame,
        key: Sequence[str],
        root: str,
        upstream: StreamJob | None = None,
    ):
        super().__init__(aggregate, root, upstream)
        self.table = KeyedTable(self.spark, f"{root}/table", key)

    def read(self):
        if self.table.last_revision() == 0:
            return empty_table(self.spark, self.stream.schema)
        return self.table.read()

    def _writer(self):
        return self.stream.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.table.commit(batch_id + 1, upserts=batch_df)
        )
