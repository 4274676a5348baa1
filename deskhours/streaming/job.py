"""Base class and helpers for streaming jobs: storage layout, query lifecycle and state access."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskhours.sources import folders
from deskhours.workspace import bounded_tasks, configured

# Event times are wall-clock times interpreted as UTC. In other time zones, adding days would be off
# by an hour across a daylight-saving transition.
_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Keep state compressed on disk rather than on the heap, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.rocksdb.blockSizeKB": "16",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class StreamOutput:
    """A streaming DataFrame and the ``foreachBatch`` function that writes its batches."""

    name: str
    stream: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoints in one folder.

    A new instance using the same folder resumes from the last checkpoint.
    """

    # The columns this job reads from the sample stream.
    SAMPLE_COLUMNS: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not folder or not str(folder).strip():
            raise ValueError("the job's folder must not be empty")
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def flows(self, *streams: DataFrame) -> Sequence[StreamOutput]:
        """Define the job's outputs, one per streaming query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> list[StreamingQuery]:
        """Start the job's queries with ``every`` as the trigger interval.

        Without an interval, the queries process all available data and stop. ``settings`` are
        Spark configuration overrides for this job only.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        state_conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        # A query copies the session's settings when it starts, so they can be restored immediately.
        with configured(
            self.spark, {**state_conf, **(settings or {}), **_REQUIRED_SETTINGS}
        ):
            return [
                output.stream.writeStream.outputMode(output.output_mode)
                .foreachBatch(output.store_batch)
                .option("checkpointLocation", self._checkpoint(output.name))
                .trigger(**trigger)
                .start()
                for output in self.flows(*streams)
            ]

    def run(
        self,
        *streams: DataFrame,
        every: str | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Start the job and block until all its queries terminate or any of them fails."""
        # A file source partitions each batch using this session's settings at the time it runs.
        with (
            bounded_tasks(self.spark),
            stopping(self.start(*streams, every=every, settings=settings)) as queries,
        ):
            while queries := [
                query for query in queries if not query.awaitTermination(1)
            ]:
                pass

    def _checkpoint(self, output_name: str) -> str:
        return f"{self.folder}/checkpoints/{output_name}"

    def _last_batch(self, output_name: str) -> int | None:
        commits = folders.list_folder(
            self.spark, f"{self._checkpoint(output_name)}/commits"
        )
        return max((int(name) for name in commits if name.isdigit()), default=None)

    def _open_groups(self, output_name: str, batch_id: int) -> DataFrame:
        """Read the ``key, value`` rows left in an aggregation's state store after a batch."""
        reader = self.spark.read.format("statestore").option("batchId", batch_id)
        return reader.load(self._checkpoint(output_name))


def get_max_received_time(batch_df: DataFrame) -> datetime | None:
    """Return the latest ``received_at`` in a batch, or None if it is empty."""
    return batch_df.agg(F.max("received_at")).first()[0]


@contextmanager
def stopping(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all of a job's queries on context exit, even if one of them has failed."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()
