"""Shared sources, checkpointing and query execution for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metricloom.functions.dates import format_interval
from metricloom.session import is_local
from metricloom.sources import files
from metricloom.sources.schemas import TABLES
from metricloom.sources.tables import AppendedTable

# Per-user state outgrows the heap, so use RocksDB unless the session config overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# One day of 15-minute micro-batches.
BATCHES_PER_COMPACTION = 96

_QUERY_START_LOCK = Lock()


def stream_log(
    spark: SparkSession, path: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a log's Parquet files using the declared schema of ``table``.

    ``max_bytes_per_batch`` splits a backlog into several micro-batches. Jobs with a watermark may
    use it only if the files are written in the arrival order of their rows.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no raw log at {path}")
    reader = spark.readStream.schema(TABLES[table])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config on start."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Spark never coalesces state partitions, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch. Spark reuses the batch ID on replay."""
    return f"batch-{batch_id}"


def append_batch(table: AppendedTable, changes: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to a table, compacting periodically to keep reads fast."""
    table.append(changes, batch_label(batch_id))
    table.fold(BATCHES_PER_COMPACTION)


class StreamJob(ABC):
    """Base class for jobs that maintain a table in ``folder`` from an event stream.

    The directory also holds the checkpoint. A new job on the same directory resumes where the last
    one stopped, and a batch replayed after a crash is applied exactly once. The table and checkpoint
    must stay in sync, so use a new directory to start from scratch.
    """

    def __init__(self, events: DataFrame, folder: str) -> None:
        self.spark = events.sparkSession
        self.events = events
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with the job's transformations, output mode and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available data and stop."""
        trigger = (
            {"processingTime": format_interval(every)}
            if every
            else {"availableNow": True}
        )
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        with _default_state_settings(self.spark):
            return writer.trigger(**trigger).start()


def run_available_now(*jobs: StreamJob) -> None:
    """Run the jobs concurrently on all unprocessed data and wait for them to terminate."""
    queries = []
    try:
        queries.extend(job.start() for job in jobs)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
