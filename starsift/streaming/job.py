"""Base class and helpers for streaming jobs: file sources, state storage and triggers."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starsift.session import overriding
from starsift.sources.folders import make_folder
from starsift.sources.tables import SCHEMAS, list_batch_numbers
from starsift.sources.text_files import source_file_name
from starsift.sources.versioned import AppendTable
from starsift.sources.workspace import cached, scratch_scope

_DEFAULT_STREAMING_CONF = {
    # Keep state on disk instead of the heap, and upload only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Spark tracks files up to this age, relative to the newest file, and ignores older ones.
# Its default of one week would skip older backfill files moved into the inbox.
MAX_FILE_AGE_KEY = "spark.starsift.maxFileAge"
_DEFAULT_MAX_FILE_AGE = "36500d"
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A job that ingests new files from `inbox` and stores tables and checkpoints in `folder`.

    Each file, or directory holding an entire input batch, must be fully written before it is moved
    into the inbox. On restart, Spark replays the unfinished micro-batch with the same ID. Commits
    are labelled with that ID, which provides exactly-once semantics.

    `state_partitions` applies to jobs that use Spark's state store and cannot change after the
    first checkpoint. It defaults to `spark.sql.shuffle.partitions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.state_partitions = state_partitions

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    @abstractmethod
    def _writers(self) -> Iterator[tuple[str, DataStreamWriter]]:
        """Yield `(name, writer)` for each of the job's queries, in dependency order."""

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        make_folder(self.spark, self.inbox)
        for name, writer in self._writers():
            self._start(name, writer.trigger(availableNow=True)).awaitTermination()

    @contextmanager
    def running(self, interval: str = "1 minute") -> Iterator[list[StreamingQuery]]:
        """Run the queries, polling for new files every `interval`, until the block exits."""
        make_folder(self.spark, self.inbox)
        with ExitStack() as stack:
            queries = []
            for name, writer in self._writers():
                queries.append(
                    self._start(name, writer.trigger(processingTime=interval))
                )
                stack.callback(queries[-1].stop)
            yield queries

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, which copies the session configuration at startup."""
        with _QUERY_START_LOCK, overriding(self.spark, self._settings()):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")

    def _settings(self) -> dict[str, str]:
        """Return streaming defaults for unset config keys, plus any `state_partitions` override."""
        settings = {
            k: v
            for k, v in _DEFAULT_STREAMING_CONF.items()
            if self.spark.conf.get(k, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _reader(self) -> DataStreamReader:
        max_age = self.spark.conf.get(MAX_FILE_AGE_KEY, _DEFAULT_MAX_FILE_AGE)
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=max_age
        )

    def _lines(self) -> DataFrame:
        """Read the inbox's text files as a stream of `(file_name, raw_line)`."""
        text_df = self._reader().text(self.inbox)
        return text_df.select(
            source_file_name().alias("file_name"), F.col("value").alias("raw_line")
        )

    def _rows(self, table_name: str) -> DataFrame:
        """Read the inbox's Parquet files as a stream with the schema of `table_name`."""
        return self._reader().schema(SCHEMAS[table_name]).parquet(self.inbox)


def commit_stateful_batch(table: AppendTable, df: DataFrame, epoch_id: int) -> None:
    """Commit a stateful query's output for one micro-batch.

    A replayed micro-batch must be evaluated even if it is already committed, because Spark saves
    the query's state only when its output is consumed.
    """
    if table.has(str(epoch_id)):
        df.write.format("noop").mode("append").save()
    table.commit(df, str(epoch_id))


def foreach_input_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler(df, batch_no, label)` per input batch, oldest first.

    This keeps results consistent when a backlog puts several input batches into one micro-batch.
    """

    def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        with cached(micro_batch) as df:
            for batch_no in list_batch_numbers(df):
                input_batch = df.filter(F.col("batch_no") == batch_no)
                with scratch_scope(df.sparkSession):
                    handler(input_batch, batch_no, f"{epoch_id}_{batch_no}")

    return stream.writeStream.foreachBatch(process_micro_batch)
