"""Utilities for starting, draining and stopping streaming queries."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopsignals.sinks.keyed import CombineFn, KeyedTable
from shopsignals.sinks.tables import BatchLog
from shopsignals.sources.replay import Replay
from shopsignals.workspace import HadoopFiles, new_folder, run_concurrently

DEFAULT_TRIGGER = "5 seconds"
# Start a micro-batch as soon as input is available.
IMMEDIATE_TRIGGER = "0 seconds"
# Process all available input, then stop.
AVAILABLE_NOW_TRIGGER = "available-now"

BatchHandler = Callable[[DataFrame, int], None]
QueryStarter = Callable[[], StreamingQuery]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_START_LOCK = threading.Lock()


def start_stream(
    rows: DataFrame,
    apply: BatchHandler,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply(batch, batch_id)`` for each micro-batch of ``rows``.

    A failed batch is replayed with the same ID, so ``apply`` must be idempotent.
    """
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    writer = (
        rows.writeStream.foreachBatch(apply)
        .outputMode(output_mode)
        .trigger(**trigger_options)
    )
    with _temporary_defaults(
        rows.sparkSession, stream_defaults(rows.sparkSession, checkpoint)
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def stream_id(batch: DataFrame) -> str:
    """Return the ID of the query processing ``batch``, which is stable for a given checkpoint.

    Batch IDs restart at 0 with a new checkpoint, so they are unique only within a query ID.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the default Spark config for a streaming query. Session settings take precedence."""
    defaults = {
        # Several jobs never evict keys, so their state must be able to grow beyond memory.
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING}.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    if HadoopFiles(spark, checkpoint).qualified(checkpoint).startswith("file:"):
        # On a mounted file system, the default manager spawns several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return defaults


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of the block.

    A query copies the session config on startup, so the keys can be unset afterwards.
    """
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class RunningJobs:
    """A group of streaming queries that start together and stop when the ``with`` block exits.

    A failed query does not stop the others.
    """

    def __init__(self, starters: Sequence[QueryStarter]):
        self._starters = starters
        self.queries: list[StreamingQuery] = []
        try:
            for start in starters:
                self.queries.append(start())
        except Exception:
            self.stop(drain=False)
            raise

    def catch_up(self) -> None:
        """Wait for each query in turn to process all available input, then raise if any failed."""
        for query in self.queries:
            with suppress(StreamingQueryException):
                query.processAllAvailable()
        self._raise_failure()

    def restart_failed(self) -> int:
        """Restart failed queries from their checkpoints and return the number restarted."""
        failed_indices = [
            index for index, query in enumerate(self.queries) if query.exception()
        ]
        for index in failed_indices:
            self.queries[index].stop()
            self.queries[index] = self._starters[index]()
        return len(failed_indices)

    def play(self, delivery_counts: Mapping[Replay, int]) -> None:
        """Process the given number of deliveries from each replay, one per micro-batch."""
        for step in range(max(delivery_counts.values(), default=0)):
            for replay, count in delivery_counts.items():
                if step < count:
                    replay.release()
            self.catch_up()

    def wait(
        self, stop_event: threading.Event | None = None, restarts: int = 0
    ) -> None:
        """Block until all queries terminate or ``stop_event`` is set, then raise if any failed.

        The first ``restarts`` failures trigger a restart of the failed query.
        """
        stop_event = stop_event or threading.Event()
        while not stop_event.wait(0.05):
            is_active = any(query.isActive for query in self.queries)
            num_restarted = self.restart_failed() if restarts > 0 else 0
            restarts -= num_restarted
            if not is_active and not num_restarted:
                break
        self._raise_failure()

    def stop(self, drain: bool = True) -> None:
        """Stop all queries, by default after draining the input received so far.

        If a query fails to drain, its exception is raised after the others finish.
        """
        try:
            if drain:
                for query in self.queries:
                    _drain(query)
                self._raise_failure()
        finally:
            for query in self.queries:
                query.stop()

    def _raise_failure(self) -> None:
        for query in self.queries:
            if exc := query.exception():
                raise exc

    def __enter__(self) -> "RunningJobs":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()


def _drain(query: StreamingQuery) -> None:
    """Wait until the query is idle or has completed a batch that started after this call."""

    def wait_until_idle() -> None:
        with suppress(StreamingQueryException):
            query.processAllAvailable()

    wait_thread = threading.Thread(target=wait_until_idle, daemon=True)
    wait_thread.start()
    # Wait for three batch IDs: the last completed, the in-flight, and one started after this call.
    seen_batch_ids = {_last_batch_id(query)}
    while wait_thread.is_alive() and len(seen_batch_ids) < 3:
        wait_thread.join(0.2)
        seen_batch_ids.add(_last_batch_id(query))


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None


class TableJob(ABC):
    """Base class for streaming jobs that maintain tables and a checkpoint in ``folder``.

    When restarted with the same folder, a job resumes without losing or duplicating rows.
    """

    output_mode = "append"
    # Number of keyed table runs merged per compaction.
    fan_in = KeyedTable.fan_in

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, type(self).__name__)
        self._keyed_tables: dict[str, KeyedTable] = {}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame, selecting only the columns that ``apply`` needs."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def starter(
        self, *streams: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> QueryStarter:
        prepared = self.prepare(*streams)
        checkpoint = f"{self.folder}/checkpoint"
        return partial(
            start_stream, prepared, self.apply, checkpoint, trigger, self.output_mode
        )

    def start(self, *streams: DataFrame, trigger: str = DEFAULT_TRIGGER) -> RunningJobs:
        return RunningJobs([self.starter(*streams, trigger=trigger)])

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        with self.start(*streams, trigger=AVAILABLE_NOW_TRIGGER) as running:
            running.wait()
        return self.result()

    def run_replay(self, replay: Replay) -> DataFrame:
        """Process each delivery of ``replay`` as a micro-batch, stop, and return the result."""
        with self.start(replay.stream, trigger=IMMEDIATE_TRIGGER) as running:
            running.play({replay: replay.waiting})
        return self.result()

    def write_all(self, batch_id: int, *writes: tuple[BatchHandler, DataFrame]) -> None:
        """Run a batch's independent writes concurrently, each given as ``(write_method, df)``."""
        run_concurrently(
            self.spark, [partial(write, df, batch_id) for write, df in writes]
        )

    def batch_log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        combine: CombineFn | None = None,
        **layout_options: str,
    ) -> KeyedTable:
        """Get or create the keyed table called ``name``.

        The instance is reused because it cleans up only the old runs that it wrote itself.
        """
        path = f"{self.folder}/{name}"
        table = KeyedTable(
            self.spark,
            path,
            schema,
            keys,
            combine,
            fan_in=self.fan_in,
            **layout_options,
        )
        return self._keyed_tables.setdefault(name, table)
